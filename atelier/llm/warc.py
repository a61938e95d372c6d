"""Web archives with an index of byte ranges.

`write_archives` stores every page as a gzipped WARC/1.1 record, one archive
per task, and returns the index: file, offset, length, url and digest of each
record.  `read_records` fetches any selection of the index: it sorts the ranges,
joins ranges that lie close together into one read, and parses the records.

Archives go to a folder that all executors share.  A task that runs again
writes a new file; the index lists the files of finished tasks only.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import ship_package, work_dir
from atelier.sources.tables import read_table

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
CAPTURED = "1970-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 16 << 20
GAP_BYTES = 64 << 10


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it (file:/..., hdfs://..., a path)."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, leader: int | None, revisit: bool) -> bytes:
    """One record: a full response, or a revisit that names the response with the same payload.

    A revisit keeps the HTTP header, which states the length, without the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(leader)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of RECORD from one record; a response's length and digest are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][10:-1]) if name in fields and fields[name] != "<urn:page:>" else None
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        size = int(http.rpartition(b": ")[2])
        return number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"][5:], "revisit", number("WARC-Refers-To"), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return number("WARC-Record-ID"), len(payload), digest, "response", None, payload.decode()


def _gzip(record: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) below `folder` and return the stored index.

    Of rows with equal payloads of at least `min_revisit_bytes`, the one with
    the largest page_id is the response and the others are revisits of it.  A
    null html is an empty payload, a null url is left out of the header, and a
    row without an id is a revisit if any row with the same payload has one.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.unhex(F.sha1("html")))
    leaders = rows.groupBy("sha").agg(F.max("page_id").alias("leader"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("leader")) & (F.octet_length("html") >= min_revisit_bytes)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        records = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        while first := next(records, None):
            index, name, at = [], f"pages-{uuid.uuid4().hex}.warc.gz", 0
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                for page_id, url, html, sha, leader, again in chain([first], records):
                    page_id, leader = (None if pd.isna(x) else int(x) for x in (page_id, leader))
                    digest = base64.b32encode(sha).decode()
                    packed = _gzip(format_record(page_id, url, html.encode(), digest, leader, again))
                    out.write(packed)
                    index.append((page_id, url, digest, "revisit" if again else "response", name, at, len(packed)))
                    at += len(packed)
                    if at >= ARCHIVE_BYTES:
                        break
            # only now is the archive complete, so only now are its records listed
            yield pd.DataFrame(index, columns=[x.split()[0] for x in INDEX.split(", ")]).astype({"page_id": "Int64"})

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    rows.join(leaders, "sha").select("page_id", "url", "html", "sha", "leader", revisit.alias("again")) \
        .mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _ranges(index: pd.DataFrame) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of records, sorted by file and offset, that one read can fetch."""
    run: list[tuple[str, int, int]] = []
    for file, offset, length in index.itertuples(index=False, name=None):
        if run and (file != run[0][0] or offset - run[-1][1] - run[-1][2] > GAP_BYTES or offset + length - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append((file, offset, length))
    if run:
        yield run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that `index`, or any selection of its rows, points to (see RECORD).

    The html of a revisit is null: its response holds it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        for batch in batches:
            for run in _ranges(batch):
                start = run[0][1]
                with store.open_input_file(f"{path}/{run[0][0]}") as file:
                    data = file.read_at(run[-1][1] + run[-1][2] - start, start)
                found = [parse_record(zlib.decompress(data[at - start:at - start + size], 31)) for _, at, size in run]
                yield pd.DataFrame(found, columns=[x.split()[0] for x in RECORD.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    return index.select("file", "offset", "length").repartitionByRange("file", "offset") \
        .sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read every record back and report what it holds."""
    folder = work_dir(spark, "archives")
    index = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_records(index, folder).drop("html")
