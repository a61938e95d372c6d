"""Tables that are replaced as a whole while others read them.

Every version lies in a folder of its own.  A marker file, created once all its
rows are stored, publishes it, so a reader gets the old version or the new one,
never a mix, and a job that dies half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _path(spark: SparkSession, text: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, table: str, file: str = "") -> list[int]:
    """Numbers of the version folders, or of those that hold `file`."""
    path, fs = _path(spark, f"{table}/version-*" + (f"/{file}" if file else ""))
    found = [status.getPath() for status in fs.globStatus(path) or []]
    return sorted(int((p.getParent() if file else p).getName().removeprefix("version-")) for p in found)


def publish_version(df: DataFrame, table: str) -> int:
    """Store rows as the next version of the table folder and return its number.

    `df` may read the current version.  Of two writers that take the same
    number, the second fails."""
    spark = df.sparkSession
    number = max(_versions(spark, table), default=0) + 1
    folder = f"{table}/version-{number}"
    df.write.mode("errorifexists").parquet(folder)
    path, fs = _path(spark, f"{folder}/{MARKER}")
    fs.create(path, False).close()
    return number


def read_version(spark: SparkSession, table: str, number: int | None = None) -> DataFrame:
    """A published version of the table, by default the latest."""
    published = _versions(spark, table, MARKER)
    if not published or (number is not None and number not in published):
        raise FileNotFoundError(f"no published version{'' if number is None else f' {number}'} in {table}")
    return spark.read.parquet(f"{table}/version-{number or published[-1]}")
