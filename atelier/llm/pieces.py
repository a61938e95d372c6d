"""SentencePiece encoding and decoding with a given model.

The ids are those that the sentencepiece library gives for the whole text.  No
piece of such a model holds a space after another character, so a text falls
into units (spaces and the characters after them) whose encodings stand side by
side.  Corpora repeat their words: each task encodes a unit once and remembers
it, which also keeps the memory of a very long text to its ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from atelier.session import ship_package
from atelier.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNITS = re.compile(" +[^ ]*")
#: Units a task remembers before it starts afresh.
REMEMBERED = 100_000
#: Texts whose ids a task holds at once.
HELD = 50


class Encoder(dict):
    """Ids per unit as packed 32-bit numbers, filled on demand."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self.separable = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # the library puts a space before every text, which stands for the unit's first
        ids = self.library.encode(unit[1:]) if unit != " " else [self.library.piece_to_id(SPACE)]
        self[unit] = found = np.array(ids, dtype=np.int32).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if not self.separable:
            return np.array(self.library.encode(text), dtype=np.int32)
        units = UNITS.findall(" " + text) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, units)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at `path`, by default the 32,000-piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """`docs` with piece_ids, n_pieces and exact, whether decoding the ids gives the text again.

    A null or empty text has no pieces.  The only texts that do not come back
    are those with the character U+2581, which models use for the space.
    Columns of the three names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = StructType([StructField("ids", ArrayType(IntegerType())), StructField("n", LongType()), StructField("exact", BooleanType())])

    @F.pandas_udf(kind)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for texts in (batch.iloc[i:i + HELD] for i in range(0, len(batch), HELD)):
                ids = [encoder.encode(text or "") for text in texts]
                exact = [encoder.decode(own) == (text or "") for own, text in zip(ids, texts, strict=True)]
                yield pd.DataFrame({"ids": ids, "n": list(map(len, ids)), "exact": exact})

    return docs.withColumn("_found", encode("text")).withColumns(
        {"piece_ids": F.col("_found.ids"), "n_pieces": F.col("_found.n"), "exact": F.col("_found.exact")}).drop("_found")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` with text, decoded from the column piece_ids; null ids give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: "" if own is None else _encoder(shared.value).decode(own))

    return encoded.withColumn("text", decode("piece_ids"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_model()).drop("text")
