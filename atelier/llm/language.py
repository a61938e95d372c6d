"""Language identification with Bloom filters that answer for all languages at once.

Texts are read as letters in lower case with one space between words, cut into
n-grams.  A language's filter holds the n-grams that are frequent in it.  The
filters are bit-sliced: slot i holds one bit per language, so the bitwise AND
of an n-gram's slots is the set of languages that contain it.  A text's hits per
language, less the false positives that its filter's fill predicts, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.shingles import mix
from atelier.session import ship_package
from atelier.sources.tables import read_table

GRAM = 4
SLOTS_LOG2 = 21
#: Labelled rows used for learning, about; the larger languages are thinned out by a hash of their ids.
TRAINING_ROWS = 20_000
#: An n-gram belongs to a language if it makes up this share of its n-grams, so a filter holds 50,000 at most ...
MIN_SHARE = 2e-5
#: ... and at least this part of the share it has in any other language.
MIN_RATIO = 0.2
UNKNOWN = "und"
#: A text is in a language whose filter holds this share of its n-grams: texts of a learned language have 0.8 mostly,
#: those of a related language that was not learned 0.2 to 0.4.
MIN_HELD = 0.5
#: Texts with fewer n-grams are too short for that share to tell.
FEWEST_GRAMS = 20
PIECE = 1 << 19


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    out = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            out[code] = ord(char.lower()[0])
    return out


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-gram hashes, row of each) of whole texts, about PIECE characters at a time."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            part = text[start:start + PIECE + GRAM - 1]
            group.append((row, part))
            size += len(part)
            if size >= PIECE:
                yield _grams(group)
                group, size = [], 0
    if group:
        yield _grams(group)


def _grams(group: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    raw = " ".join(part for _, part in group).encode("utf-32-le", "replace")
    chars = _letters()[np.frombuffer(raw, dtype=np.uint32)]
    rows = np.repeat(np.array([row for row, _ in group]), [len(part) + 1 for _, part in group])[:len(chars)]
    word = chars != 32
    keep = word.copy()
    keep[1:] |= word[:-1]
    chars, rows = chars[keep].astype(np.uint64), rows[keep]
    count = max(len(chars) - GRAM + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM):
        total = (total << np.uint64(21)) ^ (total >> np.uint64(43)) ^ chars[i:i + count]
    same = rows[:count] == rows[GRAM - 1:]
    return mix(total[same]), rows[:count][same]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for grams, _ in _pieces(texts.tolist()):
                found, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": counts})


class LanguageFilters:
    """Bit-sliced Bloom filters: `slots[w]` holds a bit for each of languages 64w to 64w + 63."""

    def __init__(self, languages: list[str], grams: dict[str, np.ndarray], default: str) -> None:
        self.languages, self.default = languages, default
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        self.width = 8 * np.dtype(kind).itemsize
        self.slots = np.zeros((-(-len(languages) // self.width), 1 << SLOTS_LOG2), dtype=kind)
        fill = []
        for i, lang in enumerate(languages):
            bit = kind(1 << i % self.width)
            for place in self._places(grams[lang]):
                self.slots[i // self.width][place] |= bit
            fill.append(np.mean(self.slots[i // self.width] & bit != 0))
        self.false_positives = np.array(fill) ** 2

    @staticmethod
    def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return grams >> np.uint64(64 - SLOTS_LOG2), grams & np.uint64((1 << SLOTS_LOG2) - 1)

    def hits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the n-grams the language holds, corrected for false positives; and each text's n-grams."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for grams, rows in _pieces(texts):
            first, second = self._places(grams)
            total += np.bincount(rows, minlength=len(texts))
            for w, slots in enumerate(self.slots):
                found = slots[first] & slots[second]
                for i in range(w * self.width, min((w + 1) * self.width, len(self.languages))):
                    has = (found >> found.dtype.type(i % self.width)) & found.dtype.type(1)
                    hits[:, i] += np.bincount(rows, weights=has, minlength=len(texts))
        return np.maximum(hits - self.false_positives * total[:, None], 0) / (1 - self.false_positives), total


def training_shares(rows: dict[str, int], bound: int) -> dict[str, float]:
    """The share of each language's rows to learn from: equal parts of the bound, and what small languages leave goes to the others."""
    shares, left = {}, bound
    for i, lang in enumerate(sorted(rows, key=rows.__getitem__)):
        shares[lang] = min(1.0, left / (len(rows) - i) / rows[lang])
        left -= shares[lang] * rows[lang]
    return shares


def learn_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Filters from rows of (doc_id, text, lang); rows without text or language teach nothing.

    A language with fewer rows than its part of `training_rows` is learned from all of them.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = known.groupBy("lang").count().collect()
    thinned = {lang: part for lang, part in training_shares({r["lang"]: r["count"] for r in rows}, training_rows).items() if part < 1}
    if thinned:
        part = F.create_map(*(F.lit(x) for pair in thinned.items() for x in pair))[F.col("lang")]
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.coalesce(part, F.lit(1.0)) * (1 << 40))
    counts = known.mapInPandas(_count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(r["lang"] for r in rows)
    if not totals:
        return LanguageFilters(languages, dict.fromkeys(languages, np.empty(0, dtype=np.uint64)), max(languages, default=UNKNOWN))
    share = F.col("n") / F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
    frequent = counts.withColumn("share", share).where(F.col("share") >= MIN_SHARE).select("lang", "gram", "share").toPandas()
    frequent = frequent[frequent["share"] >= MIN_RATIO * frequent.groupby("gram")["share"].transform("max")]
    grams = {lang: frequent["gram"][frequent["lang"] == lang].to_numpy(np.int64).view(np.uint64) for lang in languages}
    default = min(rows, key=lambda r: (-r["count"], r["lang"]))["lang"]
    return LanguageFilters(languages, grams, default)


def _have_letters(texts: list[str | None]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)


def identify(texts: pd.Series, filters: LanguageFilters) -> pd.DataFrame:
    """lang_pred and score of each text."""
    values = texts.tolist()
    hits, _ = filters.hits(values)
    total = hits.sum(axis=1)
    if not filters.languages:
        return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
    best = np.array(filters.languages, dtype=object)[hits.argmax(axis=1)]
    best[total == 0] = filters.default
    best[~_have_letters(values)] = UNKNOWN
    score = np.divide(hits.max(axis=1), total, out=np.zeros(len(values)), where=total > 0)
    return pd.DataFrame({"lang_pred": best, "score": score}, index=texts.index)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """`docs` with lang_pred and score; only the column text decides.

    A null text and one without a letter are `und`.  A text none of whose
    n-grams is known, such as one shorter than an n-gram, gets the most common
    language with score 0.  Columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return identify(texts, shared.value)

    return docs.withColumn("_found", predict("text")).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def in_learned_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows of `docs` whose text is in one of the languages, by the share of its n-grams that the best one holds.

    Texts with letters that are too short to judge stay; null texts and those without a letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("boolean")
    def belongs(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        hits, total = shared.value.hits(values)
        held = hits.max(axis=1, initial=0) >= MIN_HELD * total
        return pd.Series(_have_letters(values) & (held | (total < FEWEST_GRAMS)), index=texts.index)

    return docs.where(belongs("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, by id, that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    filters = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), filters).drop("text")
