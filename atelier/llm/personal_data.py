"""Personal data in texts: exact rules, and weak supervision for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their standard forms, and these spans always count.  Looser patterns propose
further spans, such as `jo at mail dot example` or a phone number without a plus
sign.  Three labelers vote on every span: its form, a gazetteer of known endings
and prefixes, and the words before it.  Expectation-maximisation estimates how
reliable each labeler is, with the rules' spans known to be true; its
probabilities then train a naive Bayes classifier of votes and shape, which
decides on the proposed spans.

Texts are read once.  The classifier learns from counts per combination of votes
and shape, whose number does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from atelier.session import work_dir
from atelier.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
#: Each pattern starts where a run of its characters starts, or where the last match ended, so long runs are read once.
RULES = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": rf"(?<!{LOCAL}){LOCAL}++ ?(?:@|\(at\)|\[at\]| at ) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9.-])",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: What a span of each kind ends or begins with when it is real: common top-level domains, area and country prefixes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|co|eu|uk|us|de|fr|es|it|nl|ch|at|be|example)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+|00|0|\()",
}
BEFORE = 40
FOR = r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|telephone|mobile|fax|card|visa|ip|address|telefon|kontakt|karte|courriel|carte|correo|tarjeta|reach)\b"
AGAINST = r"(?i)\b(?:isbn|issn|version|release|invoice|order|article|page|pages|section|figure|table|no|nr|ref)\b"
ROUNDS = 50
MIN_PROBABILITY = 0.9


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern as (kind, start, end, value), in code points.

    Splitting at the pattern gives the text between matches, whose lengths and
    those of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(span: Column) -> Column:
    """Whether a span found by a rule's pattern also passes the rule's check."""
    digits = _digits(span["value"])
    return F.when(span["kind"] == "ip", span["value"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")) \
        .when(span["kind"] == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)) \
        .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(True)


def _judged(span: Column, text: Column, rule: bool) -> Column:
    """A span with the votes of the labelers (1 for, -1 against, 0 neither) and its shape."""
    value, digits = span["value"], F.length(_digits(span["value"]))
    known = F.lit(False)
    for kind, pattern in KNOWN.items():
        known = F.when(span["kind"] == kind, value.rlike(pattern)).otherwise(known)
    form = F.lit(1) if rule else F.when(span["kind"] == "email", 1).when(digits.between(9, 13), 1).otherwise(-1)
    before = F.substring(text, F.greatest(span["start"] - BEFORE, F.lit(0)) + 1, F.least(span["start"], F.lit(BEFORE)))
    mark = F.regexp_extract(value, r"^\(?\+?[0-9A-Za-z]+([ ().@-]?)", 1)
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.lit(rule).alias("rule"),
        form.alias("form"), F.when(known, 1).otherwise(-1).alias("gazetteer"),
        F.when(before.rlike(FOR), 1).when(before.rlike(AGAINST), -1).otherwise(0).alias("context"),
        F.concat(F.least(digits, F.lit(20)).cast("string"), mark).alias("shape"))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """`docs` with _spans: what the rules find, and proposals that overlap none of it."""
    text = F.coalesce("text", F.lit(""))
    has = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digit = text.rlike("[0-9]")
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    rules = F.concat(*(F.when(has.get(kind, digit), F.filter(found_spans(text, kind, RULES[kind]), _holds)).otherwise(none) for kind in KINDS))
    further = {"email": text.rlike(r"[(\[ ]dot[)\] ]"), "phone": digit}
    proposed = F.concat(*(F.when(further[kind], found_spans(text, kind, pattern)).otherwise(none) for kind, pattern in PROPOSALS.items()))
    free = lambda span: ~F.exists("_rules", lambda rule: (rule["start"] < span["end"]) & (span["start"] < rule["end"]))
    return docs.withColumn("_rules", rules).withColumn("_proposed", F.when(further["phone"] | further["email"], F.filter(proposed, free)).otherwise(none)) \
        .withColumn("_spans", F.concat(F.transform("_rules", lambda s: _judged(s, text, True)),
                                       F.transform("_proposed", lambda s: _judged(s, text, False)))).drop("_rules", "_proposed")


def reliabilities(counts: list[Row]) -> list[float]:
    """The probability that the spans of each row of votes are personal data, by expectation-maximisation.

    Each row has kind, rule, form, gazetteer, context and count.  A labeler has
    its own distribution of votes for true and for false spans; labelers are
    taken as independent of each other.
    """
    labelers = ("form", "gazetteer", "context")
    truth = [1.0 if r["rule"] else 0.25 + 0.5 * sum(r[x] > 0 for x in labelers) / 3 for r in counts]
    for _ in range(ROUNDS):
        votes: dict = defaultdict(lambda: 1.0)  # one vote more of every sort than was seen
        total: dict = defaultdict(lambda: 3.0)
        for row, p in zip(counts, truth, strict=True):
            for side, part in ((True, p), (False, 1 - p)):
                total[side] += part * row["count"]
                for x in labelers:
                    votes[side, x, row[x]] += part * row["count"]
        odds = [math.log(total[True] / total[False]) + sum(
            math.log(votes[True, x, r[x]] / total[True]) - math.log(votes[False, x, r[x]] / total[False]) for x in labelers) for r in counts]
        truth = [1.0 if r["rule"] else 1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for r, o in zip(counts, odds, strict=True)]
    return truth


def train_classifier(found: DataFrame) -> dict[str, float]:
    """Log-odds per feature (`name:value`) of a naive Bayes classifier, and the prior as `prior:`."""
    features = ("form", "gazetteer", "context", "shape", "kind")
    counts = found.select(F.explode("_spans").alias("s")).select("s.*").groupBy("rule", *features).count().collect()
    votes: dict = defaultdict(lambda: [1.0, 1.0])
    for row, p in zip(counts, reliabilities(counts), strict=True):
        for key in ("prior:", *(f"{x}:{row[x]}" for x in features)):
            votes[key][0] += p * row["count"]
            votes[key][1] += (1 - p) * row["count"]
    yes, no = votes["prior:"]
    return {key: math.log(a / b) - (0 if key == "prior:" else math.log(yes / no)) for key, (a, b) in votes.items()}


def accepted(weights: dict[str, float]) -> Column:
    """The spans of `_spans` that the rules found or the classifier accepts, by start and kind."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    score = lambda s: F.lit(weights["prior:"]) + sum(
        (F.coalesce(table[F.concat(F.lit(f"{x}:"), s[x].cast("string"))], F.lit(0.0)) for x in ("form", "gazetteer", "context", "shape", "kind")),
        F.lit(0.0))
    limit = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["end"], s["kind"], s["rule"])
    return F.array_sort(F.transform(F.filter("_spans", lambda s: s["rule"] | (score(s) > limit)), order))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text: the columns of `docs` but text, and spans.

    `spans` lists (start, place, end, kind, rule) in order of start and then of
    kind as in KINDS; `rule` tells the exact rules' spans from the added ones.
    Positions count code points from 0, the end excluded.  A null or empty text
    has no spans; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "personal-data")
    candidate_spans(docs.drop("spans")).drop("text").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    return found.withColumn("spans", accepted(train_classifier(found))).drop("_spans")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest of the exact rules' spans, and all spans of every document."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ruled = F.filter("spans", lambda s: s["rule"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rule"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(ruled), 256).alias("base_sha256"), listed("spans").alias("spans"))
