"""Secrets in every version of every file, scanned once per distinct content.

Files keep most of their content from version to version, and copies of one
file lie under many paths.  A text is therefore addressed by its SHA-256 (a
blob), and a ledger notes which blob was scanned by which version of which
rule.  A run scans only blobs that a rule in its current version has not seen,
appends what it finds to the ledger, and joins the findings of all blobs back
to every path that holds them.

The ledger is a folder of Parquet tables, one per run.  A run's table appears
when it is complete, so a run that was stopped is repeated, never half counted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from atelier.llm.personal_data import found_spans
from atelier.session import work_dir
from atelier.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern in Java's syntax; `group` must have `least` characters.  Raise `version` with every change."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


#: Secrets in their general forms.  Runs too short to count are passed over in one step.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]++", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 32),
)
#: Secrets whose own format gives them away.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]++ ){0,3}PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+"),
    Rule("host_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{20,}+)"),
    Rule("login_url", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{4,128}@[A-Za-z0-9]"),
)
RULES = BASE_RULES + FORMAT_RULES
SPAN = "struct<rule:string,start:int,end:int>"
#: Copies of each blob's findings in the join with paths, so the paths of one common blob spread over as many tasks.
SPREAD = 16


def _matches(text: Column, rule: Rule) -> Column:
    """The spans of a rule in a text, in code points, the end excluded."""
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least
    found = F.filter(found_spans(text, rule.kind, rule.pattern), long_enough)
    return F.transform(found, lambda s: F.struct(F.lit(rule.name).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, scanned, found) of all runs: the rules that saw a blob, and their spans."""
    try:
        return spark.read.parquet(f"{ledger}/run=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, scanned array<string>, found array<{SPAN}>")


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of `versions` by the rules that have not seen them, and note both in the ledger."""
    spark = versions.sparkSession
    names = F.array(*(F.lit(rule.name) for rule in rules))
    blobs = versions.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256)).dropDuplicates(["blob"])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
    due = blobs.join(seen, "blob", "left").withColumn(
        "scanned", F.array_except(names, F.coalesce("seen", F.expr("cast(array() as array<string>)")))).where(F.size("scanned") > 0)
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    found = F.concat(*(F.when(F.array_contains("scanned", rule.name), _matches(F.col("text"), rule)).otherwise(none) for rule in rules))
    due.select("blob", "scanned", found.alias("found")).write.parquet(f"{ledger}/run={uuid.uuid4().hex}")


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns of `versions` but text, and secrets: (start, place, end, kind) in order of start, then of the rules.

    `versions` has a row per stored version of a file, with any columns that
    name it; text is read.  `ledger` is a folder that later runs are given
    again; it may be new.  Positions count code points from 0, the end excluded.

    A null text counts as empty and has no secrets.  Rows stored twice give the
    same findings twice.  An empty table gives an empty result.  Columns named
    secrets are replaced.
    """
    scan_new_blobs(versions, ledger, rules)
    kinds = F.create_map(*(F.lit(x) for place, rule in enumerate(rules) for x in (rule.name, f"{place}/{rule.kind}")))
    current = F.filter("found", lambda s: F.array_contains(F.array(*(F.lit(rule.name) for rule in rules)), s["rule"]))
    own = read_ledger(versions.sparkSession, ledger).select(F.col("blob").alias("_blob"), F.explode(current).alias("s")).select(
        "_blob", F.col("s.start").alias("start"), F.split_part(kinds[F.col("s.rule")], F.lit("/"), F.lit(1)).cast("int").alias("place"),
        F.col("s.end").alias("end"), F.split_part(kinds[F.col("s.rule")], F.lit("/"), F.lit(2)).alias("kind"))
    findings = own.groupBy("_blob").agg(F.array_sort(F.collect_set(F.struct("start", "place", "end", "kind"))).alias("secrets")) \
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    kept = [F.col(f"`{c}`") for c in versions.columns if c not in ("text", "secrets")]
    paths = versions.select(*kept, F.sha2(F.coalesce("text", F.lit("")), 256).alias("_blob"),
                            F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int").alias("_part"))
    empty = F.expr("cast(array() as array<struct<start:int,place:int,end:int,kind:string>>)")
    return paths.join(findings, ["_blob", "_part"], "left").select(*kept, F.coalesce("secrets", empty).alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and a digest of the secrets in general form, and all secrets, of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, work_dir(spark, "secret-ledger"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
