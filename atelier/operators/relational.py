"""Relational operators: dependencies and keys measured on data, division,
normalization into distinct projections, and versioned table updates.

Dependency and key discovery count distinct value combinations of many column
subsets in a single job: every (deduplicated) row is expanded into one
(subset id, key) pair per subset, where the key is an exact, null-aware
encoding of the subset's values; one distinct and one grouped count then give
all the counts at once.  Only those counts (one number per subset) reach the
driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _null_aware(c: str):
    """Exact text form of a value with NULL distinct from every value."""
    return F.when(F.col(c).isNull(), F.lit("\u0000N")).otherwise(
        F.concat(F.lit("v"), F.col(c).cast("string")))


def subset_counts(df: DataFrame, cols: list[str], max_size: int) -> dict[tuple[str, ...], int]:
    """Number of distinct value combinations (NULL a value) of every column
    subset of size 1..max_size, keyed by the subset in `cols` order."""
    subsets = [s for k in range(1, max_size + 1) for s in combinations(cols, k)]
    base = df.select(*[_null_aware(c).alias(c) for c in cols]).distinct()
    pairs = F.array(*[F.struct(F.lit(i).alias("sid"), F.array(*[F.col(c) for c in s]).alias("key"))
                      for i, s in enumerate(subsets)])
    counts = (base.select(F.inline(pairs)).distinct()
              .groupBy("sid").agg(F.count(F.lit(1)).alias("n")).collect())
    by_id = {r["sid"]: r["n"] for r in counts}
    return {s: by_id.get(i, 0) for i, s in enumerate(subsets)}


def check_dependency(df: DataFrame, lhs: list[str], rhs: list[str]) -> DataFrame:
    """Groups of `lhs` (NULL a value) whose rows carry more than one distinct
    `rhs` combination, with that number as `n_variants`."""
    variants = df.select(*lhs, *rhs).distinct()
    return (variants.groupBy(*lhs).agg(F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") > 1))


def determined_columns(df: DataFrame, lhs: list[str]) -> DataFrame:
    """(column_name, determined): columns holding a single value (NULL a value)
    within every group of `lhs`.  One grouped pass with min, max and counts."""
    others = [c for c in df.columns if c not in lhs]
    aggs = []
    for c in others:
        n_non_null = F.count(F.col(c))
        single = (F.min(c).eqNullSafe(F.max(c))
                  & ((n_non_null == 0) | (n_non_null == F.count(F.lit(1)))))
        aggs.append(single.alias(c))
    per_group = df.groupBy(*lhs).agg(*aggs)
    overall = per_group.agg(*[F.coalesce(F.bool_and(c), F.lit(True)).alias(c) for c in others])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("determined"))
                      for c in others])
    return overall.select(F.inline(stack))


def discover_dependencies(spark: SparkSession, df: DataFrame, cols: list[str],
                          max_lhs: int = 2) -> DataFrame:
    """Minimal non-trivial dependencies X -> A with |X| <= max_lhs that hold.

    X -> A holds when X and X+A have equally many distinct combinations; the
    empty set determines A when A is constant.  lhs is sorted by name.
    """
    counts = subset_counts(df, cols, max_lhs + 1)
    order = {c: i for i, c in enumerate(cols)}

    def count(s):
        return 1 if not s else counts[tuple(sorted(s, key=order.get))]

    holds = {}
    for k in range(0, max_lhs + 1):
        for x in combinations(cols, k):
            for a in cols:
                if a not in x:
                    holds[(x, a)] = count(x) == count(x + (a,))
    rows = []
    for (x, a), ok in holds.items():
        if not ok or len(x) == 0:
            continue
        minimal = not any(holds[(y, a)] for j in range(len(x)) for y in combinations(x, j))
        if minimal:
            rows.append((sorted(x), a))
    return spark.createDataFrame(rows, "lhs array<string>, rhs string")


def discover_keys(spark: SparkSession, df: DataFrame, cols: list[str],
                  max_size: int = 3) -> DataFrame:
    """Superkeys of at most `max_size` columns over the distinct rows, each
    flagged `minimal` when no proper subset is a superkey; cols sorted by name."""
    counts = subset_counts(df, cols, max_size)
    n_rows = df.select(*[_null_aware(c).alias(c) for c in cols]).distinct().count()
    superkeys = {s for s, n in counts.items() if n == n_rows}
    rows = []
    for s in sorted(superkeys, key=lambda t: (len(t), sorted(t))):
        minimal = not any(y in superkeys for j in range(1, len(s)) for y in combinations(s, j))
        rows.append((sorted(s), minimal))
    return spark.createDataFrame(rows, "cols array<string>, minimal boolean")


def relational_divide(pairs: DataFrame, entity: str, item: str, required: list) -> DataFrame:
    """Entities (non-NULL) linked to every required item; repeats count once.
    An empty requirement gives no rows."""
    if not required:
        return pairs.select(entity).limit(0)
    hits = (pairs.where(F.col(entity).isNotNull() & F.col(item).isin(*required))
            .select(entity, item).distinct())
    return (hits.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == len(set(required))).select(entity))


def only_matching(df: DataFrame, key: str, predicate, value_col: str) -> DataFrame:
    """Keys with at least one row where `predicate` is true and none where it is
    false; rows whose `value_col` is NULL are ignored."""
    rows = df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    return (rows.groupBy(key)
            .agg(F.count_if(predicate).alias("ok"), F.count_if(~predicate).alias("bad"))
            .where((F.col("ok") > 0) & (F.col("bad") == 0)).select(key))


def distinct_projection(df: DataFrame, cols: list[str], not_null: list[str] = ()) -> DataFrame:
    """Distinct rows of a projection (NULLs equal), optionally without NULLs in some columns."""
    out = df
    for c in not_null:
        out = out.where(F.col(c).isNotNull())
    return out.select(*cols).distinct()


def write_catalog_table(spark: SparkSession, df: DataFrame, database: str, name: str,
                        location: str) -> None:
    """Replace a catalog table: data goes to a new folder, then the table is
    re-pointed to it, so readers see the old or the new version, never a mix."""
    df.write.mode("errorifexists").parquet(location)
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
