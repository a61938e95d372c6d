"""Cleaning and profiling operators for raw exports: lenient casts, repairs of
shifted fields, fills, value and NULL counts, numeric summaries and histograms.

All of them are single-pass projections, filters or global aggregates;
profiles aggregate every column in one pass and unpivot the one-row result,
so no single column's values are ever grouped into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unpivot_row(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row table with columns `<name>__<field>` into one row per name."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return row_df.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null) for every column, in column order."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__n_null") for c in df.columns])
    return unpivot_row(row, df.columns, ["n_null"])


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency `n` of each distinct combination (NULL a value), largest first."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), *[F.asc_nulls_first(c) for c in cols]))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, sample stddev, min, quartiles (linear interpolation) and max per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.percentile(v, F.lit(0.25)).alias(f"{c}__q1"),
                 F.percentile(v, F.lit(0.5)).alias(f"{c}__median"),
                 F.percentile(v, F.lit(0.75)).alias(f"{c}__q3"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs)
    return unpivot_row(row, cols, ["n", "mean", "stddev", "min", "q1", "median", "q3", "max"])


def nice_step(span: float, target_bins: int = 20) -> float:
    """Round bin step: 1, 2, 5 or 10 times a power of ten, switching at the
    square roots of 50, 10 and 2 of span / target_bins over the power."""
    raw = span / target_bins
    power = 10 ** math.floor(math.log10(raw))
    ratio = raw / power
    if ratio >= math.sqrt(50):
        return 10 * power
    if ratio >= math.sqrt(10):
        return 5 * power
    if ratio >= math.sqrt(2):
        return 2 * power
    return power


def histogram(spark: SparkSession, values: DataFrame, col: str, low: float, high: float,
              step: float) -> DataFrame:
    """(lower, upper, count) per bin of width `step` from `low`; bins are closed
    on the left, the domain maximum falls in the last bin, values outside
    [low, high] are dropped, and empty bins are kept with count 0."""
    n_bins = max(int(math.ceil((high - low) / step)), 1)
    v = F.col(col).cast("double")
    idx = F.least(F.floor((v - F.lit(low)) / F.lit(step)).cast("int"), F.lit(n_bins - 1))
    counts = (values.where(v.isNotNull() & (v >= low) & (v <= high))
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select((F.lit(low) + F.col("bin") * F.lit(step)).alias("lower"),
                    (F.lit(low) + (F.col("bin") + 1) * F.lit(step)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
