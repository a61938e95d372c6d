"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A target of 1.6 times the source's size
means one certain copy of every document and a sample that holds the other 0.6.
The sample is Pareto's order sampling: a document with random number u and
inclusion probability p has rank (u / (1 - u)) / (p / (1 - p)), and the lowest
ranks are taken until the words are there.  Random numbers are hashes of the
document, so reruns agree.

No source is sorted in one place.  Words are summed in 1,024 bins of the rank,
then in as many bins inside the bin where the target falls, and only documents
of that last small bin are put in order.  One more document, whose size comes
nearest to what is still missing, closes the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.session import work_dir
from atelier.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
RANK_BITS = 52
BIN_SHIFTS = (42, 32, 0)


def sized(docs: DataFrame) -> DataFrame:
    """`docs` with _size (its words; 0 for null) and _mark, which tells apart rows that differ in id or text."""
    return docs.withColumns({"_size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
                             "_mark": F.xxhash64("doc_id", "text")})


def with_random(rows: DataFrame) -> DataFrame:
    """`rows` with _random, a number in (0, 1) from _mark; rows with equal marks are numbered, so each has its own."""
    again = F.row_number().over(Window.partitionBy("_mark").orderBy(F.lit(0)))
    number = (F.pmod(F.xxhash64("_mark", again), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return rows.withColumn("_random", number).drop("_mark")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, _size).

    Sources in code-point order, null last, take the weights in turn.  Targets
    are proportional to the weights, but none exceeds `max_copies` times its
    source; the excess is shared among the others by weight.  With sources
    ordered by limit per weight, those that reach their limit come first, so
    running sums find the common level without repeated rounds.
    """
    per_source = sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = per_source.withColumn("weight", weight).withColumn("limit", max_copies * F.col("source_size"))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) * total_share
    # the level per unit of weight if this source and all after it stay below their limits
    level = F.greatest(total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.lit(0.0)) / F.sum("weight").over(after)
    leveled = limits.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
        .over(everything)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return leveled.select("source", "source_size", target.alias("target"))


def _ranked(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's certain copies, the words its source still wants, and its place in the Pareto order."""
    known = sources.withColumnRenamed("source", "_source")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    joined = rows.join(known, rows.source.eqNullSafe(known._source), "left").drop("_source").withColumn("_whole", F.floor(share))
    p = share - F.col("_whole")
    odds = (F.col("_random") / (1 - F.col("_random"))) / (p / (1 - p))
    return joined.withColumns({
        "_open": F.col("target") - F.col("_whole") * F.col("source_size"),
        "_rank": F.when(p > 0, F.floor(odds / (1 + odds) * float(1 << RANK_BITS)))})


def sampling_plan(rows: DataFrame, folder: str) -> DataFrame:
    """One row per source: its target, the rank below which documents are taken, and the rank of the closing one.

    `rows` has source, _size and _random, and is read several times.
    """
    spark = rows.sparkSession
    source_targets(rows).coalesce(1).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    ranked = _ranked(rows, targets).where("_rank is not null and _size > 0").select("source", "_size", "_rank", "_open")
    left = ranked
    for shift in BIN_SHIFTS:
        place = F.shiftright("_rank", shift)
        words = left.groupBy("source", "_open", place.alias("bin")).agg(F.sum("_size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        cut = words.withColumn("running", running).where("running > _open").groupBy("source").agg(
            F.min(F.struct("bin", (F.col("_open") - F.col("running") + F.col("words")).alias("gap"))).alias("x"))
        cut.select(F.col("source").alias("_source"), "x.*").coalesce(1).write.parquet(f"{folder}/cut-{shift}")
        cuts = spark.read.parquet(f"{folder}/cut-{shift}")
        left = ranked.join(cuts, ranked.source.eqNullSafe(cuts._source)).where(place == F.col("bin")).select(
            "source", "_size", "_rank", F.col("gap").alias("_open"))
    closing = ranked.join(cuts, ranked.source.eqNullSafe(cuts._source)).where("_rank >= bin and _size < 2 * gap") \
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("_size") - F.col("gap")), "_rank"))["_rank"].alias("_closing"))
    closing.withColumnRenamed("source", "_source").coalesce(1).write.parquet(f"{folder}/closing")
    last = spark.read.parquet(f"{folder}/closing")
    limits = cuts.select(F.col("_source").alias("_cut_source"), F.col("bin").alias("_below"))
    targets.join(limits, targets.source.eqNullSafe(limits._cut_source), "left") \
        .join(last, targets.source.eqNullSafe(last._source), "left") \
        .select("source", "source_size", "target", "_below", "_closing").coalesce(1).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """`rows` (see `sized` and `with_random`) with source_size, target and copies, the times the mix repeats each document."""
    picked = (F.col("_rank") < F.col("_below")) | (F.col("_rank") == F.col("_closing"))
    copies = F.col("_whole") + F.coalesce(picked, F.col("_rank") == F.col("_closing"), F.lit(False)).cast("long")
    return _ranked(rows, plan).withColumn("copies", copies).drop("_whole", "_open", "_rank", "_below", "_closing", "_random")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of `docs`.

    Reads doc_id, text and source.  A null source is a source of its own.
    Documents without words add nothing to a target; they stay as often as
    their source has certain copies.  An empty table gives an empty mix.
    """
    folder = work_dir(docs.sparkSession, "mixing")
    with_random(sized(docs).select("source", "_size", "_mark")).write.parquet(f"{folder}/sizes")
    plan = sampling_plan(docs.sparkSession.read.parquet(f"{folder}/sizes"), folder)
    own = sized(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")).drop("doc_id", "text")
    return with_copies(with_random(own), plan).where("copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    folder = work_dir(spark, "mixing")
    sizes = sized(read_table(spark, sf_dir, "documents")).select("doc_id", "source", "_size", "_mark")
    with_random(sizes).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    return with_copies(rows, sampling_plan(rows, folder)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("copies")).alias("taken"))
