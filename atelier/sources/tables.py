"""Readers and writers for the tables the jobs consume and produce.

Tables are stored one Parquet file (or folder) per table under a root folder;
`read_table(spark, root, name)` is the one place that turns a name into a
path.  The other readers cover the delimited, line and knowledge-base text
formats the jobs also accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import ship_package


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columnar scan of one stored table; filters and projections push down.

    Also makes the library importable on executors (see `ship_package`),
    since several jobs over these tables use pandas UDFs.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema=None, infer: bool = False) -> DataFrame:
    """CSV/TSV scan with quotes escaped by doubling (RFC 4180 style)."""
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


#: Stands for a quoted empty field while a file is read.
_EMPTY = "\x00"


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, every column as the text it holds.

    Fields may hold commas, line breaks, outer white space and doubled quotes.
    An empty field is NULL; a quoted empty field is an empty text.  A file is
    read by one task, as line breaks inside fields forbid splitting it."""
    fields = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n")
              .option("quote", '"').option("escape", '"').option("emptyValue", _EMPTY).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return fields.select(*(F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in fields.columns))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column named `value`."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet sink; `mode` is `errorifexists` (fail if present) or `overwrite`."""
    df.write.mode(mode).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "overwrite") -> None:
    df.write.mode(mode).option("sep", sep).option("header", header) \
        .option("quote", '"').option("escape", '"').csv(path)


def write_tab_lines(df: DataFrame, path: str, cols: list[str], mode: str = "overwrite") -> None:
    """Tab-separated text lines without header or quoting."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)
