"""Jobs over the two denormalized wine masters (`wine_production`, `wine_sales`):
normalization, dependency and key profiling, division, anti-joins and updates.

Each query function takes (spark, root) and returns a DataFrame.  The SQL
constants state the same results for DuckDB, over views named like the
tables, and are what the tests compare against.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import relational as R
from atelier.operators.tables import insert_rows
from atelier.session import work_dir
from atelier.sources.tables import read_table

# Columns profiled for functional dependencies of the sales master.
SALES_DEPENDENCY_COLUMNS = ["nv", "cru", "degre", "mill", "lieu", "nb", "nom", "type", "region"]
# Wines a client must have bought to count as buying "all" of them.
REQUIRED_WINES = [1, 2]
STRONG_DEGREE = 12.0
BULK_QUANTITY = 100
REGION_VOLUME_THRESHOLD = 1000

# The six relations of the normalized schema: name -> (source masters, columns, non-NULL columns).
RELATIONS = {
    "wine": (["wine_production", "wine_sales"], ["nv", "cru", "degre", "mill"], []),
    "producer": (["wine_production"], ["np", "nom", "prenom", "region"], []),
    "production": (["wine_production"], ["nv", "qte", "np"], ["qte"]),
    "purchase": (["wine_sales"], ["nv", "dates", "lieu", "qte", "nb"], ["nv", "nb"]),
    "client": (["wine_sales"], ["nb", "nom", "prenom", "type"], []),
    "location": (["wine_sales"], ["lieu", "region"], []),
}


def relation(spark: SparkSession, root: str, name: str) -> DataFrame:
    sources, cols, not_null = RELATIONS[name]
    parts = [R.distinct_projection(read_table(spark, root, s), cols, not_null) for s in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if len(parts) > 1 else out


def normalize_wine(spark: SparkSession, root: str, database: str = "wine",
                   out_dir: str | None = None) -> DataFrame:
    """Write the six relations as catalog tables (replacing earlier versions)
    and return the purchase relation."""
    out_dir = out_dir or work_dir(spark, "wine-normalized")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    version = out_dir.rstrip("/").rsplit("/", 1)[-1]
    for name in RELATIONS:
        R.write_catalog_table(spark, relation(spark, root, name), database, name,
                              f"{out_dir}/{name}/{version}")
    return spark.table(f"`{database}`.`purchase`")


NORMALIZE_WINE_SQL = """
SELECT DISTINCT nv, dates, lieu, qte, nb FROM wine_sales
WHERE nv IS NOT NULL AND nb IS NOT NULL
"""


def check_dependency(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "wine_sales")
    return R.check_dependency(sales, ["nb"], ["nom", "prenom", "type"])


CHECK_DEPENDENCY_SQL = """
SELECT nb, count(*) AS n_variants
FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales) v
GROUP BY nb HAVING count(*) > 1
"""


def determined_columns(spark: SparkSession, root: str) -> DataFrame:
    return R.determined_columns(read_table(spark, root, "wine_sales"), ["lieu"])


def discover_dependencies(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "wine_sales")
    return R.discover_dependencies(spark, sales, SALES_DEPENDENCY_COLUMNS, max_lhs=2)


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    production = read_table(spark, root, "wine_production")
    return R.discover_keys(spark, production, production.columns, max_size=3)


def clients_buying_all(spark: SparkSession, root: str) -> DataFrame:
    return R.relational_divide(read_table(spark, root, "wine_sales"), "nb", "nv", REQUIRED_WINES)


CLIENTS_BUYING_ALL_SQL = """
SELECT nb FROM (SELECT DISTINCT nb, nv FROM wine_sales WHERE nb IS NOT NULL AND nv IN (1, 2)) t
GROUP BY nb HAVING count(*) = 2
"""


def clients_only_strong_wines(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "wine_sales").where(F.col("nv").isNotNull())
    return R.only_matching(sales, "nb", F.col("degre") >= STRONG_DEGREE, "degre")


CLIENTS_ONLY_STRONG_WINES_SQL = """
SELECT nb FROM wine_sales
WHERE nb IS NOT NULL AND nv IS NOT NULL AND degre IS NOT NULL
GROUP BY nb
HAVING sum(CASE WHEN degre >= 12.0 THEN 1 ELSE 0 END) > 0
   AND sum(CASE WHEN degre < 12.0 THEN 1 ELSE 0 END) = 0
"""


def bulk_buyer_clients(spark: SparkSession, root: str) -> DataFrame:
    """The client relation with type 'grossiste' for clients whose distinct
    purchases total more than the bulk quantity."""
    clients = relation(spark, root, "client")
    totals = (relation(spark, root, "purchase").groupBy("nb")
              .agg(F.sum("qte").alias("total")).where(F.col("total") > BULK_QUANTITY)
              .select("nb", F.lit(True).alias("bulk")))
    return (clients.join(totals, "nb", "left")
            .select("nb", "nom", "prenom",
                    F.when(F.col("bulk"), F.lit("grossiste")).otherwise(F.col("type")).alias("type")))


def flag_bulk_buyers(spark: SparkSession, root: str, database: str = "wine",
                     out_dir: str | None = None) -> DataFrame:
    """Replace the client catalog table with a version where bulk buyers are
    'grossiste'; the new data is written to a new folder and the table is
    re-pointed to it in one catalog operation."""
    out_dir = out_dir or work_dir(spark, "wine-client")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    updated = bulk_buyer_clients(spark, root)
    R.write_catalog_table(spark, updated, database, "client", f"{out_dir}/client")
    return spark.table(f"`{database}`.`client`")


FLAG_BULK_BUYERS_SQL = """
WITH client AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales),
purchase AS (SELECT DISTINCT nv, dates, lieu, qte, nb FROM wine_sales
             WHERE nv IS NOT NULL AND nb IS NOT NULL),
bulk AS (SELECT nb FROM purchase GROUP BY nb HAVING sum(qte) > 100)
SELECT c.nb, c.nom, c.prenom,
       CASE WHEN c.nb IN (SELECT nb FROM bulk) THEN 'grossiste' ELSE c.type END AS type
FROM client c
"""


def wines_never_sold(spark: SparkSession, root: str) -> DataFrame:
    produced = read_table(spark, root, "wine_production").where(F.col("nv").isNotNull()).select("nv").distinct()
    sold = read_table(spark, root, "wine_sales").where(F.col("nv").isNotNull()).select("nv")
    return produced.join(sold, "nv", "left_anti")


WINES_NEVER_SOLD_SQL = """
SELECT DISTINCT nv FROM wine_production
WHERE nv IS NOT NULL AND nv NOT IN (SELECT nv FROM wine_sales WHERE nv IS NOT NULL)
"""


def region_volume_having(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "wine_sales").where(F.col("region").isNotNull())
    return (sales.groupBy("region")
            .agg(F.sum("qte").cast("long").alias("total_qte"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("total_qte") > REGION_VOLUME_THRESHOLD)
            .orderBy(F.desc("total_qte"), "region"))


REGION_VOLUME_HAVING_SQL = """
SELECT region, CAST(sum(qte) AS BIGINT) AS total_qte, count(*) AS n_rows
FROM wine_sales WHERE region IS NOT NULL
GROUP BY region HAVING sum(qte) > 1000
ORDER BY total_qte DESC, region
"""


def producers_not_clients(spark: SparkSession, root: str) -> DataFrame:
    producers = read_table(spark, root, "wine_production").select("nom", "prenom")
    clients = read_table(spark, root, "wine_sales").select("nom", "prenom")
    return producers.subtract(clients)


PRODUCERS_NOT_CLIENTS_SQL = """
SELECT nom, prenom FROM wine_production
EXCEPT
SELECT nom, prenom FROM wine_sales
"""


def wine_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the six relations: position, type, and the relation's
    rows, missing values and distinct values; one aggregate per relation."""
    reports = []
    for name in RELATIONS:
        table = relation(spark, root, name)
        columns = [F.struct(F.lit(column).alias("column_name"), F.lit(at).alias("position"), F.lit(kind).alias("data_type"),
                            F.count(F.lit(1)).alias("n_rows"), (F.count(F.lit(1)) - F.count(column)).alias("n_nulls"),
                            F.count_distinct(column).alias("n_distinct")) for at, (column, kind) in enumerate(table.dtypes)]
        reports.append(table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


GOOD_CLIENTS = ["restaurant", "grossiste"]


def compare_snapshot_with_view(spark: SparkSession, root: str, database: str = "wine_clients") -> DataFrame:
    """Clients found in a live view of good clients or in a table stored from
    it before bulk buyers were flagged, with where each is found."""
    folder = work_dir(spark, "wine-snapshot")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    R.write_catalog_table(spark, relation(spark, root, "client"), database, "client", f"{folder}/client")
    kinds = ", ".join(f"'{kind}'" for kind in GOOD_CLIENTS)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.good_clients AS "
              f"SELECT DISTINCT nb, nom, prenom, type FROM `{database}`.client WHERE type IN ({kinds})")
    R.write_catalog_table(spark, spark.table(f"`{database}`.good_clients"), database, "good_clients_snapshot", f"{folder}/snapshot")
    flag_bulk_buyers(spark, root, database, f"{folder}/updated")
    found = [spark.table(f"`{database}`.{name}").withColumn("live", F.lit(live))
             for name, live in (("good_clients", True), ("good_clients_snapshot", False))]
    return found[0].unionByName(found[1]).groupBy("nb", "nom", "prenom", "type").agg(
        F.max("live").alias("in_view"), F.max(~F.col("live")).alias("in_snapshot"))


COMPARE_SNAPSHOT_WITH_VIEW_SQL = """
WITH c AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales),
t AS (SELECT nb FROM (SELECT DISTINCT nv, dates, lieu, qte, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL)
      GROUP BY nb HAVING sum(qte) > 100),
u AS (SELECT DISTINCT nb, nom, prenom, CASE WHEN nb IN (SELECT nb FROM t) THEN 'grossiste' ELSE type END AS type FROM c),
both_sides AS (SELECT *, true AS live FROM u UNION ALL SELECT *, false FROM c)
SELECT nb, nom, prenom, type, bool_or(live) AS in_view, bool_or(NOT live) AS in_snapshot
FROM both_sides WHERE type IN ('restaurant', 'grossiste') GROUP BY ALL
"""


LATER_PURCHASES = "2015-01-01"


def append_new_sales(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Append later purchases to the purchase table, and show which idle clients they win.

    A stored snapshot keeps the clients that had no purchase before; a view
    follows the purchase table.  The catalog tables lie in `database`, by
    default one of its own for every run.
    """
    database = database or f"wine_sales_{uuid.uuid4().hex[:12]}"
    folder = work_dir(spark, "wine-append")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    purchases = relation(spark, root, "purchase")
    later = F.coalesce(F.col("dates") >= F.lit(LATER_PURCHASES).cast("date"), F.lit(False))
    R.write_catalog_table(spark, relation(spark, root, "client"), database, "client", f"{folder}/client")
    R.write_catalog_table(spark, purchases.where(~later), database, "purchase", f"{folder}/purchase")
    count = lambda name: spark.table(f"`{database}`.purchase").groupBy("nb").agg(F.count("*").alias(name))
    count("old_purchases").write.parquet(f"{folder}/before")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.idle_clients AS SELECT * FROM `{database}`.client c "
              f"WHERE NOT EXISTS (SELECT 1 FROM `{database}`.purchase p WHERE p.nb = c.nb)")
    R.write_catalog_table(spark, spark.table(f"`{database}`.idle_clients"), database, "idle_snapshot", f"{folder}/snapshot")
    insert_rows(spark, f"`{database}`.purchase", purchases.where(later))

    idle = lambda table, name: spark.table(f"`{database}`.{table}").select("nb").distinct().withColumn(name, F.lit(True))
    joined = spark.table(f"`{database}`.client").where("nb is not null").join(spark.read.parquet(f"{folder}/before"), "nb", "left") \
        .join(count("all_purchases"), "nb", "left").join(idle("idle_snapshot", "in_snapshot"), "nb", "left").join(idle("idle_clients", "in_view"), "nb", "left") \
        .na.fill(0, ["old_purchases", "all_purchases"]).na.fill(False, ["in_snapshot", "in_view"])
    return joined.select("nb", "nom", "prenom", "type", "old_purchases", (F.col("all_purchases") - F.col("old_purchases")).alias("new_purchases"),
                         "in_snapshot", "in_view")


APPEND_NEW_SALES_SQL = """
WITH c AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
p AS (SELECT DISTINCT nv, dates, lieu, qte, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL),
n AS (SELECT nb, count(*) AS every, count(*) FILTER (WHERE dates >= DATE '2015-01-01') AS new FROM p GROUP BY nb)
SELECT c.nb, nom, prenom, type, coalesce(every - new, 0) AS old_purchases, coalesce(new, 0) AS new_purchases,
       coalesce(every - new, 0) = 0 AS in_snapshot, coalesce(every, 0) = 0 AS in_view
FROM c LEFT JOIN n ON c.nb = n.nb
"""
