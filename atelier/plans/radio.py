"""Sensor geolocation jobs over radio receptions (`receptions`, `positions`):
station catalog, signal fingerprints, link quality, nearest-neighbour and
tree-model locators, distance error reports and the aggregates behind the
signal charts.

A fingerprint is a message's signal per station as a dense vector over the
station catalog (absent or NULL readings read as 0).  The catalog is small
(hundreds to thousands of stations) while messages are many, so vectors are
built by grouping receptions per message and placing values by station index
from a broadcast catalog whose size is checked.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.geo import haversine_m, vincenty_udf
from atelier.operators import clustering as CL
from atelier.operators.knn import knn_join
from atelier.operators.percentiles import percentile
from atelier.session import work_dir
from atelier.sources.tables import read_table

NEIGHBOURS = 8
QUALITY_EXCELLENT_DBM = -114.0
QUALITY_AVERAGE_DBM = -127.0
QUALITY_MIN_STATIONS = 3
HEATMAP_BINS = 90
MAP_PIXELS = 700
SIGNAL_BIN_DB = 5.0
SIGNAL_BIN_START = -160.0
DENSITY_GRID = (-160.0, -60.0, 0.5)
ERROR_BIN_M = 1000.0
STATION_CLUSTERS = 5
HOLDOUT_SEED = 7
# A station catalog above this many rows is joined rather than broadcast.
MAX_BROADCAST_STATIONS = 100_000
#: A station farther than this from every message it heard is not where the survey puts it.
MAX_HEARING_M = 100_000.0


def _receptions(spark, root):
    return read_table(spark, root, "receptions")


def _positions(spark, root):
    return read_table(spark, root, "positions")


def station_catalog_of(receptions: DataFrame) -> DataFrame:
    """(bsid, idx, bs_lat, bs_lng, n_rows): distinct stations numbered from 0 in bsid order."""
    per_station = (receptions.groupBy("bsid")
                   .agg(F.min(F.struct("bs_lat", "bs_lng")).alias("c"), F.count(F.lit(1)).alias("n_rows")))
    w = Window.orderBy("bsid")
    return per_station.select("bsid", (F.row_number().over(w) - 1).cast("int").alias("idx"),
                              F.col("c.bs_lat").alias("bs_lat"), F.col("c.bs_lng").alias("bs_lng"),
                              "n_rows")


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return station_catalog_of(_receptions(spark, root))


STATION_CATALOG_SQL = """
SELECT bsid, CAST(row_number() OVER (ORDER BY bsid) - 1 AS INTEGER) AS idx,
       arg_min(bs_lat, (bs_lat, bs_lng)) AS bs_lat, arg_min(bs_lng, (bs_lat, bs_lng)) AS bs_lng,
       count(*) AS n_rows
FROM receptions GROUP BY bsid
"""


def station_readings(receptions: DataFrame) -> DataFrame:
    """(messid, bsid, rssi, n): one reading per message and station — the latest
    non-NULL one (ties by the greater rssi), NULL when all are NULL — and the
    number of rows behind it."""
    pick = F.max_by("rssi", F.struct(F.col("rssi").isNotNull(), F.col("time_ux"), F.col("rssi")))
    return (receptions.groupBy("messid", "bsid")
            .agg(pick.alias("rssi"), F.count(F.lit(1)).alias("n"), F.min("did").alias("did")))


def signal_fingerprints_of(receptions: DataFrame) -> DataFrame:
    readings = station_readings(receptions)
    return (readings.groupBy("messid")
            .agg(F.min("did").alias("did"), F.sum("n").cast("long").alias("n_receptions"),
                 F.array_sort(F.collect_list(F.struct("bsid", "rssi"))).alias("entries"))
            .select("messid", "did", "n_receptions", F.map_from_entries("entries").alias("signal")))


def signal_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return signal_fingerprints_of(_receptions(spark, root))


def sparse_fingerprints(receptions: DataFrame, fill: float = 0.0) -> tuple[DataFrame, int]:
    """(messid, did, n_receptions, vec) and the number of stations; vec maps the
    catalog numbers of the stations that heard the message to their signal."""
    catalog = station_catalog_of(receptions).select("bsid", "idx")
    n_stations = catalog.count()
    readings = station_readings(receptions)
    if n_stations <= MAX_BROADCAST_STATIONS:
        catalog = F.broadcast(catalog)
    placed = readings.join(catalog, "bsid")
    return (placed.groupBy("messid")
               .agg(F.min("did").alias("did"), F.sum("n").cast("long").alias("n_receptions"),
                    F.map_from_entries(F.collect_list(F.struct("idx", F.coalesce("rssi", F.lit(fill)))))
                    .alias("vec"))), n_stations


def fingerprint_vectors(receptions: DataFrame, fill: float = 0.0) -> DataFrame:
    """(messid, did, n_receptions, vec): dense signal vectors over the station catalog."""
    per_msg, n_stations = sparse_fingerprints(receptions, fill)
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_stations - 1)),
                      lambda i: F.coalesce(F.col("vec")[i], F.lit(fill)))
    return per_msg.select("messid", "did", "n_receptions", vec.alias("vec"))


def link_quality_of(receptions: DataFrame) -> DataFrame:
    per_msg = receptions.groupBy("messid").agg(F.max("rssi").alias("best_rssi"),
                                               F.count_distinct("bsid").alias("n_stations"))
    return per_msg.select("messid", "best_rssi", "n_stations", quality_expr().alias("quality"))


def quality_expr():
    best, n = F.col("best_rssi"), F.col("n_stations")
    return (F.when((best > QUALITY_EXCELLENT_DBM) & (n >= QUALITY_MIN_STATIONS), "EXCELLENT")
            .when(best > QUALITY_EXCELLENT_DBM, "GOOD")
            .when((best > QUALITY_AVERAGE_DBM) & (n >= QUALITY_MIN_STATIONS), "GOOD")
            .when(best > QUALITY_AVERAGE_DBM, "AVERAGE")
            .otherwise("LIMIT"))


def link_quality(spark: SparkSession, root: str) -> DataFrame:
    return link_quality_of(_receptions(spark, root))


LINK_QUALITY_SQL = """
WITH m AS (SELECT messid, max(rssi) AS best_rssi, count(DISTINCT bsid) AS n_stations
           FROM receptions GROUP BY messid)
SELECT messid, best_rssi, n_stations,
       CASE WHEN best_rssi > -114 AND n_stations >= 3 THEN 'EXCELLENT'
            WHEN best_rssi > -114 THEN 'GOOD'
            WHEN best_rssi > -127 AND n_stations >= 3 THEN 'GOOD'
            WHEN best_rssi > -127 THEN 'AVERAGE' ELSE 'LIMIT' END AS quality
FROM m
"""


def true_positions(positions: DataFrame) -> DataFrame:
    """(messid, lat, lng): mean of each training message's GPS fixes."""
    return positions.groupBy("messid").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def _knn_predict(queries: DataFrame, train: DataFrame, truth: DataFrame, k: int,
                 exclude_group: bool = False) -> DataFrame:
    q = queries.select(F.col("messid").alias("qid"), "vec", *([F.col("did").alias("grp")] if exclude_group else []))
    p = train.select(F.col("messid").alias("pid"), "vec", *([F.col("did").alias("grp")] if exclude_group else []))
    nn = knn_join(q, p, k, exclude_group=exclude_group)
    return (nn.join(truth.withColumnRenamed("messid", "pid"), "pid")
            .groupBy("qid").agg(F.avg("lat").alias("pred_lat"), F.avg("lng").alias("pred_lng"))
            .withColumnRenamed("qid", "messid"))


def locate_messages_of(receptions: DataFrame, positions: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    truth = true_positions(positions)
    vectors = sparse_fingerprints(receptions)[0].persist()
    train = vectors.join(truth.select("messid"), "messid", "left_semi")
    targets = vectors.join(truth.select("messid"), "messid", "left_anti")
    predicted = _knn_predict(targets, train, truth, k)
    return (receptions.join(predicted, "messid")
            .select("messid", "bsid", "did", "rssi", F.col("pred_lat").alias("lat"),
                    F.col("pred_lng").alias("lng")))


def locate_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predict positions of messages without GPS fixes by 8-nearest-neighbour
    fingerprint regression; write them, joined to their receptions, as CSV."""
    out_dir = out_dir or work_dir(spark, "located")
    located = locate_messages_of(_receptions(spark, root), _positions(spark, root))
    located.write.mode("overwrite").option("header", True).csv(f"{out_dir}/predictions")
    schema = "messid string, bsid long, did long, rssi double, lat double, lng double"
    return spark.read.option("header", True).schema(schema).csv(f"{out_dir}/predictions")


def locate_messages_by_device_cv(spark: SparkSession, root: str) -> DataFrame:
    receptions, positions = _receptions(spark, root), _positions(spark, root)
    truth = true_positions(positions)
    vectors = sparse_fingerprints(receptions)[0].persist()
    train = vectors.join(truth.select("messid"), "messid", "left_semi")
    predicted = _knn_predict(train, train, truth, NEIGHBOURS, exclude_group=True)
    return (train.select("messid", "did").join(truth, "messid").join(predicted, "messid")
            .select("messid", "did", "lat", "lng", "pred_lat", "pred_lng",
                    haversine_m(F.col("lat"), F.col("lng"), F.col("pred_lat"), F.col("pred_lng"))
                    .alias("error_m")))


def centroid_estimates(receptions: DataFrame, positions: DataFrame) -> DataFrame:
    """(messid, lat, lng, est_lat, est_lng): true position and the mean
    coordinates of the distinct stations that heard each training message."""
    truth = true_positions(positions)
    stations = receptions.select("messid", "bsid", "bs_lat", "bs_lng").distinct()
    est = stations.groupBy("messid").agg(F.avg("bs_lat").alias("est_lat"), F.avg("bs_lng").alias("est_lng"))
    return truth.join(est, "messid")


def _scalar(df: DataFrame, expr) -> float | None:
    return df.agg(expr.alias("v")).first()["v"]


def spherical_error_report(spark: SparkSession, root: str) -> DataFrame:
    est = centroid_estimates(_receptions(spark, root), _positions(spark, root))
    errors = est.select("messid", haversine_m(F.col("lat"), F.col("lng"), F.col("est_lat"),
                                              F.col("est_lng")).alias("error_m")).persist()
    p80 = _scalar(errors, F.percentile("error_m", F.lit(0.8)))
    return errors.select("messid", "error_m", F.lit(p80).cast("double").alias("p80_m"))


def compare_locators(spark: SparkSession, root: str) -> DataFrame:
    """Mean and 80th percentile error of three ways to locate messages of devices not trained on; the best is marked.

    `centroid` takes the mean place of the stations heard, `mean` and
    `inverse_distance` the places of the nearest fingerprints of other devices.
    """
    receptions, positions = _receptions(spark, root), _positions(spark, root)
    truth = true_positions(positions)
    folder = work_dir(spark, "locators")
    sparse_fingerprints(receptions)[0].join(truth.select("messid"), "messid", "left_semi").write.parquet(f"{folder}/vectors")
    train = spark.read.parquet(f"{folder}/vectors")
    near = knn_join(train.select(F.col("messid").alias("qid"), "vec", F.col("did").alias("grp")),
                    train.select(F.col("messid").alias("pid"), "vec", F.col("did").alias("grp")), NEIGHBOURS, exclude_group=True)
    placed = near.join(truth.withColumnRenamed("messid", "pid"), "pid")
    # at distance 0 the weights would be infinite: then only those neighbours count, equally
    weight = F.when(F.col("distance") == 0, 1.0)
    away = F.when(F.col("distance") > 0, 1 / F.col("distance"))

    def weighted(c: str):
        return F.coalesce(F.sum(weight * F.col(c)) / F.sum(weight), F.sum(away * F.col(c)) / F.sum(away))

    guesses = placed.groupBy(F.col("qid").alias("messid")).agg(F.struct(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).alias("mean"),
                                                               F.struct(weighted("lat").alias("lat"), weighted("lng").alias("lng")).alias("inverse_distance"))
    error = lambda lat, lng: haversine_m(F.col("lat"), F.col("lng"), lat, lng)
    centroid = centroid_estimates(receptions, positions).select(F.lit("centroid").alias("method"), error(F.col("est_lat"), F.col("est_lng")).alias("error_m"))
    others = truth.join(guesses, "messid").select(F.explode(F.create_map(
        *(x for m in ("mean", "inverse_distance") for x in (F.lit(m), error(F.col(m)["lat"], F.col(m)["lng"]))))).alias("method", "error_m"))
    centroid.unionByName(others).write.parquet(f"{folder}/errors")
    errors = spark.read.parquet(f"{folder}/errors")
    means = {r["method"]: r for r in errors.groupBy("method").agg(F.count("*").alias("n"), F.avg("error_m").alias("mean")).collect()}
    worst = {m: percentile(errors.where(F.col("method") == m), "error_m", 0.8) for m in ("centroid", "mean", "inverse_distance")}
    least = min((p for p in worst.values() if p is not None), default=None)
    rows = [(m, means[m]["n"] if m in means else 0, means[m]["mean"] if m in means else None, p, p is not None and p == least) for m, p in worst.items()]
    return spark.createDataFrame(rows, "method string, n long, mean_error_m double, p80_error_m double, best boolean")


SPHERICAL_ERROR_REPORT_SQL = """
WITH t AS (SELECT messid, avg(lat) AS lat, avg(lng) AS lng FROM positions GROUP BY messid),
s AS (SELECT messid, avg(bs_lat) AS elat, avg(bs_lng) AS elng
      FROM (SELECT DISTINCT messid, bsid, bs_lat, bs_lng FROM receptions) GROUP BY messid),
e AS (SELECT t.messid, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS error_m
      FROM (SELECT t.messid,
                   pow(sin((radians(s.elat) - radians(t.lat)) / 2), 2)
                   + cos(radians(t.lat)) * cos(radians(s.elat))
                     * pow(sin((radians(s.elng) - radians(t.lng)) / 2), 2) AS a
            FROM t JOIN s ON s.messid = t.messid) t)
SELECT messid, error_m, (SELECT quantile_cont(error_m, 0.8) FROM e) AS p80_m FROM e
"""


def ellipsoid_error_report(spark: SparkSession, root: str) -> DataFrame:
    est = centroid_estimates(_receptions(spark, root), _positions(spark, root))
    geo = vincenty_udf(F.col("lat"), F.col("lng"), F.col("est_lat"), F.col("est_lng"))
    errors = (est.select(geo.alias("e"))
              .select(F.when(~F.isnan("e"), F.col("e")).alias("error_m"))
              .where(F.col("error_m").isNotNull()).persist())
    stats = errors.agg(F.count(F.lit(1)).alias("n"), F.max("error_m").alias("mx"),
                       F.percentile("error_m", F.lit(0.8)).alias("p80")).first()
    if not stats["n"]:
        return spark.createDataFrame([], "bin_m double, cum_pct double, p80_m double")
    n_bins = int(math.floor(stats["mx"] / ERROR_BIN_M)) + 1
    counts = errors.groupBy(F.floor(F.col("error_m") / ERROR_BIN_M).cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("c"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    running = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bins.join(counts, "bin", "left")
            .select((F.col("bin") * ERROR_BIN_M).cast("double").alias("bin_m"),
                    (F.sum(F.coalesce("c", F.lit(0))).over(running) * 100.0 / stats["n"]).alias("cum_pct"),
                    F.lit(stats["p80"]).cast("double").alias("p80_m")))


def _holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.pmod(F.xxhash64(F.lit(HOLDOUT_SEED), F.col("messid")), F.lit(10)) == 0
    return df.where(~test), df.where(test)


def _tree_locator(spark: SparkSession, root: str, make_model) -> DataFrame:
    receptions, positions = _receptions(spark, root), _positions(spark, root)
    truth = true_positions(positions)
    vectors = fingerprint_vectors(receptions).join(truth, "messid")
    features = VectorAssembler(inputCols=["fp", "did_d", "n_d"], outputCol="features").transform(
        vectors.select("messid", "lat", "lng", array_to_vector("vec").alias("fp"),
                       F.col("did").cast("double").alias("did_d"),
                       F.col("n_receptions").cast("double").alias("n_d")))
    features = features.select("messid", "lat", "lng", "features").persist()
    train, test = _holdout(features)
    lat_model = make_model("lat").fit(train)
    lng_model = make_model("lng").fit(train)
    pred = lng_model.transform(lat_model.transform(test).withColumnRenamed("prediction", "pred_lat"))
    return pred.select("messid", "pred_lat", F.col("prediction").alias("pred_lng"),
                       haversine_m(F.col("lat"), F.col("lng"), F.col("pred_lat"), F.col("prediction"))
                       .alias("error_m"))


def position_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Random forest per coordinate from fingerprints, device and reception count."""
    return _tree_locator(spark, root, lambda target: RandomForestRegressor(
        featuresCol="features", labelCol=target, numTrees=50, maxDepth=12, seed=HOLDOUT_SEED))


def position_boosted_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Squared-error gradient-boosted trees, one model per coordinate."""
    return _tree_locator(spark, root, lambda target: GBTRegressor(
        featuresCol="features", labelCol=target, maxIter=40, maxDepth=6, stepSize=0.2, seed=HOLDOUT_SEED))


def station_rssi_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th signal percentiles per station from
    mergeable sketches (rank error about 1/accuracy of the station's count)."""
    q = F.percentile_approx("rssi", [0.1, 0.5, 0.9], accuracy)
    return (_receptions(spark, root).groupBy("bsid")
            .agg(F.count("rssi").alias("n"), q.alias("q"))
            .select("bsid", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def rssi_kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of signal strength on the fixed grid, Scott's bandwidth.

    Values are first counted per distinct signal level (readings come in
    0.5 dB steps), then each level adds its weighted kernel to every grid
    point through a posexplode over the grid, so the cost is levels x grid.
    """
    lo, hi, step = DENSITY_GRID
    n_grid = int(round((hi - lo) / step)) + 1
    values = _receptions(spark, root).where(F.col("rssi").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("rssi").alias("sd")).first()
    n, sd = stats["n"], stats["sd"]
    if not n or not sd:
        return spark.createDataFrame([], "x double, density double")
    h = n ** (-0.2) * sd
    levels = values.groupBy("rssi").agg(F.count(F.lit(1)).alias("c"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(n_grid - 1)),
                       lambda i: F.col("c") * F.exp(-F.pow((F.lit(lo) + i * step - F.col("rssi")) / h, 2) / 2))
    contrib = levels.select(F.posexplode(grid).alias("i", "k"))
    norm = n * h * math.sqrt(2 * math.pi)
    return (contrib.groupBy("i").agg(F.sum("k").alias("s"))
            .select((F.lit(lo) + F.col("i") * step).alias("x"), (F.col("s") / norm).alias("density")))


def weighted_kmeans(spark: SparkSession, root: str, k: int = STATION_CLUSTERS) -> DataFrame:
    """K-means of station coordinates weighted by reception count, started from
    the k stations of smallest id; clusters numbered by total weight."""
    points = (_receptions(spark, root).groupBy("bsid", "bs_lat", "bs_lng")
              .agg(F.count(F.lit(1)).alias("w"))
              .select("bsid", F.array("bs_lat", "bs_lng").alias("vec"), "w").persist())
    start = [list(r["vec"]) for r in points.orderBy("bsid", "vec").limit(k).collect()]
    centres, _ = CL.lloyd(points, "vec", start, weight_col="w")
    assigned = CL.assign_clusters(points, "vec", centres)
    return CL.relabel_by_size(assigned, weight=F.col("w")).select("bsid", "cluster", "sq_dist")


def position_heatmap(spark: SparkSession, root: str, bins: int = HEATMAP_BINS) -> DataFrame:
    positions = _positions(spark, root)
    b = positions.agg(F.min("lat").alias("a"), F.max("lat").alias("b"),
                      F.min("lng").alias("c"), F.max("lng").alias("d")).first()

    def bin_of(col, lo, hi):
        width = (hi - lo) / bins if hi > lo else 1.0
        return F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))

    cells = positions.select("messid", bin_of("lat", b["a"], b["b"]).alias("lat_bin"),
                             bin_of("lng", b["c"], b["d"]).alias("lng_bin"))
    counts = cells.groupBy("lat_bin", "lng_bin").agg(F.count(F.lit(1)).alias("count"))
    signal = (cells.join(_receptions(spark, root).select("messid", "rssi"), "messid")
              .groupBy("lat_bin", "lng_bin").agg(F.avg("rssi").alias("mean_rssi")))
    return counts.join(signal, ["lat_bin", "lng_bin"], "left") \
        .select("lat_bin", "lng_bin", "count", "mean_rssi")


POSITION_HEATMAP_SQL = """
WITH b AS (SELECT min(lat) a, max(lat) b, min(lng) c, max(lng) d FROM positions),
cells AS (SELECT p.messid,
                 least(CAST(floor((p.lat - b.a) / ((b.b - b.a) / 90)) AS INTEGER), 89) AS lat_bin,
                 least(CAST(floor((p.lng - b.c) / ((b.d - b.c) / 90)) AS INTEGER), 89) AS lng_bin
          FROM positions p, b),
cnt AS (SELECT lat_bin, lng_bin, count(*) AS count FROM cells GROUP BY 1, 2),
sig AS (SELECT lat_bin, lng_bin, avg(r.rssi) AS mean_rssi
        FROM cells JOIN receptions r ON r.messid = cells.messid GROUP BY 1, 2)
SELECT cnt.lat_bin, cnt.lng_bin, cnt.count, sig.mean_rssi
FROM cnt LEFT JOIN sig ON sig.lat_bin = cnt.lat_bin AND sig.lng_bin = cnt.lng_bin
"""


def chart_coordinates(spark: SparkSession, root: str, size: int = MAP_PIXELS) -> DataFrame:
    """Every true message position on a square pixel map, north up; positions
    that all share a coordinate lie in the middle of that axis."""
    positions = read_table(spark, root, "positions")
    ends = positions.agg(F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lng").alias("west"), F.max("lng").alias("east")).first()

    def place(distance, span):
        return (F.lit(float(size)) * distance / F.lit(span)) if span else F.lit(size / 2)

    if ends["south"] is None:
        return positions.select("messid", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    return positions.select("messid", place(F.col("lng") - ends["west"], ends["east"] - ends["west"]).alias("x"),
                            place(F.lit(ends["north"]) - F.col("lat"), ends["north"] - ends["south"]).alias("y"))


CHART_COORDINATES_SQL = """
WITH b AS (SELECT min(lat) AS south, max(lat) AS north, min(lng) AS west, max(lng) AS east FROM positions)
SELECT messid, CASE WHEN east = west THEN 350.0 ELSE 700.0 * (lng - west) / (east - west) END AS x,
       CASE WHEN north = south THEN 350.0 ELSE 700.0 * (north - lat) / (north - south) END AS y
FROM positions, b
"""


def crossfilter_signal(spark: SparkSession, root: str, n_stations: int = 3) -> DataFrame:
    """Total and selected counts per 5 dB signal bin; the selection is the
    busiest stations and the first half of the time range."""
    rec = _receptions(spark, root)
    top = [r["bsid"] for r in rec.groupBy("bsid").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "bsid").limit(n_stations).collect()]
    t = rec.agg(F.min("time_ux").alias("lo"), F.max("time_ux").alias("hi")).first()
    mid = (t["lo"] + t["hi"]) / 2 if t["lo"] is not None else None
    in_time = F.col("time_ux").between(F.lit(t["lo"]), F.lit(mid)) if mid is not None else F.lit(False)
    in_stations = F.col("bsid").isin(*top) if top else F.lit(True)
    selected = in_stations & in_time
    bin_lower = F.lit(SIGNAL_BIN_START) + F.floor((F.col("rssi") - SIGNAL_BIN_START) / SIGNAL_BIN_DB) * SIGNAL_BIN_DB
    return (rec.where(F.col("rssi").isNotNull())
            .groupBy(bin_lower.alias("bin_lower"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(selected).alias("selected")))


CROSSFILTER_SIGNAL_SQL = """
WITH top AS (SELECT bsid FROM receptions GROUP BY bsid ORDER BY count(*) DESC, bsid LIMIT 3),
t AS (SELECT min(time_ux) lo, (min(time_ux) + max(time_ux)) / 2 AS mid FROM receptions)
SELECT -160.0 + floor((rssi + 160.0) / 5.0) * 5.0 AS bin_lower, count(*) AS total,
       count(*) FILTER (WHERE bsid IN (SELECT bsid FROM top) AND time_ux BETWEEN t.lo AND t.mid) AS selected
FROM receptions, t WHERE rssi IS NOT NULL GROUP BY 1
"""


def position_mlp_regressor(spark: SparkSession, root: str, epochs: int = 150) -> DataFrame:
    """Network 40 ReLU, 20 ReLU, 10 sigmoid, 2 linear from fingerprints to
    (lat, lng), trained by full-batch Adam on the per-row haversine loss with
    L1 and L2 activity penalties; held-out messages are predicted.

    Signals are encoded as (rssi + 160) / 100 for heard stations and 0 for
    the others; outputs are scaled by the training positions' mean and spread.
    """
    import numpy as np
    from atelier.operators import linalg as LA
    from atelier.operators import neural as NN

    receptions, positions = _receptions(spark, root), _positions(spark, root)
    truth = true_positions(positions)
    vectors = fingerprint_vectors(receptions).join(truth, "messid")
    encoded = vectors.select("messid", "lat", "lng",
                             F.transform("vec", lambda v: F.when(v != 0, (v + 160.0) / 100.0).otherwise(0.0))
                             .alias("x")).persist()
    train, test = _holdout(encoded)
    train = train.persist()
    stats = train.agg(F.avg("lat").alias("ml"), F.stddev_pop("lat").alias("sl"),
                      F.avg("lng").alias("mg"), F.stddev_pop("lng").alias("sg")).first()
    mu = np.array([stats["ml"], stats["mg"]])
    sd = np.array([stats["sl"] or 1.0, stats["sg"] or 1.0])
    d = LA.dim_of(train, "x")
    acts = ["relu", "relu", "sigmoid", "linear"]
    params, history = NN.train(train, "x", lambda pdf: pdf[["lat", "lng"]].to_numpy(dtype=np.float64),
                               [d, 40, 20, 10, 2], acts, "haversine", epochs=epochs, lr=0.01,
                               penalties=(1e-6, 1e-6), scale=(mu, sd), seed=3)
    scored = LA.apply_rows(test, "x", lambda X: mu + sd * NN.predict(X, params, acts), "p")
    return scored.select("messid", F.col("p")[0].alias("pred_lat"), F.col("p")[1].alias("pred_lng"),
                         haversine_m(F.col("lat"), F.col("lng"), F.col("p")[0], F.col("p")[1]).alias("error_m"))


def message_places(positions: DataFrame) -> DataFrame:
    """(messid, lat, lng): the mean position of each located message."""
    return positions.groupBy("messid").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def device_travel(spark: SparkSession, root: str) -> DataFrame:
    """Metres that each device travelled per UTC day, and its longest leg.

    Messages are ordered within a day, and days are linked by their first and
    last message, so a device with very many messages is spread over its days.
    """
    heard = _receptions(spark, root).groupBy("did", "messid").agg(F.min("time_ux").alias("time"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time") / 86_400_000).cast("int"))
    placed = heard.join(message_places(_positions(spark, root)), "messid").withColumn("day", day)
    leg = lambda before, at: haversine_m(before["lat"], before["lng"], at["lat"], at["lng"])
    at = F.struct("time", "messid", "lat", "lng")
    before = F.lag(at).over(Window.partitionBy("did", "day").orderBy("time", "messid"))
    days = (placed.select("did", "day", at.alias("at"), before.alias("before")).withColumn("leg", leg(F.col("before"), F.col("at")))
            .groupBy("did", "day").agg(F.count("*").alias("n_messages"), F.sum("leg").alias("total"), F.max("leg").alias("longest"),
                                       F.min("at").alias("first"), F.max("at").alias("last")))
    yesterday = F.lag("last").over(Window.partitionBy("did").orderBy("day"))
    zero = F.lit(0.0)
    return (days.withColumn("yesterday", yesterday).withColumn("arrival", leg(F.col("yesterday"), F.col("first")))
            .select("did", "day", "n_messages", (F.coalesce("total", zero) + F.coalesce("arrival", zero)).alias("distance_m"),
                    F.greatest("longest", "arrival", zero).alias("longest_leg_m")))


_HAVERSINE_SQL = """12742000 * asin(sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2)
       + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lng - {a}lng) / 2), 2)))"""

DEVICE_TRAVEL_SQL = """
WITH place AS (SELECT messid, avg(lat) AS lat, avg(lng) AS lng FROM positions GROUP BY messid),
heard AS (SELECT did, messid, min(time_ux) AS t FROM receptions GROUP BY did, messid),
legs AS (
  SELECT did, CAST(epoch_ms(CAST(floor(t) AS BIGINT)) AS DATE) AS day, lat, lng,
         lag(lat) OVER w AS old_lat, lag(lng) OVER w AS old_lng
  FROM heard JOIN place USING (messid) WINDOW w AS (PARTITION BY did ORDER BY t, messid)),
far AS (SELECT did, day, """ + _HAVERSINE_SQL.format(a="old_", b="") + """ AS leg FROM legs)
SELECT did, day, count(*) AS n_messages, coalesce(sum(leg), 0.0) AS distance_m, coalesce(max(leg), 0.0) AS longest_leg_m
FROM far GROUP BY did, day
"""


def find_misplaced_stations(spark: SparkSession, root: str) -> DataFrame:
    """Each station with the centre of the messages it heard; `misplaced` where
    its stored coordinates are too far from all of them."""
    receptions = _receptions(spark, root)
    per_station = receptions.groupBy("bsid").agg(F.min(F.struct("bs_lat", "bs_lng")).alias("stored"))
    heard = receptions.select("bsid", "messid").distinct().join(message_places(_positions(spark, root)), "messid")
    distance = haversine_m(F.col("stored.bs_lat"), F.col("stored.bs_lng"), F.col("lat"), F.col("lng"))
    found = heard.join(per_station, "bsid").groupBy("bsid").agg(
        F.count("*").alias("n_messages"), F.avg("lat").alias("est_lat"), F.avg("lng").alias("est_lng"), F.min(distance).alias("nearest_m"))
    return per_station.select("bsid").join(found, "bsid", "left").select(
        "bsid", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "est_lat", "est_lng", "nearest_m",
        (F.col("nearest_m") > MAX_HEARING_M).alias("misplaced"))


FIND_MISPLACED_STATIONS_SQL = """
WITH place AS (SELECT messid, avg(lat) AS lat, avg(lng) AS lng FROM positions GROUP BY messid),
station AS (SELECT bsid, min((bs_lat, bs_lng)) AS c FROM receptions GROUP BY bsid),
far AS (
  SELECT s.bsid, p.lat, p.lng, c[1] AS s_lat, c[2] AS s_lng
  FROM station s LEFT JOIN (SELECT DISTINCT bsid, messid FROM receptions) r ON r.bsid = s.bsid
  LEFT JOIN place p ON p.messid = r.messid)
SELECT bsid, count(lat) AS n_messages, avg(lat) AS est_lat, avg(lng) AS est_lng,
       min(""" + _HAVERSINE_SQL.format(a="s_", b="") + """) AS nearest_m, nearest_m > 100000 AS misplaced
FROM far GROUP BY bsid
"""
