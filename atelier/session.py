"""Session settings and the shared work folder.

Every job in the library runs on whatever SparkSession the caller passes in.
`build_session` is a convenience for scripts and tests: UTC session time zone
(epoch columns are formatted in UTC), adaptive execution with skew-join
splitting, and no web UI.

Jobs that cut lineage or write intermediate tables use `work_dir`, a fresh
folder under the cluster's `spark.checkpoint.dir`.  On a cluster that folder
must be shared storage, so the setting is read from the session; only a local
session without one gets a folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "atelier", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder named by the session, set here only when unset.

    A local session without `spark.checkpoint.dir` gets a private folder so
    tests and single-machine runs work; a cluster session without it is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example on HDFS or object storage) before running jobs")
    local = tempfile.mkdtemp(prefix="atelier-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs with pandas UDFs pickle functions by reference to their module, so
    executors must be able to import `atelier`.  This zips the installed
    package once per SparkContext and adds it with `addPyFile`, as
    `spark-submit --py-files` would.
    """
    sc = spark.sparkContext
    with _SHIPPING:  # queries may start from several threads
        if sc.applicationId in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="atelier-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "atelier"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="atelier")
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
