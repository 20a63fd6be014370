"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# handling for the hot sensor, ANSI arithmetic, stream state in RocksDB, which
# keyed map state needs and which holds it outside the executors' heap, and small
# batches for Python workers, whose memory then does not depend on how long rows are.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "citygauge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "16g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session (jobs do this on start).

    Dates, hours and weekdays are UTC throughout, so the session time zone is
    pinned to UTC; partition overwrites are dynamic per write, not per session.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Partitions for a step whose rows are few bytes but much work, which adaptive execution would put in few tasks."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local-mode
    session without that setting gets a fresh folder of its own, which is then
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="citygauge-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, as ``--py-files`` would.

    Needed only by the operators that run Python on executors (the pandas
    stream operators). Skipped when ``citygauge.ship_package`` is ``false``,
    for clusters where the package is installed on every node.
    """
    if spark.conf.get("citygauge.ship_package", "true") != "true":
        return
    if spark.conf.get("citygauge.package_shipped", "false") == "true":
        return
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        # The archive is built with local file tools; on a cluster install the
        # package on the nodes or pass it with --py-files instead.
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{root}/python/citygauge-{uuid.uuid4().hex}"
    archive = shutil.make_archive(target.removeprefix("file:"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("citygauge.package_shipped", "true")
