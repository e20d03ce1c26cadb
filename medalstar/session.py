"""Session helpers.

Library code works on whatever ``SparkSession`` it is handed.  ``local_session`` is for
tests and single-machine runs; ``checkpoint_root`` finds the shared folder used to cut
lineage in iterative jobs and to keep streaming progress.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "medalstar",
    cores: str = "*",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where named tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``.  Only when the session names none is a folder
    under the warehouse used.  On a cluster that must be shared storage, so a warehouse on
    the local disk, which is Spark's default, is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    sc = spark.sparkContext
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
        if not sc.master.startswith("local") and configured.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")

