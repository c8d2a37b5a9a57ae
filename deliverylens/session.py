"""Session helpers: time zone, shuffle sizing and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession


def get_session(app_name: str = "deliverylens", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the delivery jobs.

    AQE stays on so small shuffles coalesce and skewed join partitions split at
    run time. ``shuffle_partitions`` is left to Spark's configuration unless given;
    size it to the data (about 128-256 MB per partition), not to the driver.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("DELIVERYLENS_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    return use_utc(spark)


def use_utc(spark: SparkSession) -> SparkSession:
    """All inputs are UTC instants and zone-less text read as UTC wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming progress, staged tables and lineage cuts live here so that they
    survive the loss of an executor. The setting must name storage every node can
    reach. Only a session that runs in this process alone gets a temporary folder
    where the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # Spark refuses to change the setting of a running session, but keeps the folder in its context.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deliverylens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before "
            "running jobs that keep progress or stage tables")
    return path.rstrip("/")
