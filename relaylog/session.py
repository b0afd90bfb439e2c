"""Session settings and shared locations.

Jobs read the checkpoint folder from the session (``spark.checkpoint.dir``),
which a cluster points at shared storage. Nothing here picks a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "relaylog", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Times are handled in UTC, adaptive execution is on so joins and partition
    counts are re-planned from runtime sizes, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none, a folder under the catalog's warehouse (which
    a cluster keeps on shared storage as well) is set as the checkpoint folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_relaylog_checkpoints"
        spark.sparkContext.setCheckpointDir(value)
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/relaylog/{purpose}/{uuid.uuid4().hex}"
