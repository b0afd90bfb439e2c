"""Intermediate tables in the shared checkpoint folder, so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.session import scratch_path


def document_key() -> Column:
    """128 bits that tell documents apart by ``doc_id`` and ``text``, where ids are missing or repeated."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))


#: Makes Spark delete a query's shuffle files at its end, not when the driver next collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(table: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write a table once, without leaving shuffle files, and read it back without its lineage; also returns its folder."""
    path, conf = scratch_path(table.sparkSession, purpose), table.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return table.sparkSession.read.schema(table.schema).parquet(path), path


def remove(table: DataFrame, path: str) -> None:
    """Delete a folder that ``store`` made, once nothing reads it any more."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Workspace:
    """Intermediate tables of one job, deleted together once its result is stored."""

    def __init__(self):
        self.made: list[tuple[DataFrame, str]] = []

    def store(self, table: DataFrame, purpose: str) -> DataFrame:
        self.made.append(store(table, purpose))
        return self.made[-1][0]

    def clear(self) -> None:
        while self.made:
            remove(*self.made.pop())
