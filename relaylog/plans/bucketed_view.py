"""Messages and their status rollup stored in buckets by message uuid, so that joins move neither.

Worth it when the view is read often: the shuffle by uuid is paid once, when the tables are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaylog.operators.cleaning import conform_messages
from relaylog.operators.rollup import message_status_flat
from relaylog.operators.unify import join_rollup
from relaylog.sources.catalog import ensure_namespace, qualified

MESSAGES, ROLLUP = "messages_by_uuid", "message_status_by_uuid"
#: For 100 TB, choose so many that a bucket fits into an executor's memory.
BUCKETS = 64


def store_buckets(messages: DataFrame, statuses: DataFrame, namespace: str, buckets: int = BUCKETS) -> None:
    """Replace both tables. Each bucket is one file, sorted by uuid; messages without one share a bucket."""
    ensure_namespace(messages.sparkSession, namespace)
    for table, rows in ((MESSAGES, conform_messages(messages)), (ROLLUP, message_status_flat(statuses))):
        (rows.repartition(buckets, "message_uuid").write.mode("overwrite").format("parquet")
         .bucketBy(buckets, "message_uuid").sortBy("message_uuid").saveAsTable(qualified(namespace, table)))


def tracked_view(spark: SparkSession, namespace: str) -> DataFrame:
    """The unified view, joined bucket by bucket."""
    return join_rollup(spark.table(qualified(namespace, MESSAGES)), spark.table(qualified(namespace, ROLLUP)).hint("merge"))
