"""Alerts on messages that did not reach their recipient, withdrawn when late news disproves them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relaylog.functions.times import duckdb_read_time, read_time
from relaylog.operators.quality import ntz
from relaylog.streaming.jobs import apply_changes, read_latest, start

ALERT_AFTER = "INTERVAL 1 HOUR"


def delivery_times(statuses: DataFrame) -> DataFrame:
    """Per message uuid, when it was first sent and when it first reached someone (works on a batch or a stream)."""
    timed = statuses.select("message_uuid", "status", read_time("timestamp").alias("ts")).where("message_uuid is not null and ts is not null")
    return timed.where("status in ('sent', 'delivered', 'read')").groupBy("message_uuid").agg(
        F.min(F.when(F.col("status") == "sent", F.col("ts"))).alias("first_sent"),
        F.min(F.when(F.col("status") != "sent", F.col("ts"))).alias("reached_at"))


def start_undelivered_alerts(statuses: DataFrame, namespace: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the times of every message whose delivery is late or open.

    Each micro-batch writes the messages it changed. A late row that shows a timely delivery is
    written too, and takes the place of the alert. The state has two times per message and no
    watermark, since news may come at any age and counts in full.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        apply_changes(batch, namespace, table, "message_uuid", epoch)

    return start(delivery_times(statuses).writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def read_undelivered(spark: SparkSession, namespace: str, table: str, as_of: dt.datetime) -> DataFrame:
    """Messages sent an hour or more before ``as_of`` that reached nobody within an hour.

    The hour is checked here, so a message becomes an alert by the passing of time alone.
    """
    due = F.col("first_sent") + F.expr(ALERT_AFTER)
    late = F.col("reached_at").isNull() | (F.col("reached_at") > due)
    return read_latest(spark, namespace, table, "message_uuid").where((due <= ntz(as_of)) & late).select("message_uuid", "first_sent", "reached_at")


# Reference SQL (DuckDB) over a view named statuses.
UNDELIVERED_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT message_uuid, min(ts) FILTER (WHERE status = 'sent') AS first_sent, min(ts) FILTER (WHERE status <> 'sent') AS reached_at
  FROM (SELECT *, {duckdb_read_time('timestamp')} AS ts FROM statuses) s
  WHERE message_uuid IS NOT NULL AND ts IS NOT NULL AND status IN ('sent', 'delivered', 'read') GROUP BY 1) t
WHERE first_sent <= TIMESTAMP '2024-06-01' - INTERVAL 1 HOUR AND (reached_at IS NULL OR reached_at > first_sent + INTERVAL 1 HOUR)"""
