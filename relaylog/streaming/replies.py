"""Replies matched to the messages that prompted them, while messages stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relaylog.functions.times import epoch_micros
from relaylog.operators.analytics import _CONTACTS, _us, contact_rows, seconds_between
from relaylog.operators.quality import ntz
from relaylog.sources import catalog
from relaylog.streaming.jobs import EPOCH, WRITTEN, append_changes, start

#: How long after a message a reply still counts as an answer to it.
ANSWERABLE = dt.timedelta(hours=24)
#: How much older than the newest message a row may be when it arrives.
LATENESS = dt.timedelta(days=7)
OPEN, SETTLED = "recent_messages", "settled_replies"


def match_replies(rows: DataFrame) -> DataFrame:
    """Each reply with the latest message to its contact in the 24 hours before it.

    ``rows`` are contact rows with ``ts``. The best message of each hour goes through a running
    maximum over a contact's hours, and rows are ordered only within one hour of one contact. So
    no pairs are formed, however busy a contact is. Ties go to the higher id, then uuid.
    """
    rows = rows.select("id", "uuid", "contact", "is_inbound", "ts", F.floor(epoch_micros("ts") / 3_600_000_000).alias("hour"))
    sent = F.when(~F.col("is_inbound"), F.struct("ts", "id", "uuid"))
    hours = Window.partitionBy("contact").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("contact", "hour").agg(F.max(sent).alias("best")).select("contact", "hour", F.max("best").over(hours).alias("earlier"))
    within = Window.partitionBy("contact", "hour").orderBy("ts", "is_inbound").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replies = rows.withColumn("same_hour", F.max(sent).over(within)).where("is_inbound").join(earlier, ["contact", "hour"])
    gap = seconds_between(F.col("ts"), F.col("prompt.ts"))
    return replies.withColumn("prompt", F.coalesce("same_hour", "earlier")).select(
        "id", "uuid", F.col("prompt.id").alias("prompt_id"), F.col("prompt.uuid").alias("prompt_uuid"), gap.alias("gap_seconds"), "ts",
    ).where(F.col("gap_seconds") <= ANSWERABLE.total_seconds())


def _last_writes(stored: DataFrame) -> DataFrame:
    """The rows of each micro-batch's last write, which takes the place of one that was stopped."""
    return stored.join(stored.groupBy(EPOCH).agg(F.max(WRITTEN).alias(WRITTEN)), [EPOCH, WRITTEN], "left_semi")


def _settled_until(rows: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Before this day no further row counts; also the time of the oldest row."""
    oldest, newest = rows.agg(F.min("ts"), F.max("ts")).first()
    if newest is None:
        return dt.datetime.min, dt.datetime.max
    return dt.datetime.combine((newest - LATENESS).date(), dt.time()), oldest


def start_reply_matching(messages: DataFrame, namespace: str, checkpoint: str, as_of: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Keep the replies of a message stream matched to their prompts.

    Recent messages are stored as they arrive. Once messages a week newer have come, a day's replies
    are matched for good, and a day later its messages are forgotten. So the stored messages
    follow the traffic of nine days, not the history. Rows dated after ``as_of`` are left out.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        spark, before = batch.sparkSession, dt.datetime.min
        rows = contact_rows(batch).where(F.col("ts") <= ntz(as_of)).select("id", "uuid", "contact", "is_inbound", "ts")
        known = None
        if catalog.table_exists(spark, namespace, OPEN):
            known = _last_writes(catalog.read_table(spark, namespace, OPEN)).where(F.col(EPOCH) < epoch)
            before, oldest = _settled_until(known)
            if before > dt.datetime.min:
                rows = rows.where(F.col("ts") >= ntz(before))
                if oldest < before - ANSWERABLE:
                    catalog.write_table(known.where(F.col("ts") >= ntz(before - ANSWERABLE)), namespace, OPEN)
                    known = catalog.read_table(spark, namespace, OPEN)
        rows = rows.persist()
        everything = rows if known is None else known.select(*rows.columns).unionByName(rows)
        until, _ = _settled_until(everything)
        if until > before:
            due = match_replies(everything.where(F.col("ts") < ntz(until)))
            if before > dt.datetime.min:
                due = due.where(F.col("ts") >= ntz(before))
            append_changes(due, namespace, SETTLED, epoch)
        # Readers take settled replies up to the last stored batch, so they see this batch whole or not at all.
        append_changes(rows, namespace, OPEN, epoch)
        rows.unpersist()

    return start(messages.writeStream.outputMode("append").foreachBatch(apply), checkpoint, available_now)


def read_reply_matches(spark: SparkSession, namespace: str) -> DataFrame:
    """All matched replies so far: ``id``, ``uuid``, ``prompt_id``, ``prompt_uuid`` and ``gap_seconds``.

    A recent reply may still change its prompt, as a message can arrive after its answer.
    """
    recent = _last_writes(catalog.read_table(spark, namespace, OPEN))
    until, _ = _settled_until(recent)
    found = match_replies(recent)
    if until > dt.datetime.min:
        found = found.where(F.col("ts") >= ntz(until))
    if catalog.table_exists(spark, namespace, SETTLED):
        last = recent.agg(F.max(EPOCH)).first()[0]
        settled = _last_writes(catalog.read_table(spark, namespace, SETTLED)).where(F.col(EPOCH) <= F.lit(last))
        found = found.unionByName(settled.drop(EPOCH, WRITTEN))
    return found.drop("ts")


# Reference SQL (DuckDB) over a view named messages.
REPLY_MATCHES_SQL = f"""
SELECT id, uuid, p.id AS prompt_id, p.uuid AS prompt_uuid, ({_us('ts')} - {_us('p.ts')}) / 1000000.0 AS gap_seconds FROM (
  SELECT r.id, r.uuid, r.ts, first(struct_pack(id := o.id, uuid := o.uuid, ts := o.ts)
         ORDER BY o.ts DESC, o.id DESC NULLS LAST, o.uuid DESC NULLS LAST) AS p
  FROM (SELECT row_number() OVER () AS rid, * FROM {_CONTACTS} c WHERE is_inbound AND ts <= TIMESTAMP '2024-06-01') r
  JOIN (SELECT * FROM {_CONTACTS} c WHERE NOT is_inbound AND ts <= TIMESTAMP '2024-06-01') o
    ON o.contact = r.contact AND o.ts <= r.ts AND o.ts >= r.ts - INTERVAL 24 HOUR
  GROUP BY r.rid, r.id, r.uuid, r.ts) m"""
