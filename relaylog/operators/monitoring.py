"""What staff watch: outages of sending lines, time to read, and days of unusual volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylog.functions.times import duckdb_read_time, read_time
from relaylog.operators.analytics import seconds_between, timed_messages
from relaylog.operators.quality import ntz

#: Makes the median deviation of normally spread values equal to their standard deviation.
SPREAD_SCALE = 1.4826
ANOMALY_LIMIT = 3.5


def line_outages(messages: DataFrame, statuses: DataFrame, min_run: int = 2) -> DataFrame:
    """Unbroken runs of at least ``min_run`` failed attempts of a sending line, and the messages that came in meanwhile.

    Sends of a line at one time are one attempt, which failed if all of them did. Attempts are
    numbered by the successful ones before them, counted within each day first and then over the
    days, so no task gets all attempts of a busy line. What has one number belongs together: a run
    of failures, and the messages that came in before the next success. That makes the join of
    times with outages an equi-join.
    """
    timed = timed_messages(messages).where("ts is not null")
    failures = statuses.where("status = 'failed' and message_uuid is not null").select(F.col("message_uuid").alias("uuid"), F.lit(True).alias("failed")).distinct()
    sends = timed.where("direction = 'outbound' and masked_from_addr is not null").select("uuid", F.col("masked_from_addr").alias("line"), "ts")
    attempts = sends.join(failures, "uuid", "left").groupBy("line", "ts").agg(
        F.count("*").alias("sends"), F.min(F.coalesce("failed", F.lit(False))).alias("failed"))
    arrivals = timed.where("direction = 'inbound' and masked_addressees is not null").groupBy(F.col("masked_addressees").alias("line"), "ts").agg(F.count("*").alias("inbound"))
    moments = (attempts.unionByName(arrivals, allowMissingColumns=True).groupBy("line", "ts")
               .agg(F.sum("sends").alias("sends"), F.max("failed").alias("failed"), F.sum("inbound").alias("inbound"))
               .withColumns({"day": F.to_date("ts"), "worked": F.coalesce(~F.col("failed"), F.lit(False)).cast("int")}))
    earlier = Window.partitionBy("line").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("line", "day").agg(F.sum("worked").alias("n")).select("line", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    today = Window.partitionBy("line", "day").orderBy("ts")
    numbered = (moments.withColumn("today", F.sum("worked").over(today)).join(days, ["line", "day"])
                .withColumn("number", F.col("before") + F.col("today")))
    runs = (numbered.groupBy("line", "number").agg(
        F.min(F.when(F.col("failed"), F.col("ts"))).alias("outage_start"), F.count_if("failed").alias("attempts"),
        F.sum(F.when(F.col("failed"), F.col("sends"))).alias("failed_sends"), F.min(F.when(F.col("worked") == 1, F.col("ts"))).alias("worked_at")))
    outages = runs.where(F.col("attempts") >= min_run).select("line", "number", "outage_start", "failed_sends")
    ends = runs.where("worked_at is not null").select("line", (F.col("number") - 1).alias("number"), F.col("worked_at").alias("outage_end"))
    inbound = (numbered.where("inbound is not null").select("line", "number", "ts", "inbound").join(outages.select("line", "number", "outage_start"), ["line", "number"])
               .where(F.col("ts") >= F.col("outage_start")).groupBy("line", "number").agg(F.sum("inbound").alias("inbound")))
    return (outages.join(ends, ["line", "number"], "left").join(inbound, ["line", "number"], "left")
            .select("line", "outage_start", "outage_end", "failed_sends", F.coalesce("inbound", F.lit(0).cast("bigint")).alias("inbound")))


def time_to_read_survival(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per message type, the share of messages still unread so many hours after sending.

    A message that is unread at ``as_of`` counts as at risk up to its age and drops out then, so
    recent messages do not look like unread ones (the Kaplan-Meier estimate). Only status times up
    to ``as_of`` count, and only messages with a sent event.
    """
    timed = statuses.select("message_uuid", "status", read_time("timestamp").alias("ts")).where(F.col("ts") <= ntz(as_of))
    first = lambda status: F.min(F.when(F.col("status") == status, F.col("ts")))
    times = (timed.where("message_uuid is not null and status in ('sent', 'read')").groupBy(F.col("message_uuid").alias("uuid"))
             .agg(first("sent").alias("sent"), first("read").alias("read_at")).where("sent is not null"))
    sent = messages.where("id is not null and direction = 'outbound'").select("uuid", "message_type").join(times, "uuid")
    hours = F.greatest(F.lit(0), F.floor(seconds_between(F.coalesce("read_at", ntz(as_of)), F.col("sent")) / 3600)).cast("bigint")
    steps = sent.groupBy("message_type", hours.alias("hours")).agg(F.count("*").alias("ended"), F.count("read_at").alias("read"))
    lasting = Window.partitionBy("message_type").orderBy(F.desc("hours"))
    steps = steps.withColumn("at_risk", F.sum("ended").over(lasting)).where("read > 0")
    so_far = Window.partitionBy("message_type").orderBy("hours")
    return steps.select("message_type", "hours", "at_risk", "read", F.product(1 - F.col("read") / F.col("at_risk")).over(so_far).alias("unread_share"))


def volume_anomalies(messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days from ``first`` to ``last`` with far more or fewer messages than usual for their weekday.

    The usual number is the median over the range's days of the same direction and weekday, and
    the spread is the median distance from it, so a few broken days do not hide each other.
    """
    found = (timed_messages(messages).where(F.to_date("ts").between(first, last) & F.col("direction").isin("inbound", "outbound"))
             .groupBy(F.to_date("ts").alias("day"), "direction").agg(F.count("*").alias("messages")))
    calendar = messages.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.array(F.lit("inbound"), F.lit("outbound")).alias("directions"))
    days = calendar.select("day", F.explode("directions").alias("direction")).join(found, ["day", "direction"], "left").fillna(0, ["messages"])
    days = days.withColumn("expected", F.median("messages").over(Window.partitionBy("direction", F.weekday("day"))))
    spread = F.greatest(F.lit(1.0), F.median(F.abs(F.col("messages") - F.col("expected"))).over(Window.partitionBy("direction")))
    days = days.withColumn("deviation", (F.col("messages") - F.col("expected")) / (SPREAD_SCALE * spread))
    return days.withColumn("is_anomaly", F.abs("deviation") > ANOMALY_LIMIT)


# Reference SQL (DuckDB) over views named messages and statuses.
_TIMED = f"(SELECT *, {duckdb_read_time('inserted_at')} AS ts FROM messages WHERE id IS NOT NULL)"
LINE_OUTAGES_SQL = f"""
WITH attempts AS (
  SELECT masked_from_addr AS line, ts, count(*) AS sends,
    bool_and(coalesce(uuid IN (SELECT message_uuid FROM statuses WHERE status = 'failed' AND message_uuid IS NOT NULL), false)) AS failed
  FROM {_TIMED} m WHERE ts IS NOT NULL AND direction = 'outbound' AND masked_from_addr IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY line ORDER BY ts) AS number,
    lead(ts) OVER (PARTITION BY line ORDER BY ts) AS next_ts FROM attempts),
runs AS (
  SELECT line, min(ts) AS outage_start, max_by(coalesce(next_ts, TIMESTAMP '9999-01-01'), ts) AS stop, sum(sends) AS failed_sends
  FROM numbered WHERE failed GROUP BY line, number HAVING count(*) >= 2)
SELECT line, outage_start, CASE WHEN stop < TIMESTAMP '9999-01-01' THEN stop END AS outage_end, CAST(failed_sends AS BIGINT) AS failed_sends,
  (SELECT count(*) FROM {_TIMED} m WHERE direction = 'inbound' AND masked_addressees = line AND ts >= outage_start AND ts < stop) AS inbound
FROM runs"""
TIME_TO_READ_SURVIVAL_SQL = f"""
WITH times AS (
  SELECT message_uuid AS uuid, min(ts) FILTER (WHERE status = 'sent') AS sent, min(ts) FILTER (WHERE status = 'read') AS read_at
  FROM (SELECT *, {duckdb_read_time('timestamp')} AS ts FROM statuses) s WHERE ts <= TIMESTAMP '2024-06-01' GROUP BY 1),
ages AS (
  SELECT message_type, read_at IS NOT NULL AS was_read,
    greatest(0, CAST(floor((epoch_us(coalesce(read_at, TIMESTAMP '2024-06-01')) - epoch_us(sent)) / 3600e6) AS BIGINT)) AS hours
  FROM messages JOIN times USING (uuid) WHERE id IS NOT NULL AND direction = 'outbound' AND sent IS NOT NULL),
steps AS (
  SELECT message_type, hours, (SELECT count(*) FROM ages b WHERE b.message_type IS NOT DISTINCT FROM a.message_type AND b.hours >= a.hours) AS at_risk,
    count(*) FILTER (WHERE was_read) AS read FROM ages a GROUP BY message_type, hours HAVING read > 0)
SELECT message_type, hours, at_risk, read, product(1 - read / at_risk) OVER (PARTITION BY message_type ORDER BY hours) AS unread_share FROM steps"""
VOLUME_ANOMALIES_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day, direction, (SELECT count(*) FROM {_TIMED} m WHERE CAST(ts AS DATE) = d AND m.direction = x.direction) AS messages
  FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-05-30', INTERVAL 1 DAY) g(d), (VALUES ('inbound'), ('outbound')) x(direction)),
usual AS (SELECT *, median(messages) OVER (PARTITION BY direction, dayofweek(day)) AS expected FROM days),
spread AS (SELECT *, greatest(1, median(abs(messages - expected)) OVER (PARTITION BY direction)) AS spread FROM usual)
SELECT day, direction, messages, expected, (messages - expected) / (1.4826 * spread) AS deviation,
  abs((messages - expected) / (1.4826 * spread)) > 3.5 AS is_anomaly FROM spread"""
