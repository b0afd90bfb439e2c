"""How contacts respond to messages: replies, reads by send hour, opt-outs, delivery and return visits.

Rows are reduced to one per contact and time, recipient or week before anything is ordered or
joined, so a contact or broadcast with a large share of all rows stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylog.functions.text import WHITESPACE, strip_ws
from relaylog.functions.times import duckdb_read_time, epoch_micros
from relaylog.operators.analytics import contact_rows, read_message_uuids, timed_messages
from relaylog.operators.cleaning import known_statuses
from relaylog.schemas import STATUSES

HOUR_MICROS = 3_600_000_000


def contact_reply_rate(messages: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per contact, messages sent to them and how many they answered within ``within_hours``.

    Any message from the contact at the same time or later, up to the limit, is an answer, and one
    may answer several messages. The next answer is looked up within (contact, hour) first, then
    in a table of each hour's first answer.
    """
    times = contact_rows(messages).where(F.col("ts").isNotNull()).select("contact", "is_inbound", epoch_micros("ts").alias("us"))
    times = times.groupBy("contact", "us").agg(F.count_if(~F.col("is_inbound")).alias("sent"), F.max("is_inbound").alias("answers"))
    times = times.withColumn("hour", F.expr(f"(us - pmod(us, {HOUR_MICROS})) div {HOUR_MICROS}"))
    answer = F.min(F.when(F.col("answers"), F.col("us")))
    later_hours = Window.partitionBy("contact").orderBy("hour").rangeBetween(1, within_hours)
    hours = times.groupBy("contact", "hour").agg(answer.alias("first")).select(
        "contact", "hour", F.min("first").over(later_hours).alias("later"))
    backwards = Window.partitionBy("contact", "hour").orderBy(F.desc("us")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = times.withColumn("soon", answer.over(backwards)).where("sent > 0").join(hours, ["contact", "hour"])
    answered = F.coalesce(F.coalesce("soon", "later") - F.col("us") <= within_hours * HOUR_MICROS, F.lit(False))
    return sent.groupBy("contact").agg(
        F.sum("sent").alias("outbound"), F.sum(F.when(answered, F.col("sent")).otherwise(0)).alias("replied")
    ).withColumn("reply_rate", F.col("replied") / F.col("outbound"))


def read_rate_by_send_hour(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per UTC hour of day and message type, outbound messages and the share that was read."""
    sent = timed_messages(messages).where((F.col("direction") == "outbound") & F.col("ts").isNotNull())
    sent = sent.select("uuid", F.hour("ts").cast("bigint").alias("send_hour"), "message_type")
    return sent.join(read_message_uuids(statuses), "uuid", "left").groupBy("send_hour", "message_type").agg(
        F.count(F.lit(1)).alias("messages"), F.count("was_read").alias("read_messages")
    ).withColumn("read_rate", F.col("read_messages") / F.col("messages"))


def messages_after_opt_out(messages: DataFrame, word: str = "stop") -> DataFrame:
    """Messages sent to contacts later than their first message that was just ``word``, in any case."""
    rows = contact_rows(messages).where(F.col("ts").isNotNull())
    stops = rows.where(F.col("is_inbound") & (F.lower(strip_ws("content")) == word))
    opted_out = stops.groupBy("contact").agg(F.min("ts").alias("opted_out_at"))
    return rows.where(~F.col("is_inbound")).join(opted_out, "contact").where(F.col("ts") > F.col("opted_out_at")).select(
        "id", "uuid", "contact", F.col("ts").alias("inserted_at"), "opted_out_at")


def recipient_delivery_status(statuses: DataFrame) -> DataFrame:
    """Per message and recipient, which statuses were reported and when the last event was."""
    return known_statuses(statuses).groupBy("message_uuid", "number_id").agg(
        *[F.max(F.col("status") == s).alias(s) for s in STATUSES], F.max("timestamp").alias("last_event_at"))


def weekly_contact_retention(messages: DataFrame) -> DataFrame:
    """Contacts by the week they first wrote in, and the share of them who wrote in each later week."""
    rows = contact_rows(messages).where(F.col("is_inbound") & F.col("ts").isNotNull())
    weeks = rows.select("contact", F.trunc("ts", "week").alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("contact")))
    counts = weeks.groupBy("cohort_week", F.expr("datediff(week, cohort_week) div 7").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_contacts"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_contacts"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "active_contacts",
                         (F.col("active_contacts") / size).alias("retention"))


# Reference SQL (DuckDB) over views named messages and statuses.
_TIMED = f"(SELECT *, {duckdb_read_time('inserted_at')} AS ts FROM messages WHERE id IS NOT NULL)"
_SENT = f"(SELECT *, masked_addressees AS contact FROM {_TIMED} t WHERE direction = 'outbound' AND ts IS NOT NULL)"
_RECEIVED = (f"(SELECT *, masked_author AS contact FROM {_TIMED} t WHERE direction = 'inbound' AND ts IS NOT NULL "
             f"AND masked_author IS NOT NULL)")
CONTACT_REPLY_RATE_SQL = (
    f"SELECT contact, count(*) AS outbound, count(*) FILTER (WHERE answered) AS replied, "
    f"count(*) FILTER (WHERE answered) / count(*) AS reply_rate FROM (SELECT contact, EXISTS (SELECT 1 FROM {_RECEIVED} r "
    f"WHERE r.contact = s.contact AND r.ts >= s.ts AND r.ts <= s.ts + INTERVAL 24 HOUR) AS answered "
    f"FROM {_SENT} s WHERE contact IS NOT NULL) a GROUP BY contact"
)
READ_RATE_BY_SEND_HOUR_SQL = (
    f"SELECT hour(ts) AS send_hour, message_type, count(*) AS messages, count(r.message_uuid) AS read_messages, "
    f"count(r.message_uuid) / count(*) AS read_rate FROM {_SENT} s LEFT JOIN (SELECT DISTINCT message_uuid FROM statuses "
    f"WHERE timestamp IS NOT NULL AND status = 'read') r ON r.message_uuid = s.uuid GROUP BY 1, 2"
)
MESSAGES_AFTER_OPT_OUT_SQL = (
    f"SELECT s.id, s.uuid, s.contact, s.ts AS inserted_at, o.opted_out_at FROM {_SENT} s JOIN (SELECT contact, "
    f"min(ts) AS opted_out_at FROM {_RECEIVED} r WHERE lower(trim(content, '{WHITESPACE}')) = 'stop' GROUP BY 1) o "
    f"ON o.contact = s.contact AND s.ts > o.opted_out_at"
)
RECIPIENT_DELIVERY_STATUS_SQL = (
    "SELECT message_uuid, number_id, " + ", ".join(f"bool_or(status = '{s}') AS {s}" for s in STATUSES)
    + f", max({duckdb_read_time('timestamp')}) AS last_event_at FROM statuses WHERE message_uuid IS NOT NULL AND timestamp "
    f"IS NOT NULL AND status IN ({', '.join(repr(s) for s in STATUSES)}) GROUP BY 1, 2"
)
_WEEKS = f"(SELECT DISTINCT contact, CAST(date_trunc('week', ts) AS DATE) AS week FROM {_RECEIVED} r)"
_FIRSTS = f"(SELECT contact, min(week) AS cohort_week FROM {_WEEKS} w GROUP BY 1)"
WEEKLY_CONTACT_RETENTION_SQL = (
    f"SELECT f.cohort_week, (w.week - f.cohort_week) // 7 AS weeks_later, any_value(n.cohort_size) AS cohort_size, "
    f"count(*) AS active_contacts, count(*) / any_value(n.cohort_size) AS retention FROM {_WEEKS} w JOIN {_FIRSTS} f "
    f"USING (contact) JOIN (SELECT cohort_week, count(*) AS cohort_size FROM {_FIRSTS} g GROUP BY 1) n "
    f"ON n.cohort_week = f.cohort_week GROUP BY 1, 2"
)
