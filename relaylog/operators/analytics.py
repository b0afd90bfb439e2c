"""Delivery, engagement and arrival analytics over the cleaned feeds.

Per-message facts from the status log (was it read, when was it first sent)
are aggregated on ``message_uuid`` first, which collapses the broadcast
message that owns a large share of the log before any join; the message side
then joins a table with at most one row per uuid.

Per-contact sequences (sessions, the message a reply answers) are computed in
(contact, day) partitions, with a small per-(contact, day) summary carrying
state across days, so a contact that owns a large share of the messages is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylog.functions.text import WHITESPACE, has_text
from relaylog.functions.times import duckdb_read_time, epoch_micros, read_time
from relaylog.operators.cleaning import clean_messages, known_statuses
from relaylog.schemas import STATUSES

DAY_SECONDS = 86_400


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision), free of time-zone shifts."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def timed_messages(messages: DataFrame) -> DataFrame:
    """Cleaned messages with ``ts``, the read insert time."""
    return clean_messages(messages).withColumn("ts", read_time("inserted_at"))


def status_flags(statuses: DataFrame, wanted=STATUSES) -> DataFrame:
    """One row per message uuid with ``has_<status>`` flags over known status rows."""
    known = known_statuses(statuses).select("message_uuid", "status")
    return known.groupBy("message_uuid").agg(
        *[F.max(F.col("status") == F.lit(s)).alias(f"has_{s}") for s in wanted]
    )


def with_flags(messages: DataFrame, flags: DataFrame, wanted) -> DataFrame:
    """Left-join message rows to per-uuid flags; a message without status rows gets false."""
    joined = messages.join(flags.withColumnRenamed("message_uuid", "uuid"), on="uuid", how="left")
    for s in wanted:
        joined = joined.withColumn(f"has_{s}", F.coalesce(F.col(f"has_{s}"), F.lit(False)))
    return joined


def first_times(statuses: DataFrame, wanted=("sent", "delivered", "read")) -> DataFrame:
    """Per message uuid, the earliest readable time of each status among known rows."""
    known = known_statuses(statuses).where(F.col("timestamp").isNotNull())
    return known.groupBy("message_uuid").agg(
        *[F.min(F.when(F.col("status") == F.lit(s), F.col("timestamp"))).alias(f"first_{s}") for s in wanted]
    )


def last_status_reconciliation(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Exported last status of each message against the latest known status in the log."""
    known = known_statuses(statuses)
    latest = known.groupBy("message_uuid").agg(
        F.max_by("status", F.struct("timestamp", "id", "uuid", "status")).alias("log_status")
    )
    msgs = clean_messages(messages).where(F.col("last_status").isNotNull()).select("id", "uuid", "last_status")
    return msgs.join(latest.withColumnRenamed("message_uuid", "uuid"), on="uuid", how="inner").select(
        "id", "uuid", "last_status", "log_status", (F.col("last_status") == F.col("log_status")).alias("agrees")
    )


def daily_delivery_funnel(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per day and message type: outbound messages and how many were sent, delivered, read, failed."""
    wanted = ("sent", "delivered", "read", "failed")
    out = timed_messages(messages).where((F.col("direction") == "outbound") & F.col("ts").isNotNull())
    rows = with_flags(out.select("uuid", "message_type", "ts"), status_flags(statuses, wanted), wanted)
    return rows.groupBy(utc_day(F.col("ts")).alias("day"), "message_type").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(f"has_{s}")).alias(f"with_{s}") for s in wanted],
    )


def template_read_rates(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Template texts with their outbound row count, read count and read rate."""
    examples = clean_messages(messages).where(
        (F.col("direction") == "outbound")
        & F.col("message_type").isin("template", "hsm")
        & F.col("content").isNotNull()
    )
    rows = with_flags(examples.select("uuid", "content"), status_flags(statuses, ("read",)), ("read",))
    return rows.groupBy("content").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("has_read")).alias("read_messages")
    ).withColumn("read_rate", F.col("read_messages") / F.col("messages"))


def sent_to_read_latency(statuses: DataFrame) -> DataFrame:
    """Per message uuid, seconds from the first sent to the first read event."""
    firsts = first_times(statuses, ("sent", "read"))
    return firsts.where(F.col("first_sent").isNotNull() & F.col("first_read").isNotNull()).select(
        "message_uuid", "first_sent", "first_read",
        seconds_between(F.col("first_read"), F.col("first_sent")).alias("seconds"),
    )


def delivery_latency_percentiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of the first sent event: approximate p50, p90 and p99 of sent-to-delivered seconds.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy day never
    collects its latencies in one place; with the default accuracy the rank
    error is at most 1/10000 of the day's count.
    """
    firsts = first_times(statuses, ("sent", "delivered"))
    lat = firsts.where(F.col("first_sent").isNotNull() & F.col("first_delivered").isNotNull()).select(
        utc_day(F.col("first_sent")).alias("day"),
        seconds_between(F.col("first_delivered"), F.col("first_sent")).alias("latency"),
    )
    pct = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), pct.alias("_p")).select(
        "day", "messages", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )


def _daily_contacts(messages: DataFrame, bits: int | None = None) -> DataFrame:
    rows = timed_messages(messages).where(F.col("ts").isNotNull())
    author = F.when(F.col("direction") == "inbound", F.col("masked_author"))
    addressee = F.when(F.col("direction") == "outbound", F.col("masked_addressees"))
    if bits is None:
        active, reached = F.count_distinct(author), F.count_distinct(addressee)
    else:
        active, reached = (F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)) for c in (author, addressee))
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        active.cast("bigint").alias("active_contacts"),
        reached.cast("bigint").alias("reached_contacts"),
        F.count(F.lit(1)).alias("messages"),
    )


def daily_active_contacts(messages: DataFrame) -> DataFrame:
    """Per day, distinct contacts who wrote in and who were written to, and all messages."""
    return _daily_contacts(messages)


def approx_daily_active_contacts(messages: DataFrame, bits: int = 14) -> DataFrame:
    """The same counts from HyperLogLog sketches with 2^``bits`` registers.

    A day's sketch has a bounded size, so memory does not grow with traffic, and days with few
    contacts are counted almost exactly.
    """
    return _daily_contacts(messages, bits)


def contact_rows(messages: DataFrame) -> DataFrame:
    """Cleaned rows tagged with their contact: the addressee of outbound, the author of inbound."""
    m = timed_messages(messages)
    contact = (
        F.when(F.col("direction") == "outbound", F.col("masked_addressees"))
        .when(F.col("direction") == "inbound", F.col("masked_author"))
    )
    return m.select("*", contact.alias("contact"), (F.col("direction") == "inbound").alias("is_inbound")).where(
        F.col("contact").isNotNull()
    )


def read_message_uuids(statuses: DataFrame) -> DataFrame:
    """Distinct message uuids of status rows that record a read with a time present."""
    return (
        statuses.where(F.col("message_uuid").isNotNull() & F.col("timestamp").isNotNull() & (F.col("status") == "read"))
        .select(F.col("message_uuid").alias("uuid"), F.lit(True).alias("was_read"))
        .distinct()
    )


def contact_engagement(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per contact: messages to them, how many they read, messages from them, first and last seen."""
    rows = contact_rows(messages).select("uuid", "contact", "is_inbound", "ts")
    rows = rows.join(read_message_uuids(statuses), on="uuid", how="left")
    return rows.groupBy("contact").agg(
        F.count_if(~F.col("is_inbound")).alias("outbound"),
        F.count_if(~F.col("is_inbound") & F.coalesce(F.col("was_read"), F.lit(False))).alias("outbound_read"),
        F.count_if(F.col("is_inbound")).alias("inbound"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def inbound_reply_latency(messages: DataFrame) -> DataFrame:
    """For each reply, the latest outbound message to that contact at or before it, and the gap.

    An as-of lookup done in two levels: the best outbound row of each earlier
    day comes from a small per-(contact, day) table with a running maximum over
    days, and the best earlier row of the same day from a running maximum inside
    the (contact, day) partition. Ties at one time go to the higher id, then uuid.
    """
    rows = contact_rows(messages).where(F.col("ts").isNotNull()).select(
        "id", "uuid", "contact", "is_inbound", "ts", utc_day(F.col("ts")).alias("day")
    )
    rank = F.when(~F.col("is_inbound"), F.struct("ts", "id", "uuid"))
    daily = rows.groupBy("contact", "day").agg(F.max(rank).alias("_day_best"))
    by_day = Window.partitionBy("contact").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select("contact", "day", F.max("_day_best").over(by_day).alias("_before"))
    in_day = (
        Window.partitionBy("contact", "day")
        .orderBy("ts", "is_inbound", "id", "uuid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = rows.withColumn("_same_day", F.max(rank).over(in_day)).where(F.col("is_inbound"))
    joined = scanned.join(carried, on=["contact", "day"], how="left")
    prompt = F.greatest(F.col("_same_day"), F.col("_before"))
    return joined.select(
        "id", "uuid", prompt.alias("_p"), "ts"
    ).select(
        "id", "uuid", F.col("_p.uuid").alias("prompt_uuid"),
        F.when(F.col("_p").isNotNull(), seconds_between(F.col("ts"), F.col("_p.ts"))).alias("gap_seconds"),
    )


def contact_sessions(messages: DataFrame, gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """Split each contact's messages into sessions ending after ``gap_seconds`` of silence.

    Two messages in one time bucket of that length are never a session apart, so rows are first
    reduced to one per (contact, bucket). Only these are ordered per contact.
    """
    gap = gap_seconds * 1_000_000
    rows = contact_rows(messages).where(F.col("ts").isNotNull()).select("contact", "is_inbound", "ts", epoch_micros("ts").alias("_us"))
    buckets = rows.groupBy("contact", (F.col("_us") - F.pmod("_us", F.lit(gap))).alias("_bucket")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.count(F.lit(1)).alias("n"), F.count_if("is_inbound").alias("n_inbound"),
    )
    in_order = Window.partitionBy("contact").orderBy("_bucket")
    apart = F.col("_first") - F.lag("_last").over(in_order) > gap
    numbered = buckets.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "_session", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("contact", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("messages"),
        F.sum("n_inbound").alias("inbound"),
        F.sum(F.col("n") - F.col("n_inbound")).alias("outbound"),
    ).drop("_session")


def top_reply_texts(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact reply texts, ties by content in code-point order."""
    replies = clean_messages(messages).where((F.col("direction") == "inbound") & has_text("content"))
    counts = replies.groupBy("content").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("content").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("content").asc())))
    return ranked.select(F.col("rank").cast("bigint"), "content", "rows")


def message_volume_rollup(messages: DataFrame) -> DataFrame:
    """Message counts per (day, direction, type) with subtotals; ``level`` counts the grouped columns."""
    rows = timed_messages(messages).where(F.col("ts").isNotNull()).select(
        utc_day(F.col("ts")).alias("day"), "direction", "message_type"
    )
    agg = rows.rollup("day", "direction", "message_type").agg(
        F.count(F.lit(1)).alias("messages"), F.grouping_id().alias("_gid")
    )
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return agg.select(level.cast("bigint").alias("level"), "day", "direction", "message_type", "messages")


def status_order_anomalies(statuses: DataFrame) -> DataFrame:
    """Message uuids whose first read precedes the first delivery, or first delivery the first send."""
    f = first_times(statuses, ("sent", "delivered", "read"))
    rbd = F.col("first_read") < F.col("first_delivered")
    dbs = F.col("first_delivered") < F.col("first_sent")
    return f.where(F.coalesce(rbd, F.lit(False)) | F.coalesce(dbs, F.lit(False))).select(
        "message_uuid", "first_sent", "first_delivered", "first_read",
        F.when(F.coalesce(rbd, F.lit(False)), F.lit("read_before_delivered"))
        .otherwise(F.lit("delivered_before_sent")).alias("kind"),
    )


def late_status_arrivals(statuses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: rows, rows arriving more than an hour late, and the largest lag."""
    rows = statuses.select(read_time("timestamp").alias("t"), read_time("inserted_at").alias("a")).where(
        F.col("t").isNotNull() & F.col("a").isNotNull()
    ).select(utc_day(F.col("t")).alias("day"), seconds_between(F.col("a"), F.col("t")).alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def line_failure_rates(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per sending line and day: outbound messages, how many failed, and the failure rate."""
    out = timed_messages(messages).where((F.col("direction") == "outbound") & F.col("ts").isNotNull())
    rows = with_flags(out.select("uuid", "masked_from_addr", "ts"), status_flags(statuses, ("failed",)), ("failed",))
    return rows.groupBy("masked_from_addr", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("has_failed")).alias("failed")
    ).withColumn("failure_rate", F.col("failed") / F.col("messages"))


def statuses_per_message_distribution(statuses: DataFrame) -> DataFrame:
    """How many message uuids have each number of status rows, and their share of all keyed rows."""
    per_uuid = statuses.where(F.col("message_uuid").isNotNull()).groupBy("message_uuid").agg(
        F.count(F.lit(1)).alias("n")
    )
    dist = per_uuid.groupBy(F.col("n").alias("status_rows")).agg(F.count(F.lit(1)).alias("messages"))
    # The distribution has one row per distinct count, so a global window over it is small.
    total = F.sum(F.col("messages") * F.col("status_rows")).over(Window.partitionBy())
    return dist.withColumn("share", (F.col("messages") * F.col("status_rows")) / total)


def external_time_drift(messages: DataFrame) -> DataFrame:
    """Per day: gap between insert time and provider time, in seconds."""
    rows = clean_messages(messages).select(
        read_time("inserted_at").alias("i"), read_time("external_timestamp").alias("e")
    ).where(F.col("i").isNotNull() & F.col("e").isNotNull())
    rows = rows.select(utc_day(F.col("i")).alias("day"), seconds_between(F.col("i"), F.col("e")).alias("drift"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("drift").alias("min_drift"),
        F.max("drift").alias("max_drift"),
        F.avg("drift").alias("mean_drift"),
        F.count_if(F.abs(F.col("drift")) > 60).alias("off_by_minute"),
    )


def orphan_statuses(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Status rows whose message uuid names no exported message.

    The message side is not deduplicated first: it is nearly unique already,
    and a plain shuffle on both sides lets adaptive execution split the
    partition of a heavily referenced uuid on the status side.
    """
    known = messages.where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("message_uuid"))
    return statuses.where(F.col("message_uuid").isNotNull()).join(known, on="message_uuid", how="left_anti").select(
        *statuses.columns
    )


# Reference SQL (DuckDB) over views named messages and statuses.
def _t(c: str) -> str:
    return duckdb_read_time(c)


def _ws() -> str:
    return WHITESPACE.replace("'", "''")


def _us(c: str) -> str:
    return f"epoch_us({c})"


_CM = f"(SELECT *, {_t('inserted_at')} AS ts FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL)"
_KS = (
    f"(SELECT *, {_t('timestamp')} AS t FROM statuses WHERE message_uuid IS NOT NULL AND status IS NOT NULL "
    f"AND timestamp IS NOT NULL AND status IN ('sent', 'delivered', 'read', 'failed', 'deleted'))"
)
_FLAGS = (
    f"(SELECT message_uuid, bool_or(status = 'sent') AS has_sent, bool_or(status = 'delivered') AS has_delivered, "
    f"bool_or(status = 'read') AS has_read, bool_or(status = 'failed') AS has_failed FROM {_KS} k GROUP BY message_uuid)"
)
_FIRSTS = (
    f"(SELECT message_uuid, min(t) FILTER (WHERE status = 'sent') AS first_sent, "
    f"min(t) FILTER (WHERE status = 'delivered') AS first_delivered, "
    f"min(t) FILTER (WHERE status = 'read') AS first_read FROM {_KS} k WHERE t IS NOT NULL GROUP BY message_uuid)"
)
_CONTACTS = (
    f"(SELECT *, CASE WHEN direction = 'outbound' THEN masked_addressees WHEN direction = 'inbound' "
    f"THEN masked_author END AS contact, direction = 'inbound' AS is_inbound FROM {_CM} m)"
)
_READS = (
    "(SELECT DISTINCT message_uuid FROM statuses WHERE message_uuid IS NOT NULL AND timestamp IS NOT NULL "
    "AND status = 'read')"
)

LAST_STATUS_RECONCILIATION_SQL = (
    f"SELECT m.id, m.uuid, m.last_status, l.log_status, m.last_status = l.log_status AS agrees FROM {_CM} m "
    f"JOIN (SELECT message_uuid, first(status ORDER BY t DESC NULLS LAST, id DESC NULLS LAST, uuid DESC NULLS LAST, "
    f"status DESC) AS log_status FROM {_KS} k GROUP BY message_uuid) l ON l.message_uuid = m.uuid "
    f"WHERE m.last_status IS NOT NULL"
)
DAILY_DELIVERY_FUNNEL_SQL = (
    f"SELECT CAST(m.ts AS DATE) AS day, m.message_type, count(*) AS messages, "
    f"count(*) FILTER (WHERE f.has_sent) AS with_sent, count(*) FILTER (WHERE f.has_delivered) AS with_delivered, "
    f"count(*) FILTER (WHERE f.has_read) AS with_read, count(*) FILTER (WHERE f.has_failed) AS with_failed "
    f"FROM {_CM} m LEFT JOIN {_FLAGS} f ON f.message_uuid = m.uuid "
    f"WHERE m.direction = 'outbound' AND m.ts IS NOT NULL GROUP BY 1, 2"
)
TEMPLATE_READ_RATES_SQL = (
    f"SELECT m.content, count(*) AS messages, count(*) FILTER (WHERE f.has_read) AS read_messages, "
    f"count(*) FILTER (WHERE f.has_read) / count(*) AS read_rate "
    f"FROM {_CM} m LEFT JOIN {_FLAGS} f ON f.message_uuid = m.uuid "
    f"WHERE m.direction = 'outbound' AND m.message_type IN ('template', 'hsm') AND m.content IS NOT NULL GROUP BY 1"
)
SENT_TO_READ_LATENCY_SQL = (
    f"SELECT message_uuid, first_sent, first_read, ({_us('first_read')} - {_us('first_sent')}) / 1000000.0 AS seconds "
    f"FROM {_FIRSTS} f WHERE first_sent IS NOT NULL AND first_read IS NOT NULL"
)
DAILY_ACTIVE_CONTACTS_SQL = (
    f"SELECT CAST(ts AS DATE) AS day, count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_author END) "
    f"AS active_contacts, count(DISTINCT CASE WHEN direction = 'outbound' THEN masked_addressees END) "
    f"AS reached_contacts, count(*) AS messages FROM {_CM} m WHERE ts IS NOT NULL GROUP BY 1"
)
CONTACT_ENGAGEMENT_SQL = (
    f"SELECT c.contact, count(*) FILTER (WHERE NOT c.is_inbound) AS outbound, "
    f"count(*) FILTER (WHERE NOT c.is_inbound AND r.message_uuid IS NOT NULL) AS outbound_read, "
    f"count(*) FILTER (WHERE c.is_inbound) AS inbound, min(c.ts) AS first_seen, max(c.ts) AS last_seen "
    f"FROM {_CONTACTS} c LEFT JOIN {_READS} r ON r.message_uuid = c.uuid WHERE c.contact IS NOT NULL GROUP BY 1"
)
INBOUND_REPLY_LATENCY_SQL = (
    f"SELECT r.id, r.uuid, first(o.uuid ORDER BY o.ts DESC, o.id DESC NULLS LAST, o.uuid DESC NULLS LAST) AS prompt_uuid, "
    f"first(({_us('r.ts')} - {_us('o.ts')}) / 1000000.0 ORDER BY o.ts DESC, o.id DESC NULLS LAST, o.uuid DESC NULLS LAST) "
    f"AS gap_seconds FROM (SELECT row_number() OVER () AS rid, * FROM {_CONTACTS} c "
    f"WHERE is_inbound AND ts IS NOT NULL AND contact IS NOT NULL) r "
    f"LEFT JOIN (SELECT * FROM {_CONTACTS} c WHERE NOT is_inbound AND ts IS NOT NULL AND contact IS NOT NULL) o "
    f"ON o.contact = r.contact AND o.ts <= r.ts GROUP BY r.rid, r.id, r.uuid"
)
CONTACT_SESSIONS_24H_SQL = (
    f"SELECT contact, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages, "
    f"count(*) FILTER (WHERE is_inbound) AS inbound, count(*) FILTER (WHERE NOT is_inbound) AS outbound FROM "
    f"(SELECT *, sum(st) OVER (PARTITION BY contact ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sess FROM "
    f"(SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY contact ORDER BY ts) IS NULL "
    f"OR {_us('ts')} - {_us('lag(ts) OVER (PARTITION BY contact ORDER BY ts)')} > 86400000000 THEN 1 ELSE 0 END AS st "
    f"FROM {_CONTACTS} c WHERE contact IS NOT NULL AND ts IS NOT NULL) a) b GROUP BY contact, sess"
)
TOP_REPLY_TEXTS_SQL = (
    f"SELECT * FROM (SELECT row_number() OVER (ORDER BY rows DESC, content ASC) AS rank, content, rows FROM "
    f"(SELECT content, count(*) AS rows FROM {_CM} m WHERE direction = 'inbound' AND content IS NOT NULL "
    f"AND trim(content, '{_ws()}') <> '' GROUP BY content) g) t WHERE rank <= 20"
)
MESSAGE_VOLUME_ROLLUP_SQL = (
    f"SELECT 3 - (grouping(day) + grouping(direction) + grouping(message_type)) AS level, day, direction, "
    f"message_type, count(*) AS messages FROM (SELECT CAST(ts AS DATE) AS day, direction, message_type "
    f"FROM {_CM} m WHERE ts IS NOT NULL) r GROUP BY ROLLUP (day, direction, message_type)"
)
STATUS_ORDER_ANOMALIES_SQL = (
    f"SELECT message_uuid, first_sent, first_delivered, first_read, CASE WHEN first_read < first_delivered "
    f"THEN 'read_before_delivered' ELSE 'delivered_before_sent' END AS kind FROM {_FIRSTS} f "
    f"WHERE first_read < first_delivered OR first_delivered < first_sent"
)
LATE_STATUS_ARRIVALS_SQL = (
    f"SELECT CAST(t AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows, "
    f"max(lag) AS max_lag_seconds FROM (SELECT t, ({_us('a')} - {_us('t')}) / 1000000.0 AS lag FROM "
    f"(SELECT {_t('timestamp')} AS t, {_t('inserted_at')} AS a FROM statuses) s "
    f"WHERE t IS NOT NULL AND a IS NOT NULL) x GROUP BY 1"
)
LINE_FAILURE_RATES_SQL = (
    f"SELECT m.masked_from_addr, CAST(m.ts AS DATE) AS day, count(*) AS messages, "
    f"count(*) FILTER (WHERE f.has_failed) AS failed, count(*) FILTER (WHERE f.has_failed) / count(*) AS failure_rate "
    f"FROM {_CM} m LEFT JOIN {_FLAGS} f ON f.message_uuid = m.uuid "
    f"WHERE m.direction = 'outbound' AND m.ts IS NOT NULL GROUP BY 1, 2"
)
STATUSES_PER_MESSAGE_DISTRIBUTION_SQL = (
    "SELECT n AS status_rows, count(*) AS messages, count(*) * n / sum(count(*) * n) OVER () AS share FROM "
    "(SELECT message_uuid, count(*) AS n FROM statuses WHERE message_uuid IS NOT NULL GROUP BY message_uuid) u "
    "GROUP BY n"
)
EXTERNAL_TIME_DRIFT_SQL = (
    f"SELECT CAST(i AS DATE) AS day, count(*) AS rows, min(drift) AS min_drift, max(drift) AS max_drift, "
    f"avg(drift) AS mean_drift, count(*) FILTER (WHERE abs(drift) > 60) AS off_by_minute FROM "
    f"(SELECT i, ({_us('i')} - {_us('e')}) / 1000000.0 AS drift FROM (SELECT {_t('inserted_at')} AS i, "
    f"{_t('external_timestamp')} AS e FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL) x "
    f"WHERE i IS NOT NULL AND e IS NOT NULL) y GROUP BY 1"
)
ORPHAN_STATUSES_SQL = (
    "SELECT * FROM statuses s WHERE message_uuid IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM messages m WHERE m.uuid = s.message_uuid)"
)


def message_status_events(statuses: DataFrame) -> DataFrame:
    """Each known status event with its 1-based position in its message's order.

    Order is (timestamp, id, uuid) ascending with nulls first, then the other
    columns, so positions are deterministic. Positions are computed per
    (message, event day): a small per-(message, day) table gives the number of
    the message's events on earlier days, and a row number inside the day adds
    the rest. A message that owns a large share of the log is therefore ranked
    by many tasks, one per day, and never gathered into one array or one task.
    """
    known = known_statuses(statuses).withColumn(
        "_day", F.coalesce(F.unix_date(F.to_date("timestamp")), F.lit(-(2**31)))
    )
    per_day = known.groupBy("message_uuid", "_day").agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("message_uuid").orderBy("_day")
    carried = per_day.select(
        "message_uuid", "_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("message_uuid")).alias("events"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "id", "uuid", "status", "message_id", "number_id",
                                                   "inserted_at", "updated_at")]
    local = Window.partitionBy("message_uuid", "_day").orderBy(*order)
    ranked = known.withColumn("_local", F.row_number().over(local))
    return ranked.join(carried, on=["message_uuid", "_day"], how="inner").select(
        "message_uuid", (F.col("_before") + F.col("_local")).cast("bigint").alias("position"),
        "status", "timestamp", "id", "uuid", F.col("events").cast("bigint").alias("events"),
    )


MESSAGE_STATUS_EVENTS_SQL = (
    f"SELECT message_uuid, row_number() OVER (PARTITION BY message_uuid ORDER BY t ASC NULLS FIRST, "
    f"id ASC NULLS FIRST, uuid ASC NULLS FIRST, status ASC NULLS FIRST, message_id ASC NULLS FIRST, "
    f"number_id ASC NULLS FIRST, ia ASC NULLS FIRST, ua ASC NULLS FIRST) AS position, status, t AS timestamp, id, uuid, "
    f"count(*) OVER (PARTITION BY message_uuid) AS events FROM "
    f"(SELECT *, {_t('inserted_at')} AS ia, {_t('updated_at')} AS ua FROM {_KS} k) x"
)
