"""One function per job over a folder of stored feeds.

Each takes ``(spark, root)``, where ``root`` holds ``messages.parquet``,
``statuses.parquet``, ``message_updates.parquet`` and ``quality_rules.parquet``,
and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from relaylog.operators import (
    analytics,
    cleaning,
    duplicates,
    journeys,
    monitoring,
    outreach,
    propensity,
    quality,
    rollup,
    unify,
    validation,
    versions,
)
from relaylog.plans import bucketed_view, incremental, period_summaries, pipeline
from relaylog.schemas import STATUS_TIME_COLUMNS
from relaylog.session import scratch_path
from relaylog.sources import catalog, jsonl
from relaylog.streaming import alerts, jobs, replies
from relaylog.sources.tables import read_message_updates, read_messages, read_quality_rules, read_statuses

# Run time used when a job is asked for a reproducible report.
DEFAULT_AS_OF = dt.datetime(2024, 6, 1, 0, 0, 0)


def _m(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root)


def _s(spark: SparkSession, root: str) -> DataFrame:
    return read_statuses(spark, root)


def coerce_timestamps(spark, root):
    """Messages with their four time columns read from text; unreadable text becomes null."""
    return cleaning.coerce_timestamps(_m(spark, root))


def clean_messages(spark, root):
    """Messages that have an id and an insert time as given."""
    return cleaning.clean_messages(_m(spark, root))


def clean_statuses(spark, root):
    """Status rows that have a message uuid, a status and a time as given."""
    return cleaning.clean_statuses(_s(spark, root))


def conform_messages(spark, root):
    """Messages renamed and ordered into the 18 leading columns of the unified view, times read."""
    return cleaning.conform_messages(_m(spark, root))


def known_statuses(spark, root):
    """Cleaned status rows whose status is one of the five known ones, times read."""
    return cleaning.known_statuses(_s(spark, root))


def dq_missing_required_fields(spark, root):
    """Raw messages lacking an id, a uuid or an insert time."""
    return cleaning.dq_missing_required_fields(_m(spark, root))


def status_counts(spark, root):
    """Per message uuid, the number of status rows of each status."""
    return rollup.status_counts(_s(spark, root))


def latest_status(spark, root):
    """Per message uuid, the latest time, status uuid and status id of its read events."""
    return rollup.latest_status(_s(spark, root), "read")


def latest_status_fields(spark, root):
    """Per message uuid, the latest non-null value of seven fields for each status."""
    return rollup.latest_status_fields(_s(spark, root))


def message_status_flat(spark, root):
    """The 41-column status rollup of the raw log."""
    return rollup.message_status_flat(_s(spark, root))


def status_wide_clean(spark, root):
    """The status rollup over cleaned rows with a known status."""
    return rollup.status_wide_clean(_s(spark, root))


def unified_messages_raw(spark, root):
    """Every raw message joined to the rollup of the raw log (58 columns)."""
    return unify.unified_messages_raw(_m(spark, root), _s(spark, root))


def unified_messages_clean(spark, root):
    """Cleaned messages joined to the rollup of cleaned, known statuses."""
    return unify.unified_messages_clean(_m(spark, root), _s(spark, root))


def unified_without_statuses(spark, root):
    """The cleaned unified view of a run without usable statuses: zero counts, null details."""
    return unify.unified_without_statuses(_m(spark, root))


def _counters(spark, root, *names):
    return quality.quality_counters(_m(spark, root), _s(spark, root), DEFAULT_AS_OF, only=names)


def row_totals(spark, root):
    """Cleaned message and status row counts."""
    return _counters(spark, root, "total_messages", "total_statuses")


def missing_required_count(spark, root):
    """Cleaned messages still lacking a uuid or a readable insert time."""
    return _counters(spark, root, "missing_required_fields")


def invalid_status_count(spark, root):
    """Cleaned status rows whose status is not one of the five known ones."""
    return _counters(spark, root, "invalid_statuses")


def messages_without_status(spark, root):
    """Cleaned messages that no cleaned status row refers to."""
    return _counters(spark, root, "messages_without_status")


def future_timestamps(spark, root):
    """Cleaned messages and statuses timed after the run time."""
    return _counters(spark, root, "future_timestamps")


def quality_checks(spark, root):
    """The four check rows of the quality report."""
    return quality.quality_checks(_counters(spark, root, *quality.CHECKED_COUNTERS))


def quality_report(spark, root):
    """The one-row quality report with counters, checks and the run time."""
    m, s = _m(spark, root), _s(spark, root)
    groups = duplicates.records_per_content(m)
    return quality.quality_report(quality.quality_counters(m, s, DEFAULT_AS_OF, duplicate_groups=groups), DEFAULT_AS_OF)


def quality_summary(spark, root):
    """The quality score computed from the check rows."""
    return quality.quality_summary(quality.quality_checks(_counters(spark, root, *quality.CHECKED_COUNTERS)), DEFAULT_AS_OF)


def configurable_quality_checks(spark, root):
    """Failing-row counts of each enabled rule of the rule table."""
    rules = read_quality_rules(spark, root)
    return quality.configurable_quality_checks(
        rules, {"messages": _m(spark, root), "statuses": _s(spark, root)}, DEFAULT_AS_OF
    )


def duplicate_content(spark, root):
    """Cleaned messages whose exact text occurs more than once."""
    return duplicates.duplicate_content(_m(spark, root))


def duplicate_records(spark, root):
    """Duplicate-content rows shaped into validated duplicate records."""
    kept, _rejected = duplicates.duplicate_records(duplicates.duplicate_content(_m(spark, root)), DEFAULT_AS_OF)
    return kept


def dq_duplicate_messages(spark, root):
    """Raw message ids found in more than one row."""
    return duplicates.dq_duplicate_messages(_m(spark, root))


def duplicate_uuid_messages(spark, root):
    """Message uuids carried by more than one raw row."""
    return duplicates.duplicate_uuid_messages(_m(spark, root))


def duplicate_resolution(spark, root):
    """Each duplicated text with its hash, size and the earliest message to keep."""
    return duplicates.duplicate_resolution(_m(spark, root))


def duplicate_time_window(spark, root):
    """Cleaned messages whose exact text repeats within a minute (likely double sends)."""
    return duplicates.duplicate_time_window(_m(spark, root))


def duplicate_key_clusters(spark, root):
    """Message records linked by shared ids or uuids into clusters."""
    return duplicates.duplicate_key_clusters(_m(spark, root), read_message_updates(spark, root))


def validate_messages(spark, root):
    """Raw messages with the required fields they lack."""
    return validation.validate_messages(_m(spark, root))


def validate_statuses(spark, root):
    """Raw status rows with the required fields they lack."""
    return validation.validate_statuses(_s(spark, root))


def validate_domains(spark, root):
    """Message fields whose values lie outside their domains."""
    return validation.validate_domains(_m(spark, root))


def parse_iso_or_keep(spark, root):
    """Message times read as ISO 8601, keeping unreadable text for repair."""
    return validation.parse_iso_or_keep(_m(spark, root))


def last_status_reconciliation(spark, root):
    """Each message's exported last status against the latest status in the log."""
    return analytics.last_status_reconciliation(_m(spark, root), _s(spark, root))


def daily_delivery_funnel(spark, root):
    """Per day and type, outbound messages and how many were sent, delivered, read, failed."""
    return analytics.daily_delivery_funnel(_m(spark, root), _s(spark, root))


def template_read_rates(spark, root):
    """Template texts ranked by how often their outbound messages were read."""
    return analytics.template_read_rates(_m(spark, root), _s(spark, root))


def sent_to_read_latency(spark, root):
    """Per message, seconds from its first sent to its first read event."""
    return analytics.sent_to_read_latency(_s(spark, root))


def delivery_latency_percentiles(spark, root):
    """Per day, approximate p50, p90 and p99 of sent-to-delivered seconds."""
    return analytics.delivery_latency_percentiles(_s(spark, root))


def daily_active_contacts(spark, root):
    """Per day, distinct contacts who wrote in and who were written to."""
    return analytics.daily_active_contacts(_m(spark, root))


def approx_daily_active_contacts(spark, root):
    """The same daily contact counts from fixed-size sketches."""
    return analytics.approx_daily_active_contacts(_m(spark, root))


def contact_engagement(spark, root):
    """Per contact, messages to and from them, reads, and first and last seen."""
    return analytics.contact_engagement(_m(spark, root), _s(spark, root))


def inbound_reply_latency(spark, root):
    """For each reply, the last message sent to that contact before it and the gap."""
    return analytics.inbound_reply_latency(_m(spark, root))


def contact_sessions_24h(spark, root):
    """Each contact's history split into sessions ending after 24 silent hours."""
    return analytics.contact_sessions(_m(spark, root), 24 * 3600)


def top_reply_texts(spark, root):
    """The 20 most frequent reply texts."""
    return analytics.top_reply_texts(_m(spark, root), 20)


def message_volume_rollup(spark, root):
    """Message counts per day, direction and type with subtotals."""
    return analytics.message_volume_rollup(_m(spark, root))


def status_order_anomalies(spark, root):
    """Messages whose events came out of order."""
    return analytics.status_order_anomalies(_s(spark, root))


def late_status_arrivals(spark, root):
    """Per event day, status rows that arrived over an hour late and the worst lag."""
    return analytics.late_status_arrivals(_s(spark, root))


def line_failure_rates(spark, root):
    """Per sending line and day, outbound messages and the share that failed."""
    return analytics.line_failure_rates(_m(spark, root), _s(spark, root))


def statuses_per_message_distribution(spark, root):
    """How many messages have each number of status rows."""
    return analytics.statuses_per_message_distribution(_s(spark, root))


def external_time_drift(spark, root):
    """Per day, the gap between provider time and insert time."""
    return analytics.external_time_drift(_m(spark, root))


def orphan_statuses(spark, root):
    """Status rows whose message uuid names no exported message."""
    return analytics.orphan_statuses(_s(spark, root), _m(spark, root))


def fresh_namespace(purpose: str) -> str:
    """A fresh catalog namespace for one run, stored under the session's checkpoint folder."""
    spark = SparkSession.getActiveSession()
    name = f"relaylog_{purpose}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, f"warehouse/{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _counts_frame(spark, pairs, first: str, second: str = "rows"):
    return spark.createDataFrame([(n, int(r)) for n, r in pairs], f"{first} string, {second} bigint")


def transform_all(spark, root):
    """Row counts of the four results of one transform of both feeds."""
    res = pipeline.transform_all(_m(spark, root), _s(spark, root), DEFAULT_AS_OF)
    counts = [(n, df.count()) for n, df in res.named().items()]
    return _counts_frame(spark, counts, "result")


def derive_tables(spark, root):
    """Stores the raw feeds, rebuilds the four derived tables from them and returns their row counts."""
    ns = fresh_namespace("derive")
    catalog.write_table(_m(spark, root), ns, "messages_raw")
    catalog.write_table(_s(spark, root), ns, "statuses_raw")
    return _counts_frame(spark, pipeline.derive_tables(spark, ns).items(), "table_name")


def table_materialize(spark, root):
    """Stores the raw statuses, replaces the stored rollup from them and returns it."""
    ns = fresh_namespace("materialize")
    catalog.write_table(_s(spark, root), ns, "statuses_raw")
    return pipeline.table_materialize(spark, ns)


def table_write(spark, root):
    """Writes the messages as a table in replace and then append mode and returns the stored rows."""
    ns = fresh_namespace("write")
    m = _m(spark, root)
    catalog.write_table(m, ns, "messages", "replace")
    catalog.write_table(m, ns, "messages", "append")
    return catalog.read_table(spark, ns, "messages")


def jsonl_write(spark, root):
    """Writes the raw unified view as JSON Lines and reads the objects back as text."""
    out = scratch_path(spark, "jsonl_write")
    unified = unify.unified_messages_raw(_m(spark, root), _s(spark, root))
    jsonl.write_jsonl(unified, out, "gzip")
    return jsonl.read_jsonl_as_text(spark, out, unified.columns)


def export_results(spark, root):
    """Writes the file export of one transform and returns the objects written per output."""
    res = pipeline.transform_all(_m(spark, root), _s(spark, root), DEFAULT_AS_OF)
    written = pipeline.export_results(res, scratch_path(spark, "export"))
    return _counts_frame(spark, written.items(), "output")


def publish_tables(spark, root):
    """Publishes the five tables of one transform and returns each outcome."""
    results = pipeline.publish_tables(_m(spark, root), _s(spark, root), DEFAULT_AS_OF, fresh_namespace("publish"))
    return catalog.results_frame(spark, results)


def daily_etl_run(spark, root):
    """Runs the daily job and returns the tables written with their row counts."""
    written = pipeline.daily_etl_run(
        _m(spark, root), _s(spark, root), DEFAULT_AS_OF, fresh_namespace("daily"), scratch_path(spark, "daily_export")
    )
    return _counts_frame(spark, written, "table_name")


def rerun_after_failure(spark, root):
    """Stops the daily job partway, reruns it and returns the stored unified view."""
    return pipeline.rerun_after_failure(
        _m(spark, root), _s(spark, root), DEFAULT_AS_OF, fresh_namespace("rerun"), scratch_path(spark, "rerun_export")
    )


def quarantine_invalid_messages(spark, root):
    """Splits raw messages into valid and quarantined tables and returns the quarantine."""
    ns = fresh_namespace("quarantine")
    pipeline.quarantine_invalid_messages(_m(spark, root), ns)
    return catalog.read_table(spark, ns, "messages_quarantine")


def message_upsert(spark, root):
    """Merges re-exported versions into a stored message table and returns its current rows."""
    ns = fresh_namespace("upsert")
    incremental.init_message_table(_m(spark, root), ns, "messages")
    incremental.upsert_messages(spark, ns, "messages", read_message_updates(spark, root))
    return incremental.current_messages(spark, ns, "messages")


def message_history_scd2(spark, root):
    """Builds the stored version history from both exports and returns it."""
    ns = fresh_namespace("history")
    incremental.merge_message_history(spark, ns, "message_history", _m(spark, root))
    incremental.merge_message_history(spark, ns, "message_history", read_message_updates(spark, root))
    return catalog.read_table(spark, ns, "message_history")


def status_event_dedup(spark, root):
    """Each distinct status row once."""
    return versions.status_event_dedup(_s(spark, root))


def repeated_status_rows(spark, root):
    """Status ids found in several rows and whether the copies are equal."""
    return versions.repeated_status_rows(_s(spark, root))


def incremental_status_merge(spark, root):
    """Merges the log into a stored rollup one arrival day at a time and returns it."""
    ns = fresh_namespace("incremental")
    return incremental.merge_by_arrival_day(
        spark, _s(spark, root), ns, "message_status_flat_state", scratch_path(spark, "status_arrivals")
    )


def status_rollup_stream(spark, root):
    """Streams the log into a stored rollup and returns its current rows."""
    ns = fresh_namespace("rollup_stream")
    q = jobs.start_status_rollup(
        jobs.status_stream(spark, jobs.stored(root, "statuses")), ns, "message_status_flat", scratch_path(spark, "rollup_stream")
    )
    jobs.run_to_end(q)
    return jobs.read_latest(spark, ns, "message_status_flat", "message_uuid")


def message_tracking_stream(spark, root):
    """Streams the log into a stored unified view and returns its current rows."""
    ns = fresh_namespace("tracking_stream")
    q = jobs.start_message_tracking(
        _m(spark, root), jobs.status_stream(spark, jobs.stored(root, "statuses")), ns, "unified_messages",
        scratch_path(spark, "tracking_stream"),
    )
    jobs.run_to_end(q)
    return jobs.read_tracked_view(spark, ns, "unified_messages")


def status_dedup_stream(spark, root):
    """Streams the log through id dedup and returns the rows passed on."""
    ns = fresh_namespace("dedup_stream")
    jobs.run_to_end(jobs.start_status_dedup(
        jobs.status_stream(spark, jobs.stored(root, "statuses")), ns, "status_events", scratch_path(spark, "dedup_stream")))
    return jobs.read_latest(spark, ns, "status_events", "id")


def hourly_status_counts_stream(spark, root):
    """Streams the log into hourly counts per status and returns them."""
    ns = fresh_namespace("hourly_stream")
    q = jobs.start_hourly_status_counts(
        jobs.status_stream(spark, jobs.stored(root, "statuses")), ns, "hourly_status_counts", scratch_path(spark, "hourly_stream")
    )
    jobs.run_to_end(q)
    return jobs.read_latest(spark, ns, "hourly_status_counts", "_key").select("window_start", "status", "events")


def message_updates_stream(spark, root):
    """Streams re-exported versions into a stored message table and returns its current rows."""
    ns = fresh_namespace("updates_stream")
    incremental.init_message_table(_m(spark, root), ns, "messages")
    q = jobs.start_message_updates(
        jobs.message_stream(spark, jobs.stored(root, "message_updates")), ns, "messages", scratch_path(spark, "updates_stream")
    )
    jobs.run_to_end(q)
    return jobs.read_messages_current(spark, ns, "messages")


# Examples inserted from this time on are held out and scored.
READ_MODEL_CUTOFF = dt.datetime(2024, 5, 1)


def read_propensity_model(spark, root):
    """Trains the read model on earlier outbound messages and scores the later ones."""
    return propensity.read_propensity(
        _m(spark, root), _s(spark, root), READ_MODEL_CUTOFF, scratch_path(spark, "read_propensity_model")
    )


def duplicate_records_rejected(spark, root):
    """Duplicate-content rows rejected by record validation, with reasons."""
    _kept, rejected = duplicates.duplicate_records(duplicates.duplicate_content(_m(spark, root)), DEFAULT_AS_OF)
    return rejected


def valid_messages(spark, root):
    """Raw messages passing the record contract and the value domains."""
    valid, _rejected = validation.split_valid(validation.message_contract_errors(_m(spark, root)))
    return valid


def message_status_events(spark, root):
    """Each known status event with its position in its message's order."""
    return analytics.message_status_events(_s(spark, root))


def day_first_status_times(spark, root):
    """Status rows with their times read from ISO 8601 or day-first text such as 05/03/2024 10:15."""
    return cleaning.read_times(_s(spark, root), STATUS_TIME_COLUMNS, formats=("dd/MM/yyyy HH:mm",))


def normalize_records(spark, root):
    """The clean unified view as compact records with the details of each message's read events."""
    return validation.normalize_records(unified_messages_clean(spark, root), validation.unified_mapping("read"))


def contact_reply_rate(spark, root):
    """Per contact, the share of messages sent to them that they answered within 24 hours."""
    return outreach.contact_reply_rate(_m(spark, root))


def read_rate_by_send_hour(spark, root):
    """Per UTC hour of day and message type, the share of outbound messages that was read."""
    return outreach.read_rate_by_send_hour(_m(spark, root), _s(spark, root))


def messages_after_opt_out(spark, root):
    """Messages sent to contacts after they had asked to stop."""
    return outreach.messages_after_opt_out(_m(spark, root))


def recipient_delivery_status(spark, root):
    """Per message and recipient, which statuses were reported and when the last event was."""
    return outreach.recipient_delivery_status(_s(spark, root))


def weekly_contact_retention(spark, root):
    """Contacts by the week they first wrote in, and the share who wrote in each later week."""
    return outreach.weekly_contact_retention(_m(spark, root))


def line_outages(spark, root):
    """Runs of failed sends of each line, and the messages that came in meanwhile."""
    return monitoring.line_outages(_m(spark, root), _s(spark, root))


def time_to_read_survival(spark, root):
    """Per message type, the share of messages still unread by hours after sending."""
    return monitoring.time_to_read_survival(_m(spark, root), _s(spark, root), DEFAULT_AS_OF)


def volume_anomalies(spark, root):
    """Days from March to May with far more or fewer messages than usual for their weekday."""
    return monitoring.volume_anomalies(_m(spark, root), dt.date(2024, 3, 1), dt.date(2024, 5, 30))


# Periods asked for: a month, one across its end, a single day, and the whole time.
PERIODS = [(dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (dt.date(2024, 3, 25), dt.date(2024, 4, 7)),
           (dt.date(2024, 5, 7), dt.date(2024, 5, 7)), (dt.date(2024, 3, 1), dt.date(2024, 5, 30))]


def contact_reach_any_period(spark, root):
    """Stores daily contact sketches and answers four periods from them."""
    ns = fresh_namespace("contact_days")
    period_summaries.store_contact_days(_m(spark, root), ns)
    return period_summaries.contact_reach(spark, ns, PERIODS)


def latency_quantiles_any_period(spark, root):
    """Stores daily latency sketches and answers three periods from them."""
    ns = fresh_namespace("latency_days")
    period_summaries.store_latency_days(_s(spark, root), ns)
    return period_summaries.latency_quantiles(spark, ns, [p for p in PERIODS if p[0] != p[1]])


def undelivered_alerts_stream(spark, root):
    """Streams the log into stored delivery times and returns the messages that reached nobody within an hour."""
    ns = fresh_namespace("alerts_stream")
    jobs.run_to_end(alerts.start_undelivered_alerts(
        jobs.status_stream(spark, jobs.stored(root, "statuses")), ns, "delivery_times", scratch_path(spark, "alerts_stream")))
    return alerts.read_undelivered(spark, ns, "delivery_times", DEFAULT_AS_OF)


def reply_match_stream(spark, root):
    """Streams messages and returns each reply with the message that prompted it, at most 24 hours before."""
    ns = fresh_namespace("reply_stream")
    jobs.run_to_end(replies.start_reply_matching(
        jobs.message_stream(spark, jobs.stored(root, "messages")), ns, scratch_path(spark, "reply_stream"), DEFAULT_AS_OF))
    return replies.read_reply_matches(spark, ns)


def frequent_contact_journeys(spark, root):
    """Sequences of read and unread messages that at least 30% of the contacts go through."""
    return journeys.frequent_journeys(_m(spark, root), _s(spark, root), 0.3)


def tracked_view_bucketed(spark, root):
    """Stores messages and rollup in buckets by uuid and returns their join, which moves neither."""
    ns = fresh_namespace("buckets")
    bucketed_view.store_buckets(_m(spark, root), _s(spark, root), ns, buckets=8)
    return bucketed_view.tracked_view(spark, ns)
