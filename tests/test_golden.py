"""A small hand-checked case covering cleaning, rollup, joins, duplicates and the report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relaylog.operators import duplicates, quality, rollup, unify
from relaylog.operators.cleaning import clean_messages, clean_statuses, dq_missing_required_fields
from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATUS_COLUMNS, STATUS_SCHEMA

AS_OF = dt.datetime(2024, 6, 1)

# (id, uuid, content, direction, inserted_at); other columns are null.
MESSAGES = [
    (1, "m1", "hello", "outbound", "2024-01-01 10:00:00"),
    (2, "m2", "hello", "inbound", "2024-01-01 10:00:30"),
    (3, None, "hello", " inbound ", "2024-01-02 09:00:00"),
    (4, "m4", "hello", None, "2024-01-02 09:05:00"),
    (5, "m5", " hello", "inbound", "not-a-date"),
    (6, "m6", "  ", "outbound", "2024-01-03 08:00:00"),
    (6, "m7", "  ", "outbound", "2024-01-03 08:00:00"),
    (None, "m8", "hello", "outbound", "2024-01-03 09:00:00"),
    (9, "m9", None, "outbound", None),
]
# (id, message_uuid, status, timestamp, uuid)
STATUSES = [
    (1, "m1", "sent", "2024-01-01 10:00:01", "s1"),
    (2, "m1", "delivered", "2024-01-01 10:00:05", "s2"),
    (3, "m1", "read", "2024-01-01 10:01:00", "s3"),
    (4, "m1", "read", "2024-01-01 10:02:00", None),
    (5, "m2", "failed", "2024-01-01 10:00:31", "s5"),
    (6, "m2", "failed", "2024-01-01 10:00:31", "s6"),
    (7, "m4", "queued", "2024-01-02 09:05:01", "s7"),
    (8, "m5", "sent", None, "s8"),
    (9, None, "sent", "2024-01-02 09:06:00", "s9"),
    (10, "mX", "deleted", "2024-01-04 00:00:00", "s10"),
]


def _row(values: dict, columns) -> tuple:
    return tuple(values.get(c) for c in columns)


@pytest.fixture(scope="module")
def golden(spark):
    m = spark.createDataFrame(
        [_row(dict(zip(("id", "uuid", "content", "direction", "inserted_at"), r)), MESSAGE_COLUMNS) for r in MESSAGES],
        MESSAGE_SCHEMA,
    )
    s = spark.createDataFrame(
        [_row(dict(zip(("id", "message_uuid", "status", "timestamp", "uuid"), r)), STATUS_COLUMNS) for r in STATUSES],
        STATUS_SCHEMA,
    )
    return m, s


def test_cleaning_counts(golden):
    m, s = golden
    assert clean_messages(m).count() == 7
    assert clean_statuses(s).count() == 8
    assert clean_messages(m).where(F.col("id") == 5).count() == 1


def test_raw_rollup(golden):
    _, s = golden
    flat = {r["message_uuid"]: r for r in rollup.message_status_flat(s).collect()}
    assert sorted(flat) == ["m1", "m2", "m4", "m5", "mX"]
    assert [flat["m4"][c] for c in ("sent", "delivered", "read", "failed", "deleted")] == [0, 0, 0, 0, 0]
    assert flat["m5"]["sent"] == 1 and flat["m5"]["sent_timestamp"] is None and flat["m5"]["sent_status_id"] == 8
    # latest non-null value per field: the newest read has no uuid, so the uuid comes from the older read
    assert flat["m1"]["read_timestamp"] == dt.datetime(2024, 1, 1, 10, 2)
    assert flat["m1"]["read_status_id"] == 4
    assert flat["m1"]["read_status_uuid"] == "s3"
    assert flat["m2"]["failed_status_id"] == 6


def test_clean_rollup_keys(golden):
    _, s = golden
    keys = sorted(r["message_uuid"] for r in rollup.status_wide_clean(s).collect())
    assert keys == ["m1", "m2", "mX"]


def test_unified_views(golden):
    m, s = golden
    raw = unify.unified_messages_raw(m, s).collect()
    assert len(raw) == 9
    assert sum(r["sent"] is not None for r in raw) == 4
    assert all(r["message_uuid"] != "mX" for r in raw)
    clean = unify.unified_messages_clean(m, s).collect()
    assert len(clean) == 7
    assert sum(r["sent"] is not None for r in clean) == 2
    assert len(clean[0]) == 58


def test_duplicates(golden):
    m, _ = golden
    ids = sorted(r["id"] for r in duplicates.duplicate_content(m).collect())
    assert ids == [1, 2, 3, 4]
    kept, rejected = duplicates.duplicate_records(duplicates.duplicate_content(m), AS_OF)
    rows = {r["id"]: r for r in kept.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3]["uuid"] == "unknown-uuid" and rows[3]["direction"] == "inbound"
    assert [r["id"] for r in rejected.collect()] == [4]
    assert [tuple(r) for r in duplicates.dq_duplicate_messages(m).collect()] == [(6, 2)]


def test_missing_required_rows(golden):
    m, _ = golden
    assert sorted((r["id"] is None, r["id"] or 0) for r in dq_missing_required_fields(m).collect()) == [
        (False, 3), (False, 9), (True, 0)
    ]


def test_report_and_score(golden):
    m, s = golden
    kept, _ = duplicates.duplicate_records(duplicates.duplicate_content(m), AS_OF)
    counters = quality.quality_counters(m, s, AS_OF, duplicates=kept).first()
    assert counters["missing_required_fields"] == 2
    assert counters["invalid_statuses"] == 1
    assert counters["messages_without_status"] == 4
    assert counters["duplicates_found"] == 3
    checks = quality.quality_checks(quality.quality_counters(m, s, AS_OF))
    summary = quality.quality_summary(checks, AS_OF).first()
    assert (summary["data_quality_score"], summary["errors_found"], summary["warnings_found"]) == (60, 2, 0)
    report = quality.quality_report(quality.quality_counters(m, s, AS_OF, duplicates=kept), AS_OF).first()
    assert [c["check_name"] for c in report["checks"]] == [
        "total_messages", "total_statuses", "missing_required_fields", "invalid_statuses"
    ]
    assert report["report_generated_at"] == AS_OF


def test_score_floor_and_severities(spark):
    rows = [(f"c{i}", "count", 1, "d", "error") for i in range(6)] + [
        ("w", "count", 1, "d", "warning"), ("c", "count", 1, "d", "critical"),
        ("total_messages", "count", 10, "d", "info"),
    ]
    checks = spark.createDataFrame(rows, "check_name string, check_type string, value bigint, description string, severity string")
    summary = quality.quality_summary(checks, AS_OF).first()
    assert summary["data_quality_score"] == 0
    assert summary["errors_found"] == 6 and summary["warnings_found"] == 1
    assert summary["total_messages"] == 10


def test_without_statuses_zero_fills(golden, spark):
    m, s = golden
    view = unify.unified_without_statuses(m).collect()
    assert len(view) == 7 and all(r["sent"] == 0 and r["read_status_uuid"] is None for r in view)
    empty = spark.createDataFrame([], STATUS_SCHEMA)
    assert all(r["deleted"] == 0 for r in unify.unified_messages_clean(m, empty).collect())
    only_unknown = s.where(F.col("status") == "queued")
    assert all(r["sent"] == 0 for r in unify.unified_messages_clean(m, only_unknown).collect())
