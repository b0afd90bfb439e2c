"""Responses of contacts, on small tables made up for these tests and worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from relaylog.functions.times import read_format_sql
from relaylog.operators import outreach
from relaylog.operators.analytics import contact_sessions
from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATUS_COLUMNS, STATUS_SCHEMA
from relaylog.sources.tables import read_parquet


def _messages(spark, rows):
    """Rows of (direction, contact, time, content)."""
    full = [{"id": i, "uuid": f"u{i}", "direction": d, "masked_addressees" if d == "outbound" else "masked_author": c,
             "inserted_at": t, "content": x} for i, (d, c, t, x) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in MESSAGE_COLUMNS) for r in full], MESSAGE_SCHEMA)


def test_replies_count_up_to_a_day_later(spark):
    rows = [("outbound", "a", "2024-03-01 10:00:00", None), ("outbound", "a", "2024-03-01 10:00:00", None),
            ("inbound", "a", "2024-03-02 10:00:00", "yes"), ("outbound", "a", "2024-03-02 10:00:00", None),
            ("outbound", "a", "2024-03-02 10:00:01", None), ("outbound", "b", "2024-03-01 09:59:59.999999", None),
            ("inbound", "b", "2024-03-02 10:00:00", "late"), ("inbound", "c", "2024-03-02 10:00:00", "hello"),
            ("outbound", "d", "not-a-date", None), ("outbound", None, "2024-03-02 10:00:00", None)]
    got = {tuple(r) for r in outreach.contact_reply_rate(_messages(spark, rows)).collect()}
    assert got == {("a", 4, 3, 0.75), ("b", 1, 0, 0.0)}


def test_opt_out_starts_after_the_first_stop(spark):
    rows = [("outbound", "a", "2024-03-01 10:00:00", None), ("inbound", "a", "2024-03-01 10:00:00", " StoP\n"),
            ("outbound", "a", "2024-03-01 10:00:01", None), ("inbound", "a", "2024-03-05 10:00:00", "stop"),
            ("inbound", "b", "2024-03-01 10:00:00", "please stop"), ("outbound", "b", "2024-03-02 10:00:00", None)]
    got = outreach.messages_after_opt_out(_messages(spark, rows)).collect()
    assert [(r["id"], r["opted_out_at"]) for r in got] == [(2, dt.datetime(2024, 3, 1, 10))]


def test_retention_by_first_week(spark):
    rows = [("inbound", "a", "2024-03-03 23:59:59", "x"), ("inbound", "a", "2024-03-04 00:00:00", "x"),
            ("inbound", "a", "2024-03-04 00:00:00", "x"), ("inbound", "b", "2024-03-01 00:00:00", "x"),
            ("inbound", "c", "2024-03-04 00:00:00", "x")]
    got = {tuple(r) for r in outreach.weekly_contact_retention(_messages(spark, rows)).collect()}
    first, second = dt.date(2024, 2, 26), dt.date(2024, 3, 4)
    assert got == {(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (second, 0, 1, 1, 1.0)}


def test_a_session_survives_exactly_a_day_of_silence(spark):
    rows = [("inbound", "a", t, "x") for t in ("2024-03-01 10:00:00", "2024-03-02 10:00:00", "2024-03-03 10:00:00.000001")]
    got = contact_sessions(_messages(spark, rows)).orderBy("session_start").collect()
    assert [r["messages"] for r in got] == [2, 1]


def test_recipients_of_one_message_are_told_apart(spark):
    rows = [{"message_uuid": "m", "number_id": n, "status": s, "timestamp": t} for n, s, t in [
        (1, "sent", "2024-03-01 10:00:00"), (1, "read", "unknown"), (None, "failed", "unknown"), (2, "READ", "2024-03-01 10:00:00")]]
    log = spark.createDataFrame([tuple(r.get(c) for c in STATUS_COLUMNS) for r in rows], STATUS_SCHEMA)
    got = {tuple(r) for r in outreach.recipient_delivery_status(log).collect()}
    assert got == {("m", 1, True, False, True, False, False, dt.datetime(2024, 3, 1, 10)),
                   ("m", None, False, False, False, True, False, None)}


def test_day_first_times(spark):
    texts = ["05/03/2024 10:15", "31/02/2024 10:00", " 05/03/2024 10:15", "05/03/2024 10:15\n", "05/03/2024 24:15", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr(read_format_sql("t", "dd/MM/yyyy HH:mm") + " AS t")
    assert [r["t"] for r in rows.collect()] == [dt.datetime(2024, 3, 5, 10, 15)] + [None] * 6
    with pytest.raises(ValueError):
        read_format_sql("t", "HH:mm")


def test_missing_stored_feed(spark, tmp_dir):
    assert read_parquet(spark, f"{tmp_dir}/absent", STATUS_SCHEMA, allow_missing=True).columns == STATUS_SCHEMA.fieldNames()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_parquet(spark, f"{tmp_dir}/absent", STATUS_SCHEMA)
