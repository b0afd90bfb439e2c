"""The unified view stored by day, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from relaylog.plans.daily_view import read_days, store_days
from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATUS_COLUMNS, STATUS_SCHEMA


def _table(spark, rows, columns, schema):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def test_backfill_changes_only_the_chosen_days(spark, tmp_dir):
    times = ["2024-03-01 23:59:59", "2024-03-02 00:00:00", "2024-03-03 00:00:00", "unknown"]
    messages = _table(spark, [{"id": i, "uuid": f"u{i}", "inserted_at": t} for i, t in enumerate(times)], MESSAGE_COLUMNS, MESSAGE_SCHEMA)
    late = _table(spark, [{"id": i, "message_uuid": f"u{i}", "status": "read", "timestamp": times[0]} for i in range(4)],
                  STATUS_COLUMNS, STATUS_SCHEMA)
    store_days(messages, late.limit(0), f"{tmp_dir}/view")
    for _ in range(2):
        store_days(messages, late, f"{tmp_dir}/view", dt.date(2024, 3, 2), dt.date(2024, 3, 2))
        got = {r["message_id"]: r["read"] for r in read_days(spark, f"{tmp_dir}/view").collect()}
        assert got == {0: None, 1: 1, 2: None, 3: None}
