"""Stored tables that are read while they are replaced, and joins of bucketed ones."""

from __future__ import annotations

import uuid

from relaylog.plans import bucketed_view
from relaylog.sources import catalog
from tests.tables import messages, statuses


def test_a_reader_survives_a_replace(spark):
    namespace = f"versions_{uuid.uuid4().hex[:12]}"
    catalog.write_table(spark.range(5), namespace, "numbers")
    before = catalog.read_table(spark, namespace, "numbers")
    for size in (7, 9):
        catalog.write_table(spark.range(size), namespace, "numbers")
        assert before.count() == 5
    assert catalog.read_table(spark, namespace, "numbers").count() == 9


def test_bucketed_join_has_no_shuffle(spark):
    namespace = f"buckets_{uuid.uuid4().hex[:12]}"
    rows = [{"id": i, "uuid": f"u{i}" if i else None} for i in range(20)]
    bucketed_view.store_buckets(messages(spark, rows), statuses(spark, [{"id": 1, "message_uuid": "u3", "status": "read"}]), namespace, buckets=4)
    view = bucketed_view.tracked_view(spark, namespace)
    assert "Exchange" not in view._jdf.queryExecution().executedPlan().toString()
    assert {r.message_uuid: r.read for r in view.collect()} == {f"u{i}" if i else None: 1 if i == 3 else None for i in range(20)}
