"""Plan shape and invariants: one shuffle for the rollup, no Python in the plans, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relaylog.operators import rollup, unify
from relaylog.plans import table_jobs
from relaylog.schemas import STATUSES
from relaylog.sources.tables import read_messages, read_statuses
from tests.conftest import normalized


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_shuffles_only_aggregated_rows(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(rollup.message_status_flat(read_statuses(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 1
    # the exchange sits above a partial aggregate, so raw log rows are never shuffled
    lines = plan.splitlines()
    for i, ln in enumerate(lines):
        if "Exchange hashpartitioning" in ln:
            below = " ".join(lines[i + 1:i + 3])
            assert "partial_" in below


@pytest.mark.parametrize("name", [
    "unified_messages_raw", "unified_messages_clean", "duplicate_content", "duplicate_time_window",
    "quality_report", "contact_sessions_24h", "inbound_reply_latency", "message_upsert_plan",
])
def test_no_python_evaluation(spark, sf001, name):
    if name == "message_upsert_plan":
        from relaylog.operators.versions import newest_versions
        from relaylog.sources.tables import read_message_updates

        df = newest_versions(read_messages(spark, sf001), read_message_updates(spark, sf001))
    else:
        df = getattr(table_jobs, name)(spark, sf001)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(rollup.status_counts(read_statuses(spark, sf001)))
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln or "FileScan" in ln]
    text = " ".join(scan)
    assert "message_uuid" in text and "status" in text
    assert "number_id" not in text and "inserted_at" not in text


def test_unified_view_properties(spark, sf001):
    m, s = read_messages(spark, sf001), read_statuses(spark, sf001)
    flat = rollup.message_status_flat(s)
    assert flat.count() == flat.select("message_uuid").distinct().count()
    assert unify.unified_messages_raw(m, s).count() == m.count()
    keyed = s.where(F.col("message_uuid").isNotNull() & F.col("status").isin(*STATUSES)).count()
    total = flat.agg(sum(F.sum(c) for c in STATUSES).alias("n")).first()["n"]
    assert total == keyed


def test_repartitioning_changes_nothing(spark, odd_dir):
    m, s = read_messages(spark, odd_dir), read_statuses(spark, odd_dir)
    a = unify.unified_messages_raw(m, s)
    b = unify.unified_messages_raw(m.repartition(7, "content"), s.repartition(5, "id"))
    assert normalized(a.collect()) == normalized(b.collect())
