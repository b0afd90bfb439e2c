"""Merging arrivals into stored tables gives the same result as one full computation."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from relaylog.operators import rollup, versions
from relaylog.plans import incremental
from relaylog.sources import catalog
from relaylog.sources.tables import read_message_updates, read_messages, read_statuses
from tests.conftest import normalized
from tests.tables import statuses as small_statuses


def test_batches_merge_to_full_rollup_and_repeat_is_noop(spark, odd_dir):
    statuses = read_statuses(spark, odd_dir)
    ns = f"t_{uuid.uuid4().hex[:8]}"
    keyed = statuses.withColumn("_b", incremental.arrival_batch())
    # Three coarse batches keep the test short: unreadable arrival times, before and after 2024-04-15.
    groups = {
        "first": keyed.where(F.col("_b") == incremental.FIRST_BATCH),
        "early": keyed.where((F.col("_b") != incremental.FIRST_BATCH) & (F.col("_b") < "2024-04-15")),
        "late": keyed.where(F.col("_b") >= "2024-04-15"),
    }
    for name in ("late", "first", "early"):
        assert incremental.merge_status_batch(spark, ns, "state", groups[name].drop("_b"), name)
    assert not incremental.merge_status_batch(spark, ns, "state", groups["late"].drop("_b"), "late")
    got = incremental.stored_rollup(spark, ns, "state")
    assert normalized(got.collect()) == normalized(rollup.message_status_flat(statuses).collect())
    incremental.compact_rollup(spark, ns, "state")
    compacted = incremental.stored_rollup(spark, ns, "state")
    assert "Exchange" not in compacted._jdf.queryExecution().executedPlan().toString()
    assert normalized(compacted.collect()) == normalized(rollup.message_status_flat(statuses).collect())
    assert not incremental.merge_status_batch(spark, ns, "state", groups["early"].drop("_b"), "early")
    ledger = sorted(r[0] for r in incremental.merged_batches(spark, ns, "state").collect())
    assert ledger == ["early", "first", "late"]


def test_state_form_equals_direct_rollup(spark, odd_dir):
    statuses = read_statuses(spark, odd_dir)
    a, b = statuses.randomSplit([0.5, 0.5], seed=3)
    merged = rollup.state_to_flat(rollup.merge_states(rollup.rollup_state(a), rollup.rollup_state(b)))
    assert normalized(merged.collect()) == normalized(rollup.message_status_flat(statuses).collect())


def test_packed_state_keeps_ranks_that_differ(spark):
    """Made-up rows: the latest event lacks fields that older ones have, and some times are null."""
    rows = [{"id": 1, "uuid": "a", "message_uuid": "m", "status": "read", "timestamp": "2024-03-01 10:00:00", "number_id": 7},
            {"id": 2, "uuid": "b", "message_uuid": "m", "status": "read", "timestamp": "2024-03-02 10:00:00", "message_id": 8},
            {"id": 3, "uuid": None, "message_uuid": "m", "status": "read", "timestamp": None, "inserted_at": "2024-03-03 10:00:00"},
            {"id": 4, "uuid": None, "message_uuid": "n", "status": "sent", "timestamp": None, "number_id": 9}]
    state = rollup.rollup_state(small_statuses(spark, rows))
    packed = rollup.pack_state(state)
    assert normalized(rollup.unpack_state(packed).collect()) == normalized(state.collect())
    found = {r.message_uuid: r for r in packed.collect()}
    assert found["m"].read_status_message_id.rank is None and found["m"].read_status_number_id.rank.uuid == "a"


def test_compactions_grow_rare(spark, tmp_dir, monkeypatch):
    rows = [{"id": i, "message_uuid": f"m{i % 3}", "status": "sent", "inserted_at": f"2024-03-0{i + 1} 10:00:00"} for i in range(7)]
    compact, calls = incremental.compact_rollup, []
    monkeypatch.setattr(incremental, "compact_rollup", lambda *args: calls.append(args) or compact(*args))
    statuses, ns = small_statuses(spark, rows), f"t_{uuid.uuid4().hex[:8]}"
    got = incremental.merge_by_arrival_day(spark, statuses, ns, "state", f"{tmp_dir}/landing", compact_every=1)
    assert normalized(got.collect()) == normalized(rollup.message_status_flat(statuses).collect())
    assert len(calls) == 4


def test_upsert_and_history_merge(spark, odd_dir):
    messages, updates = read_messages(spark, odd_dir), read_message_updates(spark, odd_dir)
    ns = f"t_{uuid.uuid4().hex[:8]}"
    incremental.init_message_table(messages, ns, "messages")
    incremental.upsert_messages(spark, ns, "messages", updates)
    incremental.upsert_messages(spark, ns, "messages", updates)
    expected = normalized(versions.newest_versions(messages, updates).collect())
    got = incremental.current_messages(spark, ns, "messages")
    assert normalized(got.collect()) == expected
    current = got.count()
    assert current == got.select("uuid").distinct().count()
    incremental.compact_messages(spark, ns, "messages")
    assert normalized(incremental.current_messages(spark, ns, "messages").collect()) == expected
    assert catalog.read_table(spark, ns, "messages").count() == current

    incremental.merge_message_history(spark, ns, "history", messages)
    incremental.merge_message_history(spark, ns, "history", updates)
    history = catalog.read_table(spark, ns, "history")
    assert normalized(history.collect()) == normalized(versions.message_history(messages, updates).collect())
    current = history.groupBy("uuid").agg(F.count_if("is_current").alias("n"))
    assert current.where(F.col("n") != 1).count() == 0


def test_stopped_replace_leaves_the_old_rows(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    catalog.write_table(spark.range(5), ns, "t")
    with pytest.raises(Exception, match="stopped"):
        catalog.write_table(spark.range(9).where(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(True)), ns, "t")
    assert catalog.read_table(spark, ns, "t").count() == 5
    # A table may be replaced by rows read from itself, and by other columns.
    catalog.write_table(catalog.read_table(spark, ns, "t").where("id > 1"), ns, "t")
    assert sorted(r.id for r in catalog.read_table(spark, ns, "t").collect()) == [2, 3, 4]
    catalog.write_table(spark.range(2).selectExpr("id", "'x' AS name"), ns, "t")
    assert [r.name for r in catalog.read_table(spark, ns, "t").collect()] == ["x", "x"]


def test_merge_stopped_before_its_marker_counts_once(spark, odd_dir, monkeypatch):
    statuses, ns, write = read_statuses(spark, odd_dir), f"t_{uuid.uuid4().hex[:8]}", catalog.write_table
    calls = []

    def stop_at_marker(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(*args)

    monkeypatch.setattr(catalog, "write_table", stop_at_marker)
    with pytest.raises(RuntimeError):
        incremental.merge_status_batch(spark, ns, "state", statuses, "all")
    assert incremental.stored_rollup(spark, ns, "state").count() == 0
    assert incremental.merge_status_batch(spark, ns, "state", statuses, "all")
    expected = normalized(rollup.message_status_flat(statuses).collect())
    assert normalized(incremental.stored_rollup(spark, ns, "state").collect()) == expected


def test_stored_files_are_compressed_well(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    for mode in ("replace", "append"):
        catalog.write_table(spark.range(5), ns, "t", mode)
        assert all(f.endswith(".zstd.parquet") for f in catalog.read_table(spark, ns, "t").inputFiles())
    assert catalog.read_table(spark, ns, "t").count() == 10
