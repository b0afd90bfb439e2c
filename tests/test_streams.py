"""Streaming jobs over several micro-batches, with a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from relaylog.operators import rollup, unify, versions
from relaylog.plans import incremental, table_jobs
from relaylog.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA
from relaylog.sources import catalog
from relaylog.sources.tables import read_message_updates, read_messages, read_statuses
from relaylog.streaming import jobs, replies
from tests.conftest import normalized


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in table order, one folder each, and return the folders."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    paths = [os.path.join(folder, f"part{i}") for i in range(parts)]
    bounds = [round(n * i / parts) for i in range(parts + 1)]
    ranked = ordered.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(parts):
        chunk = ranked.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1])).drop("_pos", "_rank")
        chunk.coalesce(1).write.parquet(paths[i])
    return paths


def _feed(src_paths, feed_dir, upto):
    """Expose the first ``upto`` chunks in the stream folder, each as one file."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, p in enumerate(src_paths[:upto]):
        target = os.path.join(feed_dir, f"chunk-{i:03d}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), target)


@pytest.fixture(scope="module")
def chunks(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("chunks"))
    return {
        "statuses": _split(read_statuses(spark, sf001), os.path.join(base, "statuses"), 4),
        "updates": _split(read_message_updates(spark, sf001), os.path.join(base, "updates"), 3),
    }


def test_status_rollup_stream_restart(spark, sf001, chunks, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    _feed(chunks["statuses"], feed, 2)
    jobs.run_to_end(jobs.start_status_rollup(jobs.status_stream(spark, feed, max_files_per_trigger=1), ns, "flat", ckpt))
    _feed(chunks["statuses"], feed, 4)
    jobs.run_to_end(jobs.start_status_rollup(jobs.status_stream(spark, feed, max_files_per_trigger=1), ns, "flat", ckpt))
    got = jobs.read_latest(spark, ns, "flat", "message_uuid")
    expected = rollup.message_status_flat(read_statuses(spark, sf001))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_message_tracking_stream_restart(spark, sf001, chunks, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    messages = read_messages(spark, sf001)
    _feed(chunks["statuses"], feed, 3)
    jobs.run_to_end(jobs.start_message_tracking(messages, jobs.status_stream(spark, feed, max_files_per_trigger=2),
                                                ns, "unified", ckpt))
    _feed(chunks["statuses"], feed, 4)
    jobs.run_to_end(jobs.start_message_tracking(messages, jobs.status_stream(spark, feed, max_files_per_trigger=2),
                                                ns, "unified", ckpt))
    got = jobs.read_tracked_view(spark, ns, "unified")
    assert got.columns == unify.unified_messages_raw(messages, read_statuses(spark, sf001)).columns
    expected = unify.unified_messages_raw(messages, read_statuses(spark, sf001))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_replayed_batch_takes_the_place_of_its_first_write(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    start = spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), (None, 0), (None, 0)], "message_uuid string, n int")
    changed = spark.createDataFrame([("a", 1), ("a", 1)], "message_uuid string, n int")
    jobs.append_changes(start, ns, "t", -1)
    jobs.append_changes(changed.limit(1), ns, "t", 0)  # stopped halfway
    jobs.append_changes(changed, ns, "t", 0)
    found = jobs.read_tracked_view(spark, ns, "t").collect()
    assert sorted((r.message_uuid or "", r.n) for r in found) == [("", 0), ("", 0), ("a", 1), ("a", 1), ("b", 0)]


def test_status_dedup_stream_restart(spark, sf001, chunks, tmp_dir):
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    for files in (1, 4):
        _feed(chunks["statuses"], feed, files)
        jobs.run_to_end(jobs.start_status_dedup(jobs.status_stream(spark, feed, max_files_per_trigger=2), ns, "events", ckpt))
    ids = [r.id for r in catalog.read_table(spark, ns, "events").collect()]
    assert len(ids) == len(set(ids)) == read_statuses(spark, sf001).select("id").distinct().count()


def test_status_dedup_keeps_the_first_row(spark, tmp_dir):
    """An early small file and a late large one, read in one micro-batch. The events are made up for the test."""
    ns, feed = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed")
    fields = ", ".join(f"CAST({'id' if f.name == 'id' else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in STATUS_SCHEMA if f.name != "status")
    for status, rows in (("sent", 100), ("read", 50_000)):
        spark.range(rows).selectExpr(fields.split(", ")[0], f"'{status}' AS status", *fields.split(", ")[1:]).coalesce(1).write.mode("append").parquet(feed)
    jobs.run_to_end(jobs.start_status_dedup(jobs.status_stream(spark, feed), ns, "events", os.path.join(tmp_dir, "ckpt")))
    found = jobs.read_latest(spark, ns, "events", "id")
    assert found.count() == 50_000 and found.where("status = 'sent'").count() == found.where("id < 100 and status = 'sent'").count() == 100


def test_replies_over_several_batches(spark, tmp_dir):
    """Prompts that arrive late, a restart, and old messages that are forgotten. The messages are made up for the test."""
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    as_of = dt.datetime(2024, 6, 1)

    def arrive(*rows):
        values = [{"id": i, "uuid": f"u{i}", "direction": d, "masked_author": "c" if d == "inbound" else "line",
                   "masked_addressees": "c" if d == "outbound" else "line", "inserted_at": t} for i, d, t in rows]
        spark.createDataFrame([tuple(v.get(f.name) for f in MESSAGE_SCHEMA) for v in values], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        jobs.run_to_end(replies.start_reply_matching(jobs.message_stream(spark, feed), ns, ckpt, as_of))
        return {(r.id, r.prompt_id, r.gap_seconds) for r in replies.read_reply_matches(spark, ns).collect()}

    first = arrive((1, "outbound", "2024-03-01 10:00:00"), (2, "inbound", "2024-03-02 10:00:00"), (3, "inbound", "2024-03-02 10:00:01"))
    assert first == {(2, 1, 86400.0)}
    second = arrive((4, "outbound", "2024-03-02 09:00:00"), (5, "inbound", "2024-03-08 12:00:00"))
    assert second == {(2, 4, 3600.0), (3, 4, 3601.0)}
    third = arrive((6, "outbound", "2024-03-20 12:00:00"), (7, "inbound", "2024-03-20 12:00:00"), (8, "outbound", "2024-03-08 11:00:00"))
    assert third == second | {(5, 8, 3600.0), (7, 6, 0.0)}
    # Both are over a week older than what came before, so the reply stays without its prompt.
    assert arrive((9, "outbound", "2024-03-09 11:00:00"), (10, "inbound", "2024-03-09 12:00:00")) == third
    assert {r.id for r in catalog.read_table(spark, ns, replies.OPEN).collect()} == {6, 7}


def test_hourly_counts_stream_restart(spark, sf001, chunks, tmp_dir):
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    _feed(chunks["statuses"], feed, 2)
    jobs.run_to_end(jobs.start_hourly_status_counts(jobs.status_stream(spark, feed), ns, "hourly", ckpt))
    _feed(chunks["statuses"], feed, 4)
    jobs.run_to_end(jobs.start_hourly_status_counts(jobs.status_stream(spark, feed), ns, "hourly", ckpt))
    got = jobs.read_latest(spark, ns, "hourly", "_key").select("window_start", "status", "events")
    expected = jobs.hourly_status_counts(read_statuses(spark, sf001))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_message_updates_stream_restart(spark, sf001, chunks, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    ns, feed, ckpt = f"t_{uuid.uuid4().hex[:8]}", os.path.join(tmp_dir, "feed"), os.path.join(tmp_dir, "ckpt")
    messages = read_messages(spark, sf001)
    incremental.init_message_table(messages, ns, "messages")
    _feed(chunks["updates"], feed, 1)
    stream = jobs.message_stream(spark, feed, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_message_updates(stream, ns, "messages", ckpt))
    _feed(chunks["updates"], feed, 3)
    stream = jobs.message_stream(spark, feed, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_message_updates(stream, ns, "messages", ckpt))
    got = jobs.read_messages_current(spark, ns, "messages")
    expected = versions.newest_versions(messages, read_message_updates(spark, sf001))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_compaction_keeps_latest_rows(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    second = spark.createDataFrame([("a", 10)], "k string, v bigint")
    jobs.append_changes(first, ns, "t", 0)
    jobs.append_changes(second, ns, "t", 1)
    jobs.append_changes(second, ns, "t", 1)
    before = sorted(tuple(r) for r in jobs.read_latest(spark, ns, "t", "k").collect())
    jobs.compact(spark, ns, "t", "k")
    after = sorted(tuple(r) for r in jobs.read_latest(spark, ns, "t", "k").collect())
    assert before == after == [("a", 10), ("b", 2)]
    assert catalog.read_table(spark, ns, "t").count() == 2


@pytest.fixture(scope="module")
def table_folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, each stored as a folder of files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("messages", "statuses", "message_updates", "quality_rules"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    table_jobs.hourly_status_counts_stream,
    table_jobs.message_tracking_stream,
    table_jobs.message_updates_stream,
    table_jobs.reply_match_stream,
    table_jobs.status_dedup_stream,
    table_jobs.status_rollup_stream,
    table_jobs.undelivered_alerts_stream,
])
def test_streams_of_tables_stored_as_folders(spark, data_dir, table_folders, job):
    expected = job(spark, f"{data_dir}/sf0.001").collect()
    assert expected and normalized(job(spark, table_folders).collect()) == normalized(expected)
