"""Round trips through CSV feeds, catalog tables and JSON Lines, and the daily job's routes."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from relaylog.plans import pipeline
from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATUS_SCHEMA
from relaylog.sources import catalog, jsonl
from relaylog.sources.feeds import read_csv_feed
from relaylog.sources.tables import read_messages, read_statuses

AS_OF = dt.datetime(2024, 6, 1)


def _write_csv(path, header, rows):
    import csv

    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\r\n")
        w.writerow(header)
        w.writerows(rows)


def test_csv_binds_by_header_and_reads_null_tokens(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "feed")
    os.makedirs(folder)
    # Made-up message texts exercising quoting, newlines, backslashes, emoji and null markers.
    texts = ['say "hi"', "line one\nline two", "back\\slash", "emoji 🎉 नमस्ते", "NA", "  padded  ", "", "N/A", "n/a!"]
    header = ["uuid", "content", "extra", "id", "direction"]
    rows = [[f"u{i}", t, "x", str(i), "inbound"] for i, t in enumerate(texts)]
    rows.append(["u99", "tail", "x", "", "outbound"])
    _write_csv(os.path.join(folder, "part.csv"), header, rows)
    df = read_csv_feed(spark, folder, MESSAGE_SCHEMA)
    assert df.columns == list(MESSAGE_COLUMNS)
    got = {r["uuid"]: r for r in df.collect()}
    assert got["u0"]["content"] == 'say "hi"'
    assert got["u1"]["content"] == "line one\nline two"
    assert got["u2"]["content"] == "back\\slash"
    assert got["u3"]["content"] == "emoji 🎉 नमस्ते"
    assert got["u4"]["content"] is None and got["u7"]["content"] is None and got["u6"]["content"] is None
    assert got["u5"]["content"] == "  padded  "
    assert got["u8"]["content"] == "n/a!"
    assert got["u1"]["id"] == 1 and got["u99"]["id"] is None
    assert got["u0"]["message_type"] is None


def test_csv_files_with_other_column_orders(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "two days")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "a 1.csv"), ["id", "uuid", "content"], [["1", "u1", "first\nline"]])
    _write_csv(os.path.join(folder, "b 2.csv"), ["content", "id", "uuid"], [["second", "2", "u2"]])
    _write_csv(os.path.join(folder, "c 3.csv"), ["uuid", "id"], [["u3", "3"]])
    found = read_csv_feed(spark, folder, MESSAGE_SCHEMA).select("id", "uuid", "content").collect()
    assert sorted(map(tuple, found)) == [(1, "u1", "first\nline"), (2, "u2", "second"), (3, "u3", None)]


def test_missing_feed(spark, tmp_dir):
    missing = os.path.join(tmp_dir, "nowhere")
    empty = read_csv_feed(spark, missing, STATUS_SCHEMA, allow_missing=True)
    assert empty.count() == 0 and empty.schema == STATUS_SCHEMA
    with pytest.raises(Exception):
        read_csv_feed(spark, missing, STATUS_SCHEMA).count()


def test_table_write_modes(spark, odd_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    m = read_messages(spark, odd_dir)
    n = m.count()
    assert catalog.write_table(m, ns, "m", "replace") == n
    catalog.write_table(m, ns, "m", "append")
    assert catalog.read_table(spark, ns, "m").count() == 2 * n
    with pytest.raises(ValueError):
        catalog.write_table(m, ns, "m", "upsert")
    assert catalog.read_table(spark, ns, "m").count() == 2 * n
    catalog.write_table(m, ns, "m", "replace")
    assert catalog.read_table(spark, ns, "m").count() == n
    assert catalog.read_table(spark, ns, "m").schema == m.schema


def test_jsonl_keeps_nulls_keys_and_microseconds(spark, tmp_dir):
    df = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 3, 1, 5, 52, 49, 123456), "ünï \"q\"")],
        "a bigint, b string, t timestamp_ntz, s string",
    )
    path = os.path.join(tmp_dir, "out")
    assert jsonl.write_jsonl(df, path) == 1
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    lines = [ln for f in files for ln in open(os.path.join(path, f), encoding="utf-8").read().splitlines() if ln]
    obj = json.loads(lines[0])
    assert list(obj) == ["a", "b", "t", "s"]
    assert obj == {"a": 1, "b": None, "t": "2024-03-01 05:52:49.123456", "s": "ünï \"q\""}
    back = jsonl.read_jsonl_as_text(spark, path, df.columns).first()
    assert back["a"] == "1" and back["b"] is None
    # replacing with an empty result removes the earlier objects
    jsonl.write_jsonl(df.limit(0), path)
    assert spark.read.schema(df.schema).json(path).count() == 0


def test_publish_continues_past_a_failed_table(spark, odd_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    good = spark.range(3)
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    res = catalog.publish({"a": good, "b": bad, "c": good}, ns)
    assert [(r.table_name, r.ok, r.rows) for r in res] == [("a", True, 3), ("b", False, None), ("c", True, 3)]
    assert res[1].error
    with pytest.raises(ValueError):
        catalog.publish({"a": good}, ns, mode="merge")


def test_daily_run_tables_rerun_and_fallback(spark, odd_dir, tmp_dir):
    m, s = read_messages(spark, odd_dir), read_statuses(spark, odd_dir)
    ns = f"t_{uuid.uuid4().hex[:8]}"
    first = dict(pipeline.daily_etl_run(m, s, AS_OF, ns, os.path.join(tmp_dir, "export")))
    assert list(first) == [
        "messages_raw", "statuses_raw", "duplicates", "quality_report",
        "message_status_flat", "unified_messages", "dq_duplicate_messages", "dq_missing_required_fields",
    ]
    assert first["messages_raw"] == m.count() and first["unified_messages"] == m.count()
    again = pipeline.rerun_after_failure(m, s, AS_OF, ns, os.path.join(tmp_dir, "export2"), stop_after=3)
    assert again.count() == m.count()
    with pytest.raises(ValueError):
        pipeline.daily_etl_run(m, s, AS_OF, ns, tmp_dir, mode="upsert")

    # Files left in a table's place by a killed write do not stop the next run.
    littered = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, littered)
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE `{littered}`").collect()}
    stray = os.path.join(info["Location"].replace("file:", ""), "statuses_raw")
    os.makedirs(stray)
    open(os.path.join(stray, "left-over.txt"), "w").write("not a table")
    assert dict(pipeline.daily_etl_run(m, s, AS_OF, littered, os.path.join(tmp_dir, "export3"))) == first


@pytest.mark.parametrize("failing", ["statuses_raw", "unified_messages"])
def test_daily_run_exports_files_when_a_table_fails(spark, odd_dir, tmp_dir, monkeypatch, caplog, failing):
    m, s, write = read_messages(spark, odd_dir), read_statuses(spark, odd_dir), catalog.write_table

    def fail(df, namespace, table, mode="replace"):
        if table == failing:
            raise OSError("disk is full")
        return write(df, namespace, table, mode)

    monkeypatch.setattr(catalog, "write_table", fail)
    ns = f"t_{uuid.uuid4().hex[:8]}"
    routed = dict(pipeline.daily_etl_run(m, s, AS_OF, ns, tmp_dir))
    assert list(routed) == ["unified_messages", "duplicates", "quality_report"]
    assert routed["quality_report"] == 1
    assert "disk is full" in caplog.text
    assert not catalog.table_exists(spark, ns, "dq_duplicate_messages")
    report = spark.read.json(os.path.join(tmp_dir, "quality_report")).first()
    assert report["report_generated_at"] == "2024-06-01 00:00:00.000000"


def test_a_stop_between_derived_tables_really_stops(spark, odd_dir, tmp_dir):
    m, s, ns = read_messages(spark, odd_dir), read_statuses(spark, odd_dir), f"t_{uuid.uuid4().hex[:8]}"

    def stop(name):
        if name == "message_status_flat":
            raise pipeline.RunStopped(name)

    with pytest.raises(pipeline.RunStopped):
        pipeline.daily_etl_run(m, s, AS_OF, ns, tmp_dir, on_table_written=stop)
    assert catalog.table_exists(spark, ns, "message_status_flat")
    assert not catalog.table_exists(spark, ns, "unified_messages")


def test_compressed_jsonl_is_small_and_reads_back(spark, tmp_dir):
    rows = spark.range(2000).selectExpr("id", *(f"CAST(NULL AS STRING) AS an_empty_column_{i}" for i in range(20))).coalesce(1)
    sizes = {}
    for compression in ("none", "gzip"):
        path = os.path.join(tmp_dir, compression)
        assert jsonl.write_jsonl(rows, path, compression) == 2000
        sizes[compression] = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert sizes["gzip"] * 5 < sizes["none"]
    assert {r.id for r in jsonl.read_jsonl_as_text(spark, path, rows.columns).collect()} == {str(i) for i in range(2000)}


def test_exported_tables_are_compressed(spark, tmp_dir):
    rows = spark.range(3).toDF("id")
    results = pipeline.TransformResults(rows, rows, rows, rows, rows)
    pipeline.export_results(results, tmp_dir)
    for name in ("unified_messages", "duplicates"):
        parts = [f for f in os.listdir(os.path.join(tmp_dir, name)) if f.startswith("part-")]
        assert parts and all(f.endswith(".json.gz") for f in parts)
