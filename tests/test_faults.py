"""Small cases worked by hand: odd time text, shuffled input, ambiguous keys, null set members."""

from __future__ import annotations

import datetime as dt

from relaylog.functions.times import read_time
from relaylog.operators.duplicates import duplicate_key_clusters, duplicate_time_window
from relaylog.operators.quality import _rule_fails
from relaylog.schemas import MESSAGE_COLUMNS
from relaylog.sources import catalog


def test_times_that_must_be_null(spark):
    texts = ["2024-03-01 05:52:49\n", "2024-03-01 05:52:49+05:30\n", "2024-03-01 05:52:49+99:99", "2024-03-01 05:52:49+24:00", "2024-03-01 05:52:49+05:60"]
    good = {"2024-03-01 05:52:49+05:30": dt.datetime(2024, 3, 1, 0, 22, 49), "2024-03-01T05:52:49Z": dt.datetime(2024, 3, 1, 5, 52, 49)}
    rows = spark.createDataFrame([(t,) for t in [*texts, *good]], "s string")
    for how in ("s", rows.s):
        assert {r.s: r.t for r in rows.select("s", read_time(how).alias("t")).collect()} == dict.fromkeys(texts) | good


def test_window_counts_do_not_depend_on_row_order(spark):
    at = ["10:00:00", "10:00:00", "10:00:59.5", "10:01:00", "10:01:00.000001", "10:05:00"]
    rows = [(i, f"u{i}", "hello", f"2024-03-01 {t}") for i, t in enumerate(at)] + [(9, "u9", "once", "2024-03-01 10:00:00")]
    messages = spark.createDataFrame(rows, "id long, uuid string, content string, inserted_at string")
    messages = messages.selectExpr(*(c if c in messages.columns else f"cast(null as string) as {c}" for c in MESSAGE_COLUMNS))
    for parts in (1, 7):
        found = {r.id: r.window_copies for r in duplicate_time_window(messages.repartition(parts)).collect()}
        assert found == {0: 3, 1: 3, 2: 4, 3: 4, 4: 2}


def test_clusters_keep_a_null_apart_from_its_sign(spark):
    nodes = spark.createDataFrame([(5, "~"), (5, None), (6, None)], "id long, uuid string")
    assert sorted((r.id, r.uuid or "", r.cluster_size) for r in duplicate_key_clusters(nodes).collect()) == [(5, "", 2), (5, "~", 2)]


def test_null_in_an_allowed_set_allows_nothing(spark):
    values = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert [r.v for r in values.where(_rule_fails("in_set", "v", ["a", None], dt.datetime(2024, 6, 1))).collect()] == ["b"]


def test_publish_reports_any_error(monkeypatch, spark):
    def fail(*args):
        raise ValueError(*([] if args[2] == "a" else ["x" * 900 + "\nmore"]))
    monkeypatch.setattr(catalog, "write_table", fail)
    found = catalog.publish({"a": None, "b": None}, "none")
    assert [r.error for r in found] == ["ValueError: ", "ValueError: " + "x" * 900 + "\nmore"]
