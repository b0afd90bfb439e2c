"""Jobs without an exact SQL form, checked against plain-Python computations on small tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from relaylog.functions.times import read_time
from relaylog.operators import analytics, duplicates
from relaylog.operators.analytics import read_message_uuids
from relaylog.sources.tables import read_message_updates, read_messages, read_statuses


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for node in pairs:
        find(("n", node))
        if node[0] is not None:
            union(("n", node), ("id", node[0]))
        if node[1] is not None:
            union(("n", node), ("uuid", node[1]))
    groups = {}
    for node in pairs:
        groups.setdefault(find(("n", node)), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        ids = [i for i, _ in members if i is not None]
        for node in members:
            out[node] = (min(ids) if ids else None, len(members))
    return out


def test_key_clusters_match_union_find(spark, odd_dir):
    m, u = read_messages(spark, odd_dir), read_message_updates(spark, odd_dir)
    nodes = {(r["id"], r["uuid"]) for r in m.select("id", "uuid").union(u.select("id", "uuid")).collect()}
    nodes = [n for n in nodes if n != (None, None)]
    expected = _components(nodes)
    got = {(r["id"], r["uuid"]): (r["cluster_id"], r["cluster_size"]) for r in duplicates.duplicate_key_clusters(m, u).collect()}
    assert got == expected


def test_key_clusters_follow_chains(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c"), (None, "c"), (7, None), (7, "z"), (9, "q")]
    df = spark.createDataFrame(rows, "id bigint, uuid string")
    got = {(r["id"], r["uuid"]): (r["cluster_id"], r["cluster_size"]) for r in duplicates.duplicate_key_clusters(df).collect()}
    assert got == _components(rows)
    assert got[(3, "c")] == (1, 6) and got[(7, None)] == (7, 2) and (9, "q") not in got


def test_latency_percentiles_within_rank_bounds(spark, sf001):
    s = read_statuses(spark, sf001)
    got = {r["day"]: r for r in analytics.delivery_latency_percentiles(s).collect()}
    firsts = analytics.first_times(s, ("sent", "delivered")).where(
        F.col("first_sent").isNotNull() & F.col("first_delivered").isNotNull()
    ).collect()
    per_day = {}
    for r in firsts:
        per_day.setdefault(r["first_sent"].date(), []).append((r["first_delivered"] - r["first_sent"]).total_seconds())
    assert set(got) == set(per_day)
    for day, lat in per_day.items():
        lat.sort()
        n = len(lat)
        assert got[day]["messages"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert lat[lo - 1] <= got[day][col] <= lat[hi - 1]


def test_approx_contacts_within_five_percent(spark, sf001):
    m = read_messages(spark, sf001)
    exact = {r["day"]: r for r in analytics.daily_active_contacts(m).collect()}
    approx = {r["day"]: r for r in analytics.approx_daily_active_contacts(m).collect()}
    assert set(exact) == set(approx)
    for day, e in exact.items():
        a = approx[day]
        assert a["messages"] == e["messages"]
        for c in ("active_contacts", "reached_contacts"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c]


def _contact_rows(m):
    rows = []
    for r in m.collect():
        if r["id"] is None or r["inserted_at"] is None:
            continue
        contact = r["masked_addressees"] if r["direction"] == "outbound" else (
            r["masked_author"] if r["direction"] == "inbound" else None)
        rows.append((r, contact))
    return rows


def test_sessions_match_python(spark, odd_dir):
    m = read_messages(spark, odd_dir)
    per_contact = {}
    for r, contact in _contact_rows(m.withColumn("_t", read_time("inserted_at"))):
        if contact is None or r["_t"] is None:
            continue
        per_contact.setdefault(contact, []).append((r["_t"], r["direction"] == "inbound"))
    expected = []
    for contact, rows in per_contact.items():
        rows.sort()
        start, prev, msgs = None, None, []
        for t, inbound in rows:
            if prev is None or (t - prev).total_seconds() > 86400:
                if msgs:
                    expected.append((contact, start, prev, len(msgs), sum(msgs), len(msgs) - sum(msgs)))
                start, msgs = t, []
            msgs.append(int(inbound))
            prev = t
        expected.append((contact, start, prev, len(msgs), sum(msgs), len(msgs) - sum(msgs)))
    got = [tuple(r) for r in analytics.contact_sessions(m).collect()]
    assert sorted(got) == sorted(expected)


def test_reply_latency_matches_python(spark, odd_dir):
    m = read_messages(spark, odd_dir).withColumn("_t", read_time("inserted_at"))
    rows = [(r, c) for r, c in _contact_rows(m) if c is not None and r["_t"] is not None]
    outbound = [r for r, c in rows if r["direction"] == "outbound"]
    expected = []
    for r, c in rows:
        if r["direction"] != "inbound":
            continue
        cands = [o for o in outbound if o["masked_addressees"] == c and o["_t"] <= r["_t"]]
        key = lambda o: (o["_t"], o["id"] if o["id"] is not None else -(2**63), o["uuid"] or "")
        best = max(cands, key=key) if cands else None
        expected.append((r["id"], r["uuid"], best["uuid"] if best else None,
                         (r["_t"] - best["_t"]).total_seconds() if best else None))
    got = [tuple(x) for x in analytics.inbound_reply_latency(read_messages(spark, odd_dir)).collect()]
    norm = lambda rows: sorted(rows, key=lambda x: tuple("" if v is None else str(v) for v in x))
    assert norm(got) == norm(expected)


def test_read_labels_use_exact_status(spark, odd_dir):
    uuids = {r["uuid"] for r in read_message_uuids(read_statuses(spark, odd_dir)).collect()}
    raw = read_statuses(spark, odd_dir).where(
        (F.col("status") == "read") & F.col("timestamp").isNotNull() & F.col("message_uuid").isNotNull()
    ).select("message_uuid").distinct().collect()
    assert uuids == {r[0] for r in raw}


def test_key_clusters_long_chain(spark):
    rows = []
    for k in range(40):
        rows += [(k, f"u{k}"), (k, f"u{k + 1}")]
    rows += [(1000, "solo"), (None, "u0")]
    df = spark.createDataFrame(rows, "id bigint, uuid string")
    got = {(r["id"], r["uuid"]): (r["cluster_id"], r["cluster_size"]) for r in duplicates.duplicate_key_clusters(df).collect()}
    assert got == _components(rows)
    assert got[(39, "u40")] == (0, 81)


def test_double_send_window_with_a_bulk_send(spark):
    import datetime as dt
    import random

    from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA

    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    # Made-up bulk send: one template text sent many times within three minutes, with exact 60 s gaps.
    for i in range(300):
        t = base + dt.timedelta(microseconds=rnd.randrange(0, 180_000_000))
        rows.append({"id": i, "uuid": f"b{i}", "content": "Reminder {{1}}", "inserted_at": str(t)})
    for i, sec in enumerate([0, 60, 120, 120, 181]):
        rows.append({"id": 1000 + i, "uuid": f"e{i}", "content": "edge", "inserted_at": str(base + dt.timedelta(seconds=sec))})
    rows.append({"id": 2000, "uuid": "x", "content": "lonely", "inserted_at": str(base)})
    df = spark.createDataFrame([tuple(r.get(c) for c in MESSAGE_COLUMNS) for r in rows], MESSAGE_SCHEMA)
    times = [(r["content"], dt.datetime.fromisoformat(r["inserted_at"])) for r in rows]
    expected = {}
    for r, (c, t) in zip(rows, times):
        n = sum(1 for c2, t2 in times if c2 == c and abs((t2 - t).total_seconds()) <= 60) - 1
        if n:
            expected[r["id"]] = n
    got = {r["id"]: r["window_copies"] for r in duplicates.duplicate_time_window(df).collect()}
    assert got == expected
    assert got[1001] == 3 and got[1000] == 1 and 2000 not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_per_content_adds_up_to_the_duplicate_records(spark, data_dir, folder):
    messages = read_messages(spark, f"{data_dir}/{folder}")
    kept, _ = duplicates.duplicate_records(duplicates.duplicate_content(messages), dt.datetime(2024, 6, 1))
    assert duplicates.records_per_content(messages).agg(F.sum("records")).first()[0] == kept.count() > 0
