"""Outages, survival, anomalies and period summaries on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from relaylog.operators import monitoring
from relaylog.plans import period_summaries
from tests.tables import messages, statuses

DAY = dt.datetime(2024, 3, 1)


def test_outages_equal_plain_overlap(spark):
    rng = random.Random(4)
    sends, failed = [], set()
    for i in range(900):
        time = DAY + dt.timedelta(minutes=rng.randrange(0, 6000, 7))
        bad = rng.random() < (0.8 if time.hour % 6 < 2 else 0.1)
        failed |= {f"u{i}"} if bad else set()
        sends.append((f"u{i}", f"line{i % 3}", time))
    inbound = [(f"line{rng.randrange(4)}", DAY + dt.timedelta(minutes=rng.randrange(6500))) for _ in range(700)]
    rows = [{"id": 1, "uuid": u, "direction": "outbound", "masked_from_addr": a, "inserted_at": str(t)} for u, a, t in sends]
    rows += [{"id": 2, "direction": "inbound", "masked_addressees": a, "inserted_at": str(t)} for a, t in inbound]
    log = [{"id": 1, "status": "failed", "message_uuid": u} for u in failed] * 2
    expected = []
    for line in ("line0", "line1", "line2"):
        by_time = {}
        for u, a, t in sends:
            if a == line:
                by_time.setdefault(t, []).append(u in failed)
        run = []
        for t in [*sorted(by_time), None]:
            if t and all(by_time[t]):
                run.append(t)
                continue
            if len(run) >= 3:
                count = sum(a == line and run[0] <= x and (t is None or x < t) for a, x in inbound)
                expected.append((line, run[0], t, sum(len(by_time[x]) for x in run), count))
            run = []
    found = monitoring.line_outages(messages(spark, rows), statuses(spark, log), min_run=3)
    assert len(expected) > 10 and sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_survival_of_a_few_messages(spark):
    """Read after 1 and 3 hours, and two unread ones, of which one was sent 2 hours before the end."""
    rows = [{"id": i, "uuid": f"u{i}", "direction": "outbound", "message_type": "text"} for i in range(4)]
    event = lambda i, name, hour: {"message_uuid": f"u{i}", "status": name, "timestamp": str(DAY + dt.timedelta(hours=hour))}
    log = [event(0, "sent", 0), event(0, "read", 1.5), event(1, "sent", 0), event(1, "read", 3), event(2, "sent", 0), event(3, "sent", 8), event(3, "read", 11)]
    found = monitoring.time_to_read_survival(messages(spark, rows), statuses(spark, log), DAY + dt.timedelta(hours=10)).orderBy("hours")
    assert [(r.hours, r.at_risk, r.read, round(r.unread_share, 9)) for r in found.collect()] == [(1, 4, 1, 0.75), (3, 2, 1, 0.375)]


def test_volume_peaks_and_gaps_are_found(spark):
    """Quiet weekends are usual; one doubled and one empty day are not."""
    rows = []
    for day in range(70):
        date = DAY + dt.timedelta(days=day)
        usual = (5 if date.weekday() > 4 else 20) + day % 3
        count = {31: 2 * usual + 10, 45: 0}.get(day, usual)
        rows += [{"id": 1, "direction": "outbound", "inserted_at": str(date + dt.timedelta(minutes=i))} for i in range(count)]
    found = monitoring.volume_anomalies(messages(spark, rows), DAY.date(), (DAY + dt.timedelta(days=69)).date())
    assert found.count() == 140
    assert {(r.day - DAY.date()).days for r in found.where("is_anomaly").collect()} == {31, 45}


@pytest.fixture()
def namespace():
    return f"periods_{uuid.uuid4().hex[:12]}"


def test_contacts_of_any_period(spark, namespace):
    rng = random.Random(5)
    rows = [(rng.choice(["outbound", "inbound"]), f"c{int(rng.triangular(0, 3000, 500))}", rng.randrange(30)) for _ in range(20_000)]
    table = messages(spark, [{"id": 1, "direction": d, "masked_addressees" if d == "outbound" else "masked_author": c,
                              "inserted_at": str(DAY + dt.timedelta(days=x))} for d, c, x in rows])
    period_summaries.store_contact_days(table, namespace)
    asked = [(DAY.date() + dt.timedelta(days=a), DAY.date() + dt.timedelta(days=b)) for a, b in ((0, 29), (3, 3), (10, 20), (40, 50))]
    found = {(r.first_day, r.last_day): r for r in period_summaries.contact_reach(spark, namespace, asked).collect()}
    for first, last in asked:
        inside = lambda x: first <= DAY.date() + dt.timedelta(days=x) <= last
        reached = {c for d, c, x in rows if d == "outbound" and inside(x)}
        active = {c for d, c, x in rows if d == "inbound" and inside(x)}
        allowed, r = 0.05 * len(reached | active), found[first, last]
        assert abs(r.reached - len(reached)) <= allowed and abs(r.active - len(active)) <= allowed
        assert abs(r.silent - len(reached - active)) <= allowed


def test_latencies_of_any_period(spark, namespace):
    rng = random.Random(6)
    waits, log = [], []
    for i in range(6000):
        day, seconds = rng.randrange(20), round(rng.lognormvariate(4, 2), 3)
        waits.append((day, seconds))
        sent = DAY + dt.timedelta(days=day, seconds=60)
        log += [{"message_uuid": f"u{i}", "status": "sent", "timestamp": str(sent)},
                {"message_uuid": f"u{i}", "status": "delivered", "timestamp": f"{sent + dt.timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S.%f}"}]
    period_summaries.store_latency_days(statuses(spark, log), namespace)
    asked = [(DAY.date() + dt.timedelta(days=a), DAY.date() + dt.timedelta(days=b)) for a, b in ((0, 19), (4, 4), (30, 31))]
    found = period_summaries.latency_quantiles(spark, namespace, asked).collect()
    assert len(found) == 2
    for r in found:
        exact = sorted(s for d, s in waits if r.first_day <= DAY.date() + dt.timedelta(days=d) <= r.last_day)
        assert r.status == "delivered" and r.messages == len(exact)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = int((q - 0.02) * len(exact)), int((q + 0.02) * len(exact)) + 1
            assert exact[max(0, low - 1)] <= value <= exact[min(len(exact), high) - 1]
