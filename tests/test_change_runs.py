"""Runs on changes over small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from relaylog.operators.unify import unified_messages_raw
from relaylog.plans import change_runs
from relaylog.sources import catalog
from tests.conftest import normalized
from tests.tables import messages, statuses

AS_OF = dt.datetime(2024, 6, 1)


def message(i, updated, text="hello there", key=None):
    return {"id": i, "uuid": key or f"u{i}", "content": text, "direction": "outbound", "inserted_at": "2024-03-01 10:00:00", "updated_at": updated}


def status(i, message, name, time):
    return {"id": i, "uuid": f"s{i}", "message_uuid": message, "status": name, "timestamp": time, "inserted_at": time}


FIRST = [message(1, "2024-03-01 10:00:00"), message(2, "2024-03-05 10:00:00", "second"), message(3, None, "third"), message(4, "2024-03-01 10:00:00", key=None) | {"uuid": None}]
SECOND = [message(1, "2024-03-02 10:00:00", "edited"), message(2, "2024-03-04 10:00:00", "stale"), message(3, "bad", "tie"), message(5, "2024-03-09 10:00:00", "third")]
EARLY = [status(1, "u1", "sent", "2024-03-01 10:00:00"), status(1, "u1", "sent", "2024-03-01 10:00:00"), status(2, "u2", "sent", "2024-03-01 11:00:00")]
LATE = [status(3, "u2", "read", "2024-03-01 12:00:00"), status(4, "u5", "sent", "2024-03-09 10:00:00"), status(5, "nobody", "sent", "2024-03-09 10:00:00")]


@pytest.fixture()
def namespace():
    return f"changes_{uuid.uuid4().hex[:12]}"


@pytest.fixture()
def runs(spark, namespace):
    change_runs.run_changes(messages(spark, FIRST), statuses(spark, EARLY), "one", AS_OF, namespace)
    return lambda: change_runs.run_changes(messages(spark, SECOND), statuses(spark, LATE), "two", AS_OF, namespace)


def expected(spark):
    current = [SECOND[0], FIRST[1], SECOND[2], SECOND[3]]
    return normalized(unified_messages_raw(messages(spark, current), statuses(spark, EARLY + LATE)).collect())


def test_second_run_gives_the_view_of_one_full_run(spark, namespace, runs):
    assert runs() is True
    assert normalized(change_runs.read_view(spark, namespace).collect()) == expected(spark)
    # The message without a uuid is only in the quality tables.
    assert catalog.read_table(spark, namespace, "dq_missing_required_fields").count() == 1
    assert catalog.read_table(spark, namespace, "quality_report").first().total_messages == 5


def test_repeated_run_changes_nothing(spark, namespace, runs):
    runs()
    stored = {t: catalog.read_table(spark, namespace, t).count() for t in ("message_versions", "statuses", "status_rollup", "unified_changes")}
    assert runs() is False
    assert stored == {t: catalog.read_table(spark, namespace, t).count() for t in stored}


def test_only_touched_messages_are_written(spark, namespace, runs):
    change_runs.run_changes(messages(spark, []), statuses(spark, [status(9, "u3", "read", "2024-03-20 10:00:00")]), "small", AS_OF, namespace)
    written = catalog.read_table(spark, namespace, "unified_changes").where(f"{change_runs.RUN_NUMBER} = 1")
    assert [r.message_uuid for r in written.collect()] == ["u3"]


def test_stopped_run_leaves_no_trace(spark, namespace, runs, monkeypatch):
    before = normalized(change_runs.read_view(spark, namespace).collect())
    with monkeypatch.context() as m:
        m.setattr(change_runs, "transform_all", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs()
    assert normalized(change_runs.read_view(spark, namespace).collect()) == before
    assert runs() is True
    assert normalized(change_runs.read_view(spark, namespace).collect()) == expected(spark)


def test_fold_keeps_the_view(spark, namespace, runs):
    runs()
    change_runs.fold(spark, namespace)
    assert catalog.read_table(spark, namespace, "unified_changes").count() == 4
    assert normalized(change_runs.read_view(spark, namespace).collect()) == expected(spark)
    change_runs.run_changes(messages(spark, []), statuses(spark, [status(9, "u2", "read", "2024-03-20 10:00:00")]), "three", AS_OF, namespace)
    assert {r.message_uuid: r.read for r in change_runs.read_view(spark, namespace).collect()}["u2"] == 2


def test_reading_the_view_moves_no_rows(spark, namespace, runs):
    runs()
    assert "Exchange" not in change_runs.read_view(spark, namespace)._jdf.queryExecution().executedPlan().toString()
