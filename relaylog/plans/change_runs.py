"""The daily job on changes only.

Each run appends its message versions, its statuses and the statuses' partial rollup, each row
tagged with the run's attempt. Then it writes new rows of the unified view for the message uuids
that the run touched, and nothing for the others. The run's line in the change log comes last:
readers only see attempts that are in the log, so a run that stops partway leaves no trace, and a
run that is already there changes nothing when it is repeated.

Duplicates, the quality report and the two quality tables depend on all messages, so they are
derived again from the stored ones.

Versions, rollup and view are stored in buckets by message uuid. Only a run's new rows are
dealt out by uuid; finding current versions, joining and reading the view move nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylog.operators.cleaning import conform_messages, dq_missing_required_fields
from relaylog.operators.duplicates import dq_duplicate_messages
from relaylog.operators.rollup import merge_states, pack_state, rollup_state, state_to_flat, unpack_state
from relaylog.operators.unify import join_rollup
from relaylog.operators.versions import SOURCE, newest_ranked
from relaylog.plans.pipeline import transform_all
from relaylog.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS, unified_columns
from relaylog.sources import catalog

LOG = "change_log"
ATTEMPT, RUN_NUMBER = "_attempt", "_run_number"


def finished_runs(spark: SparkSession, namespace: str) -> dict[str, str]:
    """The finished runs and the attempt that each was finished by."""
    if not catalog.table_exists(spark, namespace, LOG):
        return {}
    return {r.run: r.attempt for r in catalog.read_table(spark, namespace, LOG).toLocalIterator()}


def _rows_of(spark: SparkSession, namespace: str, table: str, attempts: list[str]) -> DataFrame:
    """The stored rows that the given attempts wrote. One attempt is left for each run since the last fold."""
    return catalog.read_table(spark, namespace, table).where(F.col(ATTEMPT).isin(attempts)).drop(ATTEMPT)


def _newest_view(rows: DataFrame) -> DataFrame:
    """The row of each uuid that the latest run wrote."""
    row = F.struct(*(c for c in (*unified_columns(), RUN_NUMBER) if c != "message_uuid"))
    return rows.groupBy("message_uuid").agg(F.max_by(row, RUN_NUMBER).alias("row")).select("message_uuid", "row.*")


def _merged_rollup(rows: DataFrame) -> DataFrame:
    return merge_states(unpack_state(rows))


def run_changes(messages: DataFrame, statuses: DataFrame, run: str, as_of: dt.datetime, namespace: str) -> bool:
    """Merge one run's messages and statuses into the stored tables; False if the run is there already.

    ``messages`` are new or re-exported rows, ``statuses`` the rows that arrived since the last run.
    The newest version of a message is current, by its ``updated_at``; the later run wins a tie.
    """
    spark = messages.sparkSession
    done = finished_runs(spark, namespace)
    if run in done:
        return False
    attempt, number = uuid.uuid4().hex, len(done)
    attempts = [*done.values(), attempt]

    def append(rows: DataFrame, table: str, key: str | None = None) -> None:
        catalog.write_table(rows.withColumn(ATTEMPT, F.lit(attempt)), namespace, table, "append", key)

    def stored(table: str, of: list[str] = attempts) -> DataFrame:
        return _rows_of(spark, namespace, table, of)

    # Messages without a uuid have no versions, and every one of them counts.
    messages = messages.select(*MESSAGE_COLUMNS)
    append(messages.where("uuid is not null").withColumn(SOURCE, F.lit(number)), "message_versions", "uuid")
    append(messages.where("uuid is null"), "messages_without_uuid")
    append(statuses.select(*STATUS_COLUMNS), "statuses")
    append(pack_state(rollup_state(statuses)), "status_rollup", "message_uuid")
    current = newest_ranked(stored("message_versions")).drop(SOURCE)
    view = join_rollup(conform_messages(current), state_to_flat(_merged_rollup(stored("status_rollup"))))
    for table, key in (("message_versions", "uuid"), ("status_rollup", "message_uuid")):
        touched = stored(table, [attempt]).select(F.col(key).alias("message_uuid")).distinct().withColumn(table, F.lit(True))
        view = view.join(touched, "message_uuid", "left")
    view = view.where("message_versions OR status_rollup").select(*unified_columns(), F.lit(number).alias(RUN_NUMBER))
    append(view, "unified_changes", "message_uuid")

    everything = current.unionByName(stored("messages_without_uuid"))
    results = transform_all(everything, stored("statuses"), as_of)
    derived = {"duplicates": results.duplicates, "quality_report": results.quality_report,
               "dq_duplicate_messages": dq_duplicate_messages(everything), "dq_missing_required_fields": dq_missing_required_fields(everything)}
    for table, rows in derived.items():
        catalog.write_table(rows, namespace, table)
    catalog.write_table(spark.createDataFrame([(run, attempt)], "run string, attempt string"), namespace, LOG, "append")
    return True


def read_view(spark: SparkSession, namespace: str) -> DataFrame:
    """The stored unified view: one row per message uuid."""
    rows = _rows_of(spark, namespace, "unified_changes", list(finished_runs(spark, namespace).values()))
    return _newest_view(rows).select(*unified_columns())


def fold(spark: SparkSession, namespace: str) -> None:
    """Reduce the stored view to its current rows and the rollup to one row per message, from time to time.

    The rows left count as written by the last finished run. Nothing else may run meanwhile.
    """
    attempts = list(finished_runs(spark, namespace).values())
    tables = {"unified_changes": _newest_view, "status_rollup": lambda rows: pack_state(_merged_rollup(rows))}
    for table, reduce in tables.items():
        rows = reduce(_rows_of(spark, namespace, table, attempts))
        catalog.write_table(rows.withColumn(ATTEMPT, F.lit(attempts[-1])), namespace, table, key="message_uuid")
