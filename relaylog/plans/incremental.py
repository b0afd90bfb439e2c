"""Stored tables kept current by merging new data instead of recomputing history.

The status rollup is stored in its mergeable form: each batch appends its own
partial rollup, and a marker row naming the batch once all its rows are there.
Rows without a marker, as a stopped merge leaves them, are never read, and a
repeated batch is skipped.
The cost of a batch follows the batch, not the history. Reading combines the
partial rows of each message (counts add, each field keeps its highest-ranked
value); a compaction folds them into one row per message from time to time.
Compactions and the other merges write the new table beside the old one and then
switch to it, so a failure leaves the previous version readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylog.functions.times import read_time
from relaylog.operators.rollup import merge_states, pack_state, rollup_state, state_to_flat, unpack_state
from relaylog.operators.versions import SOURCE, build_history, merge_history, newest_ranked, version_rows
from relaylog.schemas import MESSAGE_COLUMNS
from relaylog.sources import catalog

BATCH_COLUMN = "merged_batch"
MERGE_COLUMN = "merge_id"
FIRST_BATCH = "0000-00-00"


def arrival_batch(col: str = "inserted_at") -> F.Column:
    """Batch key of a status row: the UTC day it arrived; unreadable arrival times go first."""
    return F.coalesce(F.date_format(read_time(col), "yyyy-MM-dd"), F.lit(FIRST_BATCH))


def _state(stored: DataFrame) -> DataFrame:
    """The rollup of all finished merges. Their ids are few: a compaction leaves one.

    A single merge has one row per message already, so its rows are not moved again.
    """
    markers = stored.where(F.col(BATCH_COLUMN).isNotNull()).select(MERGE_COLUMN).distinct()
    finished = [r[MERGE_COLUMN] for r in markers.collect()]
    rows = stored.where(F.col("message_uuid").isNotNull() & F.col(MERGE_COLUMN).isin(finished))
    state = unpack_state(rows.drop(BATCH_COLUMN, MERGE_COLUMN))
    return merge_states(state) if len(finished) > 1 else state


def merged_batches(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Ids of the batches already merged into a stored rollup."""
    return catalog.read_table(spark, namespace, table).where(F.col(BATCH_COLUMN).isNotNull()).select(BATCH_COLUMN)


def merge_status_batch(spark: SparkSession, namespace: str, table: str, batch: DataFrame, batch_id: str,
                       merged: set[str] | None = None) -> bool:
    """Upsert one batch of raw status rows into the stored rollup; False when it was merged before.

    ``merged`` may carry the batch ids already read from the table, to skip the lookup.
    """
    if catalog.table_exists(spark, namespace, table):
        if merged is not None:
            if batch_id in merged:
                return False
        else:
            stored = catalog.read_table(spark, namespace, table)
            if stored.where(F.col(BATCH_COLUMN) == F.lit(batch_id)).limit(1).count() > 0:
                return False
    merge_id = uuid.uuid4().hex
    rows = pack_state(rollup_state(batch)).selectExpr("*", f"CAST(NULL AS STRING) AS `{BATCH_COLUMN}`", f"'{merge_id}' AS `{MERGE_COLUMN}`")
    catalog.write_table(rows, namespace, table, "append")
    values = {BATCH_COLUMN: f"'{batch_id}'", MERGE_COLUMN: f"'{merge_id}'"}
    marker = spark.range(1).selectExpr(
        *[f"{values.get(f.name, f'CAST(NULL AS {f.dataType.simpleString()})')} AS `{f.name}`" for f in rows.schema.fields]
    )
    catalog.write_table(marker.coalesce(1), namespace, table, "append")
    return True


def compact_rollup(spark: SparkSession, namespace: str, table: str) -> int:
    """Fold the stored partial rollups into one row per message, keeping the batch markers."""
    stored = catalog.read_table(spark, namespace, table)
    state = pack_state(_state(stored)).withColumn(BATCH_COLUMN, F.lit(None).cast("string"))
    markers = stored.where(F.col(BATCH_COLUMN).isNotNull()).drop(MERGE_COLUMN)
    return catalog.write_table(state.unionByName(markers).withColumn(MERGE_COLUMN, F.lit(uuid.uuid4().hex)), namespace, table)


def stored_rollup(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The 41-column rollup held by a stored mergeable table."""
    return state_to_flat(_state(catalog.read_table(spark, namespace, table)))


def merge_by_arrival_day(spark: SparkSession, statuses: DataFrame, namespace: str, table: str,
                         landing_path: str, compact_every: int = 30) -> DataFrame:
    """Feed a status log into the stored rollup one arrival day at a time, oldest first.

    The log is landed once, partitioned by arrival day, so each batch read is a
    partition scan. The list of days is calendar-sized. The stored rollup is
    compacted after the last batch, and before that whenever the batches since the
    last compaction are ``compact_every`` at least and as many as those before it.
    So compactions rewrite each row a few times only, however long the history is.
    """
    (statuses.withColumn("_batch", arrival_batch()).write.mode("overwrite").partitionBy("_batch")
     .parquet(landing_path, compression=catalog.COMPRESSION))
    landed = spark.read.parquet(landing_path)
    days = sorted(r["_batch"] for r in landed.select("_batch").distinct().collect())
    done = set()
    if catalog.table_exists(spark, namespace, table):
        done = {r[BATCH_COLUMN] for r in merged_batches(spark, namespace, table).collect()}
    compacted, since_compaction = len(done), 0
    for day in days:
        batch = landed.where(F.col("_batch") == F.lit(day)).drop("_batch")
        if merge_status_batch(spark, namespace, table, batch, day, merged=done):
            done.add(day)
            since_compaction += 1
        if since_compaction >= max(compact_every, compacted):
            compact_rollup(spark, namespace, table)
            compacted, since_compaction = len(done), 0
    if since_compaction:
        compact_rollup(spark, namespace, table)
    return stored_rollup(spark, namespace, table)


def init_message_table(messages: DataFrame, namespace: str, table: str) -> int:
    """Store a starting message table (the original export) that later versions are merged into."""
    rows = messages.select(*MESSAGE_COLUMNS).withColumn(SOURCE, F.lit(0))
    return catalog.write_table(rows, namespace, table, "replace")


def upsert_messages(spark: SparkSession, namespace: str, table: str, updates: DataFrame,
                    compact: bool = False) -> int:
    """Merge re-exported message versions into the stored message table by uuid.

    The versions are appended, which costs what the update costs; reading
    with ``current_messages`` keeps the newest version per uuid, so a stale or
    repeated version never wins. ``compact`` folds the table to one row per uuid.
    """
    rows = updates.select(*MESSAGE_COLUMNS).withColumn(SOURCE, F.lit(1))
    written = catalog.write_table(rows, namespace, table, "append")
    if compact:
        compact_messages(spark, namespace, table)
    return written


def compact_messages(spark: SparkSession, namespace: str, table: str) -> int:
    """Fold a stored message table to its newest version per uuid."""
    return catalog.write_table(newest_ranked(catalog.read_table(spark, namespace, table)), namespace, table)


def current_messages(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The newest version per uuid of a stored message table."""
    return newest_ranked(catalog.read_table(spark, namespace, table)).drop(SOURCE)


def merge_message_history(spark: SparkSession, namespace: str, table: str, new_rows: DataFrame) -> int:
    """Merge new message rows into a stored version history; creates it on first use."""
    if catalog.table_exists(spark, namespace, table):
        merged = merge_history(catalog.read_table(spark, namespace, table), new_rows)
    else:
        merged = build_history(version_rows(new_rows, 1))
    return catalog.write_table(merged, namespace, table)
