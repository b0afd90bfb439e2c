"""Streaming jobs: status rollup, unified view, dedup, hourly counts, message versions."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relaylog.functions.times import duckdb_read_time, read_time
from relaylog.operators.cleaning import conform_messages
from relaylog.operators.rollup import state_columns, state_to_flat
from relaylog.operators.unify import join_rollup, without_rollup
from relaylog.plans.incremental import current_messages, upsert_messages
from relaylog.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA, STATUS_TIME_COLUMNS, STATUSES
from relaylog.sources import catalog


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (a path or pattern), oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored(root: str, name: str) -> str:
    """Where to stream a stored table from: a pattern, as it may be one file or a folder of files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def status_stream(spark, folder, file_glob=None, max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, folder, STATUS_SCHEMA, file_glob, max_files_per_trigger)


def message_stream(spark, folder, file_glob=None, max_files_per_trigger=None) -> DataFrame:
    return read_stream(spark, folder, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)


def start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that resumes from ``checkpoint`` after a stop."""
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# Stream sinks append each micro-batch's changed rows tagged with the batch id
# ("epoch") and the time of the write; a read keeps the newest row of each key.
# A micro-batch therefore costs what the batch costs, whatever the size of the
# stored table, and the rows of a replayed batch take the place of those that
# its first, perhaps unfinished, write left. Every ``COMPACT_EVERY`` batches the
# table is folded back to its current rows.
EPOCH = "_epoch"
WRITTEN = "_written_ns"
COMPACT_EVERY = 20


def append_changes(batch: DataFrame, namespace: str, table: str, epoch: int) -> None:
    """Append changed rows of one micro-batch, tagged with its batch id and the time of this write."""
    tags = {EPOCH: F.lit(epoch).cast("bigint"), WRITTEN: F.lit(time.time_ns()).cast("bigint")}
    catalog.write_table(batch.withColumns(tags), namespace, table, "append")


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the one written last for the latest micro-batch (keeps the tags)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(key).agg(F.max_by(row, F.struct(EPOCH, WRITTEN)).alias("_row")).select("_row.*")


def compact(spark: SparkSession, namespace: str, table: str, key: str) -> None:
    """Fold an appended change table to its latest row per key."""
    catalog.write_table(latest_by_key(catalog.read_table(spark, namespace, table), key), namespace, table)


def read_latest(spark: SparkSession, namespace: str, table: str, key: str) -> DataFrame:
    """The current rows of a stream sink table, one per key."""
    return latest_by_key(catalog.read_table(spark, namespace, table), key).drop(EPOCH, WRITTEN)


def apply_changes(batch: DataFrame, namespace: str, table: str, key: str, epoch: int) -> None:
    """Append a micro-batch to a stream sink table, and fold the table from time to time."""
    batch = batch.persist()
    try:
        append_changes(batch, namespace, table, epoch)
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(batch.sparkSession, namespace, table, key)
    finally:
        batch.unpersist()


def rollup_aggregate(statuses: DataFrame) -> DataFrame:
    """Streaming form of the rollup: a keyed aggregate whose state lives in the checkpoint."""
    keyed = statuses.where(F.col("message_uuid").isNotNull()).select(
        *[read_time(c).alias(c) if c in STATUS_TIME_COLUMNS else F.col(c) for c in STATUS_SCHEMA.fieldNames()]
    )
    return keyed.groupBy("message_uuid").agg(*state_columns(STATUSES))


def start_status_rollup(statuses: DataFrame, namespace: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the stored rollup current; each micro-batch upserts only the uuids it changed.

    No watermark is set: late rows are never dropped, so the state holds one
    entry per message uuid seen. A deployment that can bound lateness should
    add a watermark to expire it.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_changes(state_to_flat(batch), namespace, table, "message_uuid", epoch)

    writer = rollup_aggregate(statuses).writeStream.outputMode("update").foreachBatch(apply)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def start_message_tracking(messages: DataFrame, statuses: DataFrame, namespace: str, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the stored unified view current as status events stream in.

    The view starts as the conformed messages without rollup values. Each
    micro-batch appends fresh rows only for the messages whose rollup changed;
    ``read_tracked_view`` keeps, per message uuid, the rows of its latest batch.
    """
    spark = messages.sparkSession
    conformed = conform_messages(messages)
    if not catalog.table_exists(spark, namespace, table):
        append_changes(without_rollup(conformed), namespace, table, -1)

    def apply(batch: DataFrame, epoch: int) -> None:
        changed = state_to_flat(batch).persist()
        touched = conformed.join(changed.select("message_uuid"), on="message_uuid", how="left_semi").select(
            *conformed.columns
        )
        append_changes(join_rollup(touched, changed), namespace, table, epoch)
        changed.unpersist()
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            catalog.write_table(_tracked(catalog.read_table(spark, namespace, table)), namespace, table)

    writer = rollup_aggregate(statuses).writeStream.outputMode("update").foreachBatch(apply)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def _tracked(stored: DataFrame) -> DataFrame:
    # Messages sharing a uuid change together, so the rows of a uuid's latest write are its current rows.
    # Messages without a uuid have no statuses: they are written once, at the start.
    newest = F.max(F.struct(EPOCH, WRITTEN)).over(Window.partitionBy("message_uuid"))
    known = stored.where(F.col("message_uuid").isNotNull()).withColumn("_newest", newest)
    current = known.where(F.struct(EPOCH, WRITTEN) == F.col("_newest")).drop("_newest")
    return current.unionByName(stored.where(F.col("message_uuid").isNull()))


def read_tracked_view(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The current unified view kept by ``start_message_tracking``."""
    return _tracked(catalog.read_table(spark, namespace, table)).drop(EPOCH, WRITTEN)


def start_status_dedup(statuses: DataFrame, namespace: str, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Pass each status id on once: the first row with that id, by the order of files and of rows in them.

    ``statuses`` is a stream of Parquet files. The state keeps the first row of each id, whichever
    task reads it first, and the time of the micro-batch that brought it. Only ids new in a
    micro-batch are written; ``read_latest`` returns them, without the rows of a stopped write.
    """
    place = F.struct("_batch", "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    placed = statuses.withColumn("_batch", F.current_timestamp()).select("*", place.alias("_place"))
    firsts = placed.groupBy("id").agg(
        F.min_by(F.struct(*STATUS_SCHEMA.fieldNames()), "_place").alias("row"), F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch"))

    def apply(batch: DataFrame, epoch: int) -> None:
        append_changes(batch.where("first_batch = last_batch").select("row.*"), namespace, table, epoch)

    return start(firsts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def hourly_status_counts(statuses: DataFrame) -> DataFrame:
    """Counts per event-time hour and known status (works on a batch or a stream)."""
    rows = statuses.select(read_time("timestamp").alias("ts"), "status").where(
        F.col("ts").isNotNull() & F.col("status").isin(*STATUSES)
    )
    return rows.groupBy(F.window("ts", "1 hour").alias("w"), "status").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), "status", "events"
    )


def start_hourly_status_counts(statuses: DataFrame, namespace: str, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Hourly counts kept in streaming state; changed windows are upserted each micro-batch.

    No watermark: a row days late still lands in its own hour. The state has
    one entry per (hour, status), which grows with time, not with traffic.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        keyed = batch.withColumn("_key", F.concat_ws("|", F.col("window_start").cast("string"), F.col("status")))
        apply_changes(keyed, namespace, table, "_key", epoch)

    writer = hourly_status_counts(statuses).writeStream.outputMode("update").foreachBatch(apply)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def start_message_updates(updates: DataFrame, namespace: str, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply streamed message versions to the stored message table, newest version per uuid.

    Each micro-batch appends its versions; ``read_messages_current`` keeps the
    newest version per uuid, so a replayed or stale batch changes nothing.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        compact = epoch % COMPACT_EVERY == COMPACT_EVERY - 1
        upsert_messages(batch.sparkSession, namespace, table, batch, compact=compact)

    writer = updates.writeStream.outputMode("append").foreachBatch(apply)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def read_messages_current(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The newest version per uuid of the stored message table."""
    return current_messages(spark, namespace, table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Reference SQL (DuckDB) over a view named statuses: the final counts of the hourly stream.
HOURLY_STATUS_COUNTS_SQL = (
    f"SELECT date_trunc('hour', t) AS window_start, status, count(*) AS events FROM (SELECT "
    f"{duckdb_read_time('timestamp')} AS t, status FROM statuses) s WHERE t IS NOT NULL "
    f"AND status IN ('sent', 'delivered', 'read', 'failed', 'deleted') GROUP BY 1, 2"
)
