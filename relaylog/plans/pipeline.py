"""The daily job and its parts: transform, publish, derive and export.

``transform_all`` cleans both feeds once and returns the cleaned unified view,
the cleaned rollup, the duplicate records and the quality report as lazy
DataFrames. ``daily_etl_run`` writes the raw feeds and the transform results
as catalog tables, then rebuilds the derived tables from the stored raw ones;
when any write fails it writes the file export instead.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from relaylog.operators import duplicates as dup
from relaylog.operators import quality, rollup, unify
from relaylog.operators.cleaning import (
    DQ_MISSING_REQUIRED_FIELDS_SQL,
    clean_messages,
    clean_statuses,
    conform_messages,
    dq_missing_required_fields,
    known_statuses,
)
from relaylog.operators.rollup import message_status_flat, rollup_known
from relaylog.operators.validation import message_contract_errors, split_valid
from relaylog.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA
from relaylog.sources import catalog, jsonl
from relaylog.sources.feeds import null_text_cells
from relaylog.sources.tables import conform_schema

log = logging.getLogger(__name__)

RAW_TABLES = ("messages_raw", "statuses_raw")
DERIVED_TABLES = ("message_status_flat", "unified_messages", "dq_duplicate_messages", "dq_missing_required_fields")


@dataclass
class TransformResults:
    unified_messages: DataFrame
    message_status_flat: DataFrame
    duplicates: DataFrame
    rejected_duplicates: DataFrame
    quality_report: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {
            "unified_messages": self.unified_messages,
            "message_status_flat": self.message_status_flat,
            "duplicates": self.duplicates,
            "quality_report": self.quality_report,
        }


def transform_all(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime) -> TransformResults:
    """Clean both inputs once and derive the four results from the cleaned copies.

    Cleaning is a filter, so it is defined once and runs inside each result's
    own scan, which reads only the columns that result needs.
    """
    m = clean_messages(messages)
    s = clean_statuses(statuses)
    known = known_statuses(s)
    unified = unify.join_rollup(conform_messages(m), rollup_known(known), fill_counts=~known.exists())
    flat = rollup_known(known)
    kept, rejected = dup.duplicate_records(dup.duplicate_content(m), as_of)
    counters = quality.quality_counters(m, s, as_of, duplicates=kept, cleaned=True)
    report = quality.quality_report(counters, as_of)
    return TransformResults(unified, flat, kept, rejected, report)


def derive_tables(spark: SparkSession, namespace: str, messages_table: str = "messages_raw",
                  statuses_table: str = "statuses_raw", on_table_written: Callable[[str, int], None] | None = None) -> dict[str, int]:
    """Rebuild the four derived tables from the stored raw tables; returns rows per table.

    Each derived table is replaced in full, and the unified view is built from
    the stored rollup, not recomputed. Raw tables are only read.
    ``on_table_written`` is called with name and rows after each write.
    """
    if set(DERIVED_TABLES) & {messages_table, statuses_table}:
        raise ValueError("a derived table may not replace a raw input table")
    raw_m = conform_schema(catalog.read_table(spark, namespace, messages_table), MESSAGE_SCHEMA)
    raw_s = conform_schema(catalog.read_table(spark, namespace, statuses_table), STATUS_SCHEMA)
    build = {
        "message_status_flat": lambda: message_status_flat(raw_s),
        "unified_messages": lambda: unify.unified_from_flat(raw_m, catalog.read_table(spark, namespace, "message_status_flat")),
        "dq_duplicate_messages": lambda: dup.dq_duplicate_messages(raw_m),
        "dq_missing_required_fields": lambda: dq_missing_required_fields(raw_m),
    }
    rows = {}
    for name in DERIVED_TABLES:
        rows[name] = catalog.write_table(build[name](), namespace, name)
        if on_table_written:
            on_table_written(name, rows[name])
    return rows


def table_materialize(spark: SparkSession, namespace: str, statuses_table: str = "statuses_raw",
                      target: str = "message_status_flat") -> DataFrame:
    """Replace ``target`` with the rollup of the stored raw statuses and return the stored table."""
    if target == statuses_table:
        raise ValueError("the derived table may not replace its input")
    raw_s = conform_schema(catalog.read_table(spark, namespace, statuses_table), STATUS_SCHEMA)
    catalog.write_table(message_status_flat(raw_s), namespace, target, "replace")
    return catalog.read_table(spark, namespace, target)


def export_results(results: TransformResults, out_dir: str) -> dict[str, int]:
    """Write the unified view and duplicates as JSON Lines and the report as one JSON document.

    Each output folder is replaced, even when its result is empty.
    """
    base = out_dir.rstrip("/")
    return {
        "unified_messages": jsonl.write_jsonl(results.unified_messages, f"{base}/unified_messages", "gzip"),
        "duplicates": jsonl.write_jsonl(results.duplicates, f"{base}/duplicates", "gzip"),
        "quality_report": jsonl.write_json_document(results.quality_report, f"{base}/quality_report"),
    }


def publish_tables(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime, namespace: str,
                   mode: str = "replace") -> list[catalog.WriteResult]:
    """Write the five tables of the publish route and report each outcome."""
    catalog.check_mode(mode)
    res = transform_all(messages, statuses, as_of)
    tables = {
        "unified_messages": res.unified_messages,
        "duplicates": res.duplicates,
        "messages_raw": messages,
        "statuses_raw": statuses,
        "message_status_flat": res.message_status_flat,
    }
    return catalog.publish(tables, namespace, mode)


class RunStopped(RuntimeError):
    """Raised by a ``on_table_written`` callback to stop a run partway."""


def daily_etl_run(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime, namespace: str, export_dir: str,
                  mode: str = "replace", on_table_written: Callable[[str], None] | None = None) -> list[tuple[str, int]]:
    """Run the daily job; returns (table or file output, rows) for what it wrote.

    Order: the raw feeds, duplicates and the quality report are written as
    tables; then the rollup, the raw unified view and the two dq tables are
    derived from the stored raw tables. If any write fails, its cause is logged
    and the file export is written instead. Every table is replaced in ``replace`` mode, so a rerun after a stop leaves the tables of
    one clean run.
    """
    catalog.check_mode(mode)
    spark = messages.sparkSession
    messages = conform_schema(messages, MESSAGE_SCHEMA)
    statuses = conform_schema(statuses, STATUS_SCHEMA)
    res = transform_all(messages, statuses, as_of)
    first = {
        "messages_raw": messages,
        "statuses_raw": statuses,
        "duplicates": res.duplicates,
        "quality_report": res.quality_report,
    }
    written: list[tuple[str, int]] = []

    def done(name: str, rows: int) -> None:
        written.append((name, rows))
        if on_table_written:
            on_table_written(name)

    try:
        for name, df in first.items():
            done(name, catalog.write_table(df, namespace, name, mode))
        derive_tables(spark, namespace, on_table_written=done)
    except RunStopped:
        raise
    except Exception:  # any failed write sends the run to the file export
        log.exception("A table write failed after %s; exporting files instead", [name for name, _ in written])
        return list(export_results(res, export_dir).items())
    return written


def rerun_after_failure(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime, namespace: str,
                        export_dir: str, stop_after: int = 5) -> DataFrame:
    """Stop a daily run after ``stop_after`` tables, run it again, and return the stored unified view."""
    count = {"n": 0}

    def stop(_name: str) -> None:
        count["n"] += 1
        if count["n"] >= stop_after:
            raise RunStopped(f"stopped after {stop_after} tables")

    try:
        daily_etl_run(messages, statuses, as_of, namespace, export_dir, on_table_written=stop)
    except RunStopped:
        pass
    daily_etl_run(messages, statuses, as_of, namespace, export_dir)
    return catalog.read_table(messages.sparkSession, namespace, "unified_messages")


def land_raw_feeds(spark: SparkSession, messages: DataFrame, statuses: DataFrame, namespace: str) -> list[tuple[str, int, int]]:
    """Store two read feeds as ``messages_raw`` and ``statuses_raw``; returns (table, rows, null text cells)."""
    out = []
    for name, df in (("messages_raw", messages), ("statuses_raw", statuses)):
        rows = catalog.write_table(df, namespace, name, "replace")
        stored = catalog.read_table(spark, namespace, name)
        nulls = stored.agg(null_text_cells(stored).alias("n")).first()["n"]
        out.append((name, rows, int(nulls)))
    return out


def quarantine_invalid_messages(messages: DataFrame, namespace: str) -> tuple[int, int]:
    """Write valid rows to ``messages_valid`` and rejects with reasons to ``messages_quarantine``."""
    valid, rejected = split_valid(message_contract_errors(messages))
    return (
        catalog.write_table(valid, namespace, "messages_valid"),
        catalog.write_table(rejected, namespace, "messages_quarantine"),
    )


# Reference SQL (DuckDB) for the row counts the jobs above report, over views named messages and statuses.
def _count_rows(label_column: str, parts: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS {label_column}, count(*) AS rows FROM ({sql}) q{i}"
                              for i, (name, sql) in enumerate(parts))


def _reference_sql():
    d, r, u = dup, rollup, unify
    derived = [
        ("message_status_flat", r.MESSAGE_STATUS_FLAT_SQL),
        ("unified_messages", u.UNIFIED_MESSAGES_RAW_SQL),
        ("dq_duplicate_messages", d.DQ_DUPLICATE_MESSAGES_SQL),
        ("dq_missing_required_fields", DQ_MISSING_REQUIRED_FIELDS_SQL),
    ]
    clean = [
        ("unified_messages", u.UNIFIED_MESSAGES_CLEAN_SQL),
        ("message_status_flat", r.STATUS_WIDE_CLEAN_SQL),
        ("duplicates", d.DUPLICATE_RECORDS_SQL),
        ("quality_report", "SELECT 1"),
    ]
    daily = [("messages_raw", "SELECT * FROM messages"), ("statuses_raw", "SELECT * FROM statuses"),
             ("duplicates", d.DUPLICATE_RECORDS_SQL), ("quality_report", "SELECT 1")] + derived
    exported = [("unified_messages", u.UNIFIED_MESSAGES_CLEAN_SQL), ("duplicates", d.DUPLICATE_RECORDS_SQL),
                ("quality_report", "SELECT 1")]
    published = [("unified_messages", u.UNIFIED_MESSAGES_CLEAN_SQL), ("duplicates", d.DUPLICATE_RECORDS_SQL),
                 ("messages_raw", "SELECT * FROM messages"), ("statuses_raw", "SELECT * FROM statuses"),
                 ("message_status_flat", r.STATUS_WIDE_CLEAN_SQL)]
    publish_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, true AS ok, count(*) AS rows, CAST(NULL AS VARCHAR) AS error FROM ({sql}) q{i}"
        for i, (name, sql) in enumerate(published)
    )
    return (
        _count_rows("table_name", derived), _count_rows("result", clean), _count_rows("table_name", daily),
        _count_rows("output", exported), publish_sql,
    )


DERIVE_TABLES_SQL, TRANSFORM_ALL_SQL, DAILY_ETL_RUN_SQL, EXPORT_RESULTS_SQL, PUBLISH_TABLES_SQL = _reference_sql()
TABLE_WRITE_SQL = "SELECT * FROM messages UNION ALL SELECT * FROM messages"
