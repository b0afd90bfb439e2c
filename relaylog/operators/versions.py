"""Message versions: newest version per uuid, dated history, and status row repeats.

A re-export carries later versions of messages. The newest version of a uuid
is chosen by an aggregate (the maximum of ranked rows), not a window, so the
choice is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylog.functions.times import duckdb_read_time, read_time
from relaylog.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS


def _ranked(df: DataFrame, source_rank: int) -> DataFrame:
    return df.select(*MESSAGE_COLUMNS).withColumn("_src", F.lit(source_rank))


# Column of a stored message table telling re-exported versions (1) from the original export (0).
SOURCE = "_src"


def newest_ranked(rows: DataFrame) -> DataFrame:
    """One row per non-null uuid of message rows carrying ``_src``, keeping ``_src``.

    The newest version has the latest read ``updated_at``; null or unreadable
    times rank lowest, at equal rank the higher ``_src`` wins, and the row's own
    values settle what is left.
    """
    timed = rows.where(F.col("uuid").isNotNull()).withColumn("_updated", read_time("updated_at"))
    ranked = F.struct("_updated", SOURCE, *[c for c in MESSAGE_COLUMNS if c != "uuid"])
    return timed.groupBy("uuid").agg(F.max(ranked).alias("_row")).select(
        *[F.col(c if c == "uuid" else f"_row.{c}").alias(c) for c in (*MESSAGE_COLUMNS, SOURCE)]
    )


def newest_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per non-null uuid: the version with the latest read ``updated_at``.

    Null or unreadable times rank lowest; at equal rank a row of ``updates``
    beats a row of ``base``, and the row's own values settle what is left.
    """
    rows = _ranked(base, 0).unionByName(_ranked(updates, 1))
    return newest_ranked(rows).drop(SOURCE)


def version_rows(df: DataFrame, source_rank: int) -> DataFrame:
    """Distinct message rows with a uuid and a readable ``updated_at`` as ``valid_from``."""
    return (
        df.select(*MESSAGE_COLUMNS).distinct()
        .withColumn("valid_from", read_time("updated_at"))
        .where(F.col("uuid").isNotNull() & F.col("valid_from").isNotNull())
        .withColumn("_src", F.lit(source_rank))
    )


def build_history(versions: DataFrame) -> DataFrame:
    """Dated history from version rows carrying ``valid_from`` and ``_src``.

    Versions of a uuid with equal ``valid_from`` collapse to one, the higher
    ``_src`` winning. ``valid_to`` is the next version's ``valid_from``; the
    last version is current. A message has few versions, so the window over
    one uuid stays small.
    """
    row = F.struct(*[F.col(c) for c in MESSAGE_COLUMNS])
    collapsed = versions.groupBy("uuid", "valid_from").agg(
        F.max_by(row, F.struct(F.col("_src"), row)).alias("_row")
    ).select(*[F.col(f"_row.{c}").alias(c) for c in MESSAGE_COLUMNS], "valid_from")
    w = Window.partitionBy("uuid").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return collapsed.select(*MESSAGE_COLUMNS, "valid_from", nxt.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def message_history(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Version history of each message from the original export and its re-exports."""
    return build_history(version_rows(messages, 0).unionByName(version_rows(updates, 1)))


def merge_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History after merging new version rows; only uuids they touch are recomputed."""
    fresh = version_rows(new_rows, 1)
    touched = fresh.select("uuid").distinct()
    untouched = history.join(touched, on="uuid", how="left_anti")
    old = history.join(touched, on="uuid", how="left_semi").select(*MESSAGE_COLUMNS, "valid_from").withColumn(
        "_src", F.lit(0)
    )
    return untouched.select(*MESSAGE_COLUMNS, "valid_from", "valid_to", "is_current").unionByName(
        build_history(old.unionByName(fresh))
    )


def status_event_dedup(statuses: DataFrame) -> DataFrame:
    """Each distinct status row once; rows sharing an id but differing anywhere all stay."""
    return statuses.select(*STATUS_COLUMNS).distinct()


def repeated_status_rows(statuses: DataFrame) -> DataFrame:
    """Status ids found in two or more rows, with their copy count and whether the copies are equal."""
    variants = statuses.groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") >= 2)
        .select("id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


# Reference SQL (DuckDB) over views named messages, message_updates and statuses.
_MC = ", ".join(MESSAGE_COLUMNS)
_SC = ", ".join(STATUS_COLUMNS)
MESSAGE_UPSERT_SQL = (
    f"SELECT {_MC} FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY u DESC NULLS LAST, src DESC, "
    f"{', '.join(c + ' DESC NULLS LAST' for c in MESSAGE_COLUMNS)}) AS rn FROM "
    f"(SELECT {_MC}, 0 AS src, {duckdb_read_time('updated_at')} AS u FROM messages UNION ALL "
    f"SELECT {_MC}, 1 AS src, {duckdb_read_time('updated_at')} AS u FROM message_updates) a "
    f"WHERE uuid IS NOT NULL) r WHERE rn = 1"
)
_VERSIONS = (
    f"(SELECT DISTINCT {_MC}, 0 AS src FROM messages UNION ALL SELECT DISTINCT {_MC}, 1 AS src FROM message_updates)"
)
MESSAGE_HISTORY_SCD2_SQL = (
    f"SELECT {_MC}, valid_from, lead(valid_from) OVER (PARTITION BY uuid ORDER BY valid_from) AS valid_to, "
    f"lead(valid_from) OVER (PARTITION BY uuid ORDER BY valid_from) IS NULL AS is_current FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY uuid, valid_from ORDER BY src DESC, "
    f"{', '.join(c + ' DESC NULLS LAST' for c in MESSAGE_COLUMNS)}) AS rn FROM "
    f"(SELECT *, {duckdb_read_time('updated_at')} AS valid_from FROM {_VERSIONS} v) x "
    f"WHERE uuid IS NOT NULL AND valid_from IS NOT NULL) y WHERE rn = 1"
)
STATUS_EVENT_DEDUP_SQL = f"SELECT DISTINCT {_SC} FROM statuses"
REPEATED_STATUS_ROWS_SQL = (
    f"SELECT id, sum(n) AS copies, count(*) = 1 AS identical FROM "
    f"(SELECT {_SC}, count(*) AS n FROM statuses GROUP BY ALL) v GROUP BY id HAVING sum(n) >= 2"
)
STATUS_DEDUP_FIRST_SQL = (
    f"SELECT {_SC} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn) AS k FROM "
    f"(SELECT *, row_number() OVER () AS rn FROM statuses) a) b WHERE k = 1"
)
