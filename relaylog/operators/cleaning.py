"""Cleaning, time reading and conforming of the two feeds.

Cleaning drops rows by the nulls they arrive with, before any time is read, so a
row whose ``inserted_at`` is unreadable text survives cleaning with a null time.
Later checks count such rows instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from relaylog.functions.times import duckdb_read_time, read_format_sql, read_time_sql
from relaylog.schemas import (
    CONFORMED_LAYOUT,
    MESSAGE_CLEAN_KEYS,
    MESSAGE_COLUMNS,
    MESSAGE_TIME_COLUMNS,
    STATUS_CLEAN_KEYS,
    STATUS_COLUMNS,
    STATUS_TIME_COLUMNS,
    STATUSES,
)


def _all_not_null(cols) -> str:
    return " AND ".join(f"`{c}` IS NOT NULL" for c in cols)


def clean_messages(messages: DataFrame, keys=MESSAGE_CLEAN_KEYS) -> DataFrame:
    """Messages whose id and insert time are present as given."""
    return messages.where(_all_not_null(keys))


def clean_statuses(statuses: DataFrame, keys=STATUS_CLEAN_KEYS) -> DataFrame:
    """Status rows whose message uuid, status and time are present as given."""
    return statuses.where(_all_not_null(keys))


def _q(name: str) -> str:
    return "`" + name + "`"


def read_times(df: DataFrame, columns, formats=()) -> DataFrame:
    """Replace the named text columns by their read times, keeping column order.

    Text that is not ISO 8601 is read by the first of ``formats`` that it fits.
    """
    def read(c: str) -> str:
        return f"coalesce({', '.join([read_time_sql(c), *[read_format_sql(c, f) for f in formats]])})" if formats else read_time_sql(c)

    wanted = set(columns)
    return df.selectExpr(*[f"{read(c)} AS {_q(c)}" if c in wanted else _q(c) for c in df.columns])


def coerce_timestamps(messages: DataFrame, columns=MESSAGE_TIME_COLUMNS, formats=()) -> DataFrame:
    """Messages with their time columns read; unreadable text becomes null."""
    return read_times(messages, columns, formats)


def conform_messages(messages: DataFrame) -> DataFrame:
    """The 18 leading columns of the unified view: renamed, ordered, times read."""
    times = set(MESSAGE_TIME_COLUMNS)
    return messages.selectExpr(
        *[f"{read_time_sql(src) if src in times else _q(src)} AS {_q(name)}" for name, src in CONFORMED_LAYOUT]
    )


def known_statuses(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Cleaned status rows with a known status, their three times read."""
    domain = ", ".join(f"'{s}'" for s in statuses_domain)
    known = clean_statuses(statuses).where(f"`status` IN ({domain})")
    return read_times(known, STATUS_TIME_COLUMNS)


def dq_missing_required_fields(messages: DataFrame, required=("id", "uuid", "inserted_at")) -> DataFrame:
    """Raw message rows lacking an id, a uuid or an insert time."""
    return messages.where(" OR ".join(f"`{c}` IS NULL" for c in required))


# Reference SQL (DuckDB) for the queries above, over views named messages and statuses.
_M_SEL = ", ".join(
    f"{duckdb_read_time(c)} AS {c}" if c in MESSAGE_TIME_COLUMNS else c for c in MESSAGE_COLUMNS
)
COERCE_TIMESTAMPS_SQL = f"SELECT {_M_SEL} FROM messages"
CLEAN_MESSAGES_SQL = "SELECT * FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL"
CLEAN_STATUSES_SQL = (
    "SELECT * FROM statuses WHERE message_uuid IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL"
)
CONFORMED_SELECT_SQL = ", ".join(
    f"{duckdb_read_time(src) if src in MESSAGE_TIME_COLUMNS else src} AS {name}" for name, src in CONFORMED_LAYOUT
)
CONFORM_MESSAGES_SQL = f"SELECT {CONFORMED_SELECT_SQL} FROM messages"
_S_SEL = ", ".join(
    f"{duckdb_read_time(c)} AS {c}" if c in STATUS_TIME_COLUMNS else c for c in STATUS_COLUMNS
)
KNOWN_STATUSES_SQL = (
    f"SELECT {_S_SEL} FROM statuses WHERE message_uuid IS NOT NULL AND timestamp IS NOT NULL "
    f"AND status IN ('sent', 'delivered', 'read', 'failed', 'deleted')"
)
DQ_MISSING_REQUIRED_FIELDS_SQL = "SELECT * FROM messages WHERE id IS NULL OR uuid IS NULL OR inserted_at IS NULL"
DAY_FIRST_STATUS_TIMES_SQL = "SELECT " + ", ".join(
    f"coalesce({duckdb_read_time(c)}, CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}\\z') "
    f"THEN try_strptime({c}, '%d/%m/%Y %H:%M') END) AS {c}" if c in STATUS_TIME_COLUMNS else c for c in STATUS_COLUMNS
) + " FROM statuses"
