"""The unified message view: each message row joined to its status rollup.

The rollup has one row per message uuid, so the join is many-to-one and never
multiplies rows beyond the messages that share a uuid. The rollup is an
aggregate already hash-partitioned on the key, so the sort-merge join shuffles
only the message side; adaptive execution turns it into a broadcast join when
the runtime size of the rollup is small, and nothing forces that choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.operators.cleaning import (
    CONFORMED_SELECT_SQL,
    clean_messages,
    conform_messages,
    known_statuses,
)
from relaylog.operators.rollup import MESSAGE_STATUS_FLAT_SQL, STATUS_WIDE_CLEAN_SQL, message_status_flat, rollup_known
from relaylog.schemas import FLAT_SCHEMA, STATUSES, flat_columns, unified_columns


def join_rollup(conformed: DataFrame, flat: DataFrame, fill_counts: bool | Column = False,
                statuses_domain=STATUSES) -> DataFrame:
    """Left-join conformed messages to a rollup on the exact message uuid.

    Unmatched messages get null counts, or zeros when ``fill_counts`` holds
    (the case of a run without any usable status rows). ``fill_counts`` may be
    a boolean Column, such as a subquery testing whether any status row exists.
    """
    details = flat_columns(statuses_domain)[1:]
    joined = conformed.join(flat, on="message_uuid", how="left")
    if isinstance(fill_counts, Column):
        zero = F.when(fill_counts, F.lit(0).cast("bigint"))
        cols = [F.col(c) for c in conformed.columns]
        cols += [F.coalesce(F.col(c), zero).alias(c) if c in statuses_domain else F.col(c) for c in details]
        return joined.select(*cols)
    exprs = [f"`{c}`" for c in conformed.columns]
    exprs += [f"coalesce(`{c}`, CAST(0 AS BIGINT)) AS `{c}`" if fill_counts and c in statuses_domain else f"`{c}`"
              for c in details]
    return joined.selectExpr(*exprs)


def unified_messages_raw(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every raw message row with the rollup of the raw log: 58 columns."""
    return join_rollup(conform_messages(messages), message_status_flat(statuses))


def unified_from_flat(messages: DataFrame, flat: DataFrame) -> DataFrame:
    """The raw unified view built from an already stored rollup."""
    return join_rollup(conform_messages(messages), flat)


def unified_messages_clean(messages: DataFrame, statuses: DataFrame, fill_counts: bool | None = None) -> DataFrame:
    """Cleaned messages with the rollup of cleaned, known statuses.

    When no known status row exists at all, counts are zero-filled; unless the
    caller already knows the answer, that is decided inside the plan by an
    EXISTS subquery, which stops at the first known row.
    """
    known = known_statuses(statuses)
    if fill_counts is None:
        fill_counts = ~known.exists()
    return join_rollup(conform_messages(clean_messages(messages)), rollup_known(known), fill_counts=fill_counts)


def without_rollup(conformed: DataFrame, count: int | None = None) -> DataFrame:
    """Conformed messages with typed nulls for the rollup's fields and ``count`` for each status count."""
    number = "NULL" if count is None else str(count)
    return conformed.selectExpr("*", *[
        f"CAST({number if f.name in STATUSES else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in FLAT_SCHEMA.fields[1:]
    ])


def unified_without_statuses(messages: DataFrame) -> DataFrame:
    """The unified view of a run without usable statuses: zero counts and null details."""
    return without_rollup(conform_messages(clean_messages(messages)), count=0)


# Reference SQL (DuckDB) over views named messages and statuses.
_FLAT_NON_KEY = ", ".join(f"f.{c}" for c in flat_columns()[1:])
UNIFIED_MESSAGES_RAW_SQL = (
    f"SELECT m.*, {_FLAT_NON_KEY} FROM (SELECT {CONFORMED_SELECT_SQL} FROM messages) m "
    f"LEFT JOIN ({MESSAGE_STATUS_FLAT_SQL}) f ON f.message_uuid = m.message_uuid"
)
_FILLED = ", ".join(
    (f"CASE WHEN (SELECT count(*) FROM ({STATUS_WIDE_CLEAN_SQL}) x) = 0 THEN coalesce(f.{c}, 0) ELSE f.{c} END AS {c}"
     if c in STATUSES else f"f.{c}")
    for c in flat_columns()[1:]
)
UNIFIED_MESSAGES_CLEAN_SQL = (
    f"SELECT m.*, {_FILLED} FROM (SELECT {CONFORMED_SELECT_SQL} FROM messages "
    f"WHERE id IS NOT NULL AND inserted_at IS NOT NULL) m "
    f"LEFT JOIN ({STATUS_WIDE_CLEAN_SQL}) f ON f.message_uuid = m.message_uuid"
)
_EMPTY_FIELDS = ", ".join(
    f"CAST(0 AS BIGINT) AS {c}" if c in STATUSES else f"CAST(NULL AS {'VARCHAR' if c.endswith('status_uuid') else ('BIGINT' if c.endswith('_id') else 'TIMESTAMP')}) AS {c}"
    for c in flat_columns()[1:]
)
UNIFIED_WITHOUT_STATUSES_SQL = (
    f"SELECT {CONFORMED_SELECT_SQL}, {_EMPTY_FIELDS} FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL"
)


_TEXT = ", ".join(
    f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f') AS {c}" if t == "ts" else f"CAST({c} AS VARCHAR) AS {c}"
    for c, t in [(c, "ts" if (c.endswith(("_timestamp", "_at", "_timestamp_raw")) and c != "msg_last_status_raw")
                  else "x") for c in unified_columns()]
)
JSONL_TEXT_SQL = f"SELECT {_TEXT} FROM ({UNIFIED_MESSAGES_RAW_SQL}) u"
