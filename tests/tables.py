"""Small message and status tables from the columns that a test cares about."""

from __future__ import annotations

from relaylog.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATUS_COLUMNS, STATUS_SCHEMA


def messages(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in MESSAGE_COLUMNS) for r in rows], MESSAGE_SCHEMA)


def statuses(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in STATUS_COLUMNS) for r in rows], STATUS_SCHEMA)
