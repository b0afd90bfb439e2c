"""The unified view stored by message day, so that late statuses cost a rewrite of their days only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylog.functions.times import read_time
from relaylog.operators.unify import unified_messages_raw
from relaylog.schemas import unified_columns

DAY = "message_day"


def store_days(messages: DataFrame, statuses: DataFrame, path: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Compute the view of the messages inserted from ``first`` to ``last`` and replace those days at ``path``.

    Without days all messages are stored, those without a readable time as a day of their own.
    Other days stay untouched, and a repeated run gives the same rows. A day that has lost all
    its messages keeps its stored rows.
    """
    if first and last:
        messages = messages.where(F.to_date(read_time("inserted_at")).between(first, last))
    view = unified_messages_raw(messages, statuses).withColumn(DAY, F.to_date("message_inserted_at"))
    (view.hint("rebalance", F.col(DAY)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored view of all days."""
    return spark.read.parquet(path).select(*unified_columns())
