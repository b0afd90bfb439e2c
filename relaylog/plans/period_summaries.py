"""Small daily summaries that answer questions about any range of days without reading the log again.

Sketches of a day have a bounded size and can be merged: theta sketches for how many different
contacts there were, also in one set but not in another, and KLL sketches for the quantiles of
latencies. A period's answer merges the summaries of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylog.operators.analytics import first_times, seconds_between, timed_messages
from relaylog.sources import catalog

#: Base-2 logarithm of the hashes kept per day: counts are off by 0.8% as a rule.
THETA_BITS = 14
#: Values kept per level: ranks are off by less than 1%.
KLL_SIZE = 500

Period = tuple[dt.date, dt.date]


def store_contact_days(messages: DataFrame, namespace: str, table: str = "contact_days") -> int:
    """Store, per day, a sketch of the contacts written to and one of the contacts who wrote in."""
    rows = timed_messages(messages).where("ts is not null")
    reached = F.when(F.col("direction") == "outbound", F.col("masked_addressees"))
    active = F.when(F.col("direction") == "inbound", F.col("masked_author"))
    days = rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.theta_sketch_agg(reached, THETA_BITS).alias("reached"), F.theta_sketch_agg(active, THETA_BITS).alias("active"))
    return catalog.write_table(days, namespace, table)


def _days_of(spark: SparkSession, namespace: str, table: str, periods: list[Period]) -> DataFrame:
    """Each period with the stored summaries of its days, at least one row per period."""
    asked = spark.createDataFrame(list(dict.fromkeys(periods)), "first_day date, last_day date")
    days = asked.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(catalog.read_table(spark, namespace, table), "day", "left")


def contact_reach(spark: SparkSession, namespace: str, periods: list[Period], table: str = "contact_days") -> DataFrame:
    """Per period, contacts reached, contacts active, and those reached who stayed silent, from the stored days alone."""
    merged = _days_of(spark, namespace, table, periods).groupBy("first_day", "last_day").agg(
        F.theta_union_agg("reached", THETA_BITS).alias("reached"), F.theta_union_agg("active", THETA_BITS).alias("active"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return merged.select("first_day", "last_day", count("reached").alias("reached"), count("active").alias("active"),
                         count(F.theta_difference("reached", "active")).alias("silent"))


def store_latency_days(statuses: DataFrame, namespace: str, table: str = "latency_days") -> int:
    """Store, per day of sending and status, a sketch of the seconds until messages were delivered or read."""
    times = first_times(statuses).where("first_sent is not null")
    waits = F.array(*(F.struct(F.lit(s).alias("status"), seconds_between(F.col(f"first_{s}"), F.col("first_sent")).alias("seconds")) for s in ("delivered", "read")))
    days = (times.select(F.to_date("first_sent").alias("day"), F.explode(waits).alias("w")).where("w.seconds is not null")
            .groupBy("day", "w.status").agg(F.count("*").alias("messages"), F.kll_sketch_agg_double("w.seconds", KLL_SIZE).alias("sketch")))
    return catalog.write_table(days, namespace, table)


def latency_quantiles(spark: SparkSession, namespace: str, periods: list[Period], table: str = "latency_days") -> DataFrame:
    """Per period and status, the messages and their median, 90th and 99th percentile of seconds, from the stored days alone."""
    merged = (_days_of(spark, namespace, table, periods).where("status is not null").groupBy("first_day", "last_day", "status")
              .agg(F.sum("messages").alias("messages"), F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("first_day", "last_day", "status", "messages", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))
