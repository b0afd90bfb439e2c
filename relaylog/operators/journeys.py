"""Frequent journeys: sequences of read and unread messages that many contacts go through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.functions.times import read_time

MOST_STEPS = 2**31 - 1


def contact_steps(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per contact number, the labels of the messages it got, in order of their first event.

    A label is the message's type, with `` read`` added if the contact read it. Messages of unknown
    type and events without a time do not count.
    """
    types = messages.where("uuid is not null and message_type is not null").groupBy(F.col("uuid").alias("message_uuid")).agg(F.min("message_type").alias("label"))
    events = (statuses.where("number_id is not null and message_uuid is not null")
              .select("number_id", "message_uuid", "status", read_time("timestamp").alias("ts")).where("ts is not null"))
    steps = events.groupBy("number_id", "message_uuid").agg(F.min("ts").alias("ts"), F.max(F.coalesce(F.col("status") == "read", F.lit(False))).alias("was_read"))
    label = F.concat("label", F.when(F.col("was_read"), " read").otherwise(""))
    ordered = F.array_sort(F.collect_list(F.struct("ts", "message_uuid", label.alias("label"))))
    return steps.join(types, "message_uuid").groupBy("number_id").agg(F.transform(ordered, lambda s: s["label"]).alias("steps"))


def frequent_journeys(messages: DataFrame, statuses: DataFrame, min_share: float) -> DataFrame:
    """Lists of two or more labels that at least ``min_share`` of the contacts have among their steps, in that order.

    Other steps may lie between. Spark's PrefixSpan grows frequent lists step by step over all
    workers, so no list is tried whose beginning is rare. A contact's steps form one row.
    """
    sequences = contact_steps(messages, statuses).select(F.transform("steps", lambda s: F.array(s)).alias("sequence")).persist()
    contacts = sequences.count()
    # The share is checked exactly below; rounding must not lose lists that just reach it.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=MOST_STEPS, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).where("size(sequence) > 1")
    return found.select(F.flatten("sequence").alias("journey"), F.col("freq").alias("contacts"), (F.col("freq") / contacts).alias("share")).where(F.col("share") >= min_share)
