"""Placement of rows on equal shards by a lookup table.

The table has a prime number of slots. Each shard has its own order of preference over the
slots, and the shards take turns claiming the next free one. All shards get the same number
of slots up to one, and removing a shard moves few of the other shards' rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot. ``size`` must be a prime above the number of shards."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shards must be named once each, and there must be one at least")
    if size <= len(shards) or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    at = [zlib.crc32(f"start:{s}".encode()) % size for s in shards]
    step = [zlib.crc32(f"step:{s}".encode()) % (size - 1) + 1 for s in shards]
    slots = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while slots[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        slots[at[shard]] = shard
    return slots


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """All rows with their ``slot`` and ``shard`` name, found by a hash of ``key``.

    Looking a row up takes constant time in a broadcast table of ``size`` rows, whatever the
    input, and rows are not shuffled. Equal keys go to one shard; null keys share one slot.
    Input columns called ``slot`` or ``shard`` are replaced; an empty table stays empty.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame([(n, shards[s]) for n, s in enumerate(lookup_table(shards, size))],
                                  "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return rows.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")
