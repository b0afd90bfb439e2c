"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.llm.storage import Workspace, remove, store


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame, purpose: str = "components", workspace: Workspace | None = None) -> DataFrame:
    """The smallest node id that each linked node reaches.

    ``links`` has two long columns, in any order and with repeats. Returns ``node`` and
    ``component`` for every node with a link to another, except the smallest node of each
    component. Each round links every node to the smallest neighbour it knows of, until
    nothing changes. Rounds are written to the checkpoint folder; the last one stays there, in
    the ``workspace`` if one is given.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges, path = store(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), purpose)
    before = _signature(edges)
    while before[0]:
        # Each node and its smaller neighbours go to the smallest of them.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        small = (edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", "least")).distinct())
        # Then each node's larger neighbours go to the smallest node next to it.
        least = small.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        large = small.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        new, new_path = store(large, purpose)
        after = _signature(new)
        remove(edges, path)
        edges, path = new, new_path
        if after == before:
            break
        before = after
    if workspace:
        workspace.made.append((edges, path))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
