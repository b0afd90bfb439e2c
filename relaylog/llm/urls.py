"""URL filtering against a list of hosts and paths.

A blocked Bloom filter of the listed URLs rules out nearly every unlisted one where it is
read. The possible hits go to an exact join with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16
BITS_PER_KEY = 4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z lower-cased; empty without one."""
    rest = F.substring(url, F.locate("://", url) + 3, F.length(url))
    return F.when(F.locate("://", url) > 0, F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)).otherwise("")


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty without ``://``."""
    rest = F.substring(url, F.locate("://", url) + 3, F.length(url))
    return F.when(F.locate("://", url) > 0, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)).otherwise("")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bit = F.pmod(F.hash(key, F.lit(k)), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return bits


def bloom_filter(listed: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row with an array of 64-bit blocks; each listed key sets its bits in one block."""
    used = listed.groupBy(_block(F.col("listed"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("listed"))).alias("bits"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    return (every.join(used, "block", "left").agg(F.array_sort(F.collect_list(
        F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("b")).select("b.bits"))


def url_keys(host: Column, path: Column, max_labels: int, max_depth: int) -> Column:
    """Everything a listed URL could be that covers this one: its host or a parent domain, with
    each leading part of its path that ends in a slash, or the whole path."""
    labels, parts = F.split(host, r"\."), F.split(path, "/", max_depth + 2)
    domains = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - max_labels + 1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(max_depth))),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(
        domains, lambda d: F.transform(F.concat(starts, F.array(path)), lambda p: F.concat(d, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Judge each page's ``url`` by the longest listed URL that covers it.

    ``rules`` has ``listed`` (a host with a path, such as ``example.com/de/``) and ``verdict``.
    An entry covers its host and all subdomains. A path that ends in a slash covers all that
    starts with it; any other path covers itself only. All columns of ``pages`` are kept, with
    ``host``, ``path``, ``rule`` (null if nothing covers the URL) and ``verdict`` (the rule's,
    else ``default``), which replace columns of the same names. A null URL, or one without
    ``://``, has an empty host and path. An empty list leaves the default to every page.

    The filter has a fixed size; a longer list only passes more rows on to the exact join.
    """
    rules = (rules.where("listed is not null and verdict is not null").groupBy("listed")
             .agg(F.max("verdict").alias("verdict")))
    bounds = rules.agg(F.max(F.size(F.split(F.substring_index("listed", "/", 1), r"\."))),
                       F.max(F.size(F.split("listed", "/")))).first()
    urls = pages.where("url is not null").select("url").select("url", host_of(F.col("url")).alias("host"),
                                                               path_of(F.col("url")).alias("path")).where("host <> ''")
    maybe = (urls.select("url", F.explode(url_keys(F.col("host"), F.col("path"), bounds[0] or 1, bounds[1] or 1)).alias("listed"))
             .withColumn("bits", F.element_at(bloom_filter(rules, blocks).scalar(), _block(F.col("listed"), blocks) + 1))
             .where(F.col("bits").bitwiseAND(_mask(F.col("listed"))) == _mask(F.col("listed"))))
    best = (maybe.join(rules, "listed").groupBy("url")
            .agg(F.max(F.struct(F.length("listed"), F.col("listed").alias("rule"), F.col("verdict").alias("verdict"))).alias("best"))
            .select("url", "best.rule", "best.verdict"))
    kept = pages.drop("host", "path", "rule", "verdict")
    return (kept.withColumns({"host": F.coalesce(host_of(F.col("url")), F.lit("")), "path": F.coalesce(path_of(F.col("url")), F.lit(""))})
            .join(best, "url", "left").withColumn("verdict", F.coalesce("verdict", F.lit(default))))
