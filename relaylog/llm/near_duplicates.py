"""Near-duplicate documents by an exact Jaccard join over word shingles.

Candidates come from prefix filtering. Sets are handled in bands of similar size. Two sets that
are similar enough have so many shingles in common that one of these is among the rarest few of
both, whatever order of rarity is used. These few are a set's signatures. Unrelated sets with a
common passage rarely share one, as each has enough shingles that are rarer than the passage's.

Sets that share signatures, directly or through others, form a cluster. Within it all sets
of matching size are compared exactly, in blocks of bounded size, and only the links that
connect them leave the task. Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.llm.components import components
from relaylog.llm.storage import Workspace, store
from relaylog.llm.words import blocks, mix, ngram_hashes, word_hashes

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
#: Shingles are counted in this many bins (as a power of two), to tell rare ones from frequent ones.
#: Those in one bin count together. That makes the order of rarity coarser, but loses no link.
BIN_BITS = 22
#: Parts that the bins are dealt to while the counts of all tasks are added up.
BIN_PARTS = 64
#: Parts that the members of a large cluster are dealt to while they are counted.
SALTS = 8
BLOCK_SHINGLES = 600_000
BLOCK_TEXTS = 1500
COLUMNS_AT_ONCE = 1024
#: Shingles whose texts one pass may move in any case, so that small tables take one pass.
PASS_SHINGLES = 20_000_000


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A shorter text is one shingle; an empty one has none."""
    hashes, rows = word_hashes(texts, fold_case=True)
    shingles, sets = ngram_hashes(hashes, words), []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        found = np.sort(shingles[a: b - words + 1]) if b - a >= words else ngram_hashes(hashes[a:b], b - a)[:1] if b > a else hashes[:0]
        new = np.ones(len(found), bool)
        np.not_equal(found[1:], found[:-1], out=new[1:])
        sets.append(found[new])
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A hash of a whole set, for finding equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))]))[0].astype(np.int64))


@cache
def size_bands(percent: int) -> np.ndarray:
    """The first size of each band. Similar sets lie in one band or in two adjacent ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def band_of(size: int, percent: int) -> int:
    return int(np.searchsorted(size_bands(percent), size, "right")) - 1


def bins_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def signatures(shingles: np.ndarray, band: int, percent: int, frequency: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a set among the sets of ``band`` and the band below it: its rarest shingles by ``frequency``."""
    start, end = size_bands(percent)[band: band + 2].tolist()
    if not 2 * (end - 1) * (100 - percent) // (100 + percent):
        return shingles[:0]  # only equal sets are similar
    # The smallest partner here: a set from the band below meets the band's own sets only.
    size = len(shingles)
    partner = start if size < start else -(-size * percent // 100)
    common = -(-percent * (size + partner) // (100 + percent))
    order = slice(None) if frequency is None else np.argsort(frequency[bins_of(shingles)], kind="stable")
    return mix(shingles[order][:max(0, size - common + 1)] ^ mix(np.array([band], np.uint64)))


def shingle_frequency(documents: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each bin are in all documents, on a logarithmic scale of one byte."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BIN_BITS, np.uint32)
        for batch in batches:
            for part in blocks(batch):
                for found in shingle_sets(part.column("text"), words):
                    np.add.at(counts, bins_of(found), 1)
        if counts.any():
            parts = np.minimum(counts, 255).astype(np.uint8).reshape(BIN_PARTS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(BIN_PARTS)), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
        scaled = [np.minimum(8 * np.log2(1 + t), 255).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(scaled, pa.binary())], ["part", "counts"])

    schema, frequency = "part long, counts binary", np.zeros((BIN_PARTS, (1 << BIN_BITS) // BIN_PARTS), np.uint8)
    for r in documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        frequency[r.part] = np.frombuffer(r.counts, np.uint8)
    return frequency.reshape(-1)


def _links_within(sets: list, native: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block are similar. At least one of a pair must be native to the band. A block
    made of two sides, -1 and 1, compares across them only; otherwise all sides are 0."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    used, place = shared[column], (np.cumsum(shared) - 1).astype(np.int32)
    owner, column = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    # Only pairs that may link are counted: across two sides, or all of one block.
    one, other = (np.flatnonzero(side < 0), np.flatnonzero(side > 0)) if side.any() else (slice(None), slice(None))
    common = np.zeros((len(sizes[one]), len(sizes[other])), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(shared.sum()) - first)), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds[one] @ holds[other].T
    links = np.zeros((len(sets), len(sets)), bool)
    for i, row in zip(np.arange(len(sets))[one], common, strict=True):
        links[i, other] = ((100 + percent) * row.astype(np.int64) >= percent * (sizes[i] + sizes[other])) & (native[i] | native[other])
    links |= links.T
    np.fill_diagonal(links, False)
    return links


def compare_blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each block; rows of a block follow one another."""
    waiting: list[tuple] = []

    def compared() -> tuple[list, list, list]:
        if len(waiting) < 2:
            return [], [], []
        _, ids, copies, native, side, sets = zip(*waiting, strict=True)
        links = _links_within(list(sets), np.array(native), np.array(side), percent)
        linked = np.flatnonzero(links.any(1))
        ids, copies = np.array(ids), np.array(copies)
        root = ids.copy()
        while True:  # the smallest id over all links, until nothing changes; row by row, as a matrix of ids would be large
            least = root.copy()
            for i in linked:
                least[i] = min(root[i], root[links[i]].min())
            if (least == root).all():
                break
            root = least
        return ids[linked].tolist(), root[linked].tolist(), [int(copies[links[i]].sum()) for i in linked]

    for batch in batches:
        out: tuple[list, list, list] = ([], [], [])
        for part in blocks(batch):
            sets = shingle_sets(part.column("text"), words)
            columns = [part.column(c).to_pylist() for c in ("block", "node", "copies", "native", "side", "set_key")]
            for block, node, copies, native, side, key, found in zip(*columns, sets, strict=True):
                if waiting and waiting[0][0] != block:
                    for old, new in zip(out, compared(), strict=True):
                        old.extend(new)
                    waiting.clear()
                if set_key(found) == key:
                    waiting.append((block, node, copies, native, side, found))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["node", "root", "links"])
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compared()], ["node", "root", "links"])


def link_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable by links, itself included) and ``n_links`` (to other documents). Words are
    runs of anything but ASCII white space, with A-Z lower-cased. Null and empty texts have no
    shingles and link with nothing. Other columns are ignored; an empty table gives no rows.

    Repeated rows link with each other. Rows that share a ``doc_id`` count as one document where
    components are named.

    A cluster larger than one block is compared block against block, so no task holds more than
    two blocks, however many documents resemble each other. The comparisons are made in passes
    that each need about as much disk as the documents.
    """
    documents, workspace = documents.select("doc_id", "text"), Workspace()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_key"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within the partition are signed once
        for batch in batches:
            for part in blocks(batch):
                values, keys = [np.zeros(0, np.uint64)], []
                for found in shingle_sets(part.column("text"), words):
                    if len(found) and (key := set_key(found)) not in seen:
                        seen.add(key)
                        band = band_of(len(found), percent)
                        both = np.concatenate([signatures(found, b, percent, frequency) for b in (band, band + 1)])
                        values.append(both)
                        keys.append((key, len(both)))
                owners = np.repeat(np.array([k for k, _ in keys], np.int64), [n for _, n in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(owners)], ["signature", "set_key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_key = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            signature, key = (batch.column(c).to_numpy() for c in ("signature", "set_key"))
            new = np.ones(len(key), bool)
            new[1:] = signature[1:] != signature[:-1]
            new[0] = last is None or signature[0] != last
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first = np.where(start < 0, first_key, key[start])
            last, first_key = signature[-1], int(first[-1])
            pairs = np.unique(np.stack([key, first])[:, key != first], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    frequency = shingle_frequency(documents, words)
    described = workspace.store(documents.mapInArrow(describe, "doc_id long, n_shingles long, set_key long"), "near-duplicates")
    sets = described.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    shared = (documents.mapInArrow(sign, "signature long, set_key long").repartition("signature")
              .sortWithinPartitions("signature", "set_key").mapInArrow(meet, "a long, b long"))
    clusters = components(shared, "near-duplicate-candidates", workspace)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("set_key", "cluster")

    # A set is native to its own band and a smaller partner in the next one.
    starts = F.array(*(F.lit(int(s)) for s in size_bands(percent)))
    band = F.size(F.filter(starts, lambda s: s <= F.col("size")))
    members = (clusters.join(sets, "set_key").withColumn("native", F.explode(F.array(F.lit(True), F.lit(False))))
               .withColumn("band", F.when(F.col("native"), band).otherwise(band + 1))
               .withColumn("salt", F.pmod(F.xxhash64("set_key"), F.lit(SALTS))))
    groups = (members.groupBy("cluster", "band").agg(F.count("*").alias("n"), F.max("native").alias("any_native"), F.sum("size").alias("total"))
              .where("n > 1 and any_native").select("cluster", "band", F.ceil(F.greatest(
                  F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_TEXTS)).cast("int").alias("n_blocks"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    own = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    placed = workspace.store(
        members.join(groups, ["cluster", "band", "salt"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("node", "set_key", "copies", "native", "size", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                F.xxhash64("cluster", "band", F.least("own", "other"), F.greatest("own", "other")).alias("block")), "near-duplicate-blocks")

    # A text of a large cluster goes to many blocks. They are compared in as many passes as it takes for
    # each to move about as much text as there is, so the disk needed follows the documents.
    moved, stored = (t.agg(F.sum(c)).first()[0] or 1 for t, c in ((placed, "size"), (described, "n_shingles")))
    passes, links = -(-moved // max(stored, PASS_SHINGLES)), None
    for i in range(passes):
        now = placed.where(F.pmod("block", F.lit(passes)) == i).drop("size")
        # Texts meet their blocks in sorted order: the number of members has no bound. A repeated row goes there once.
        texts = (documents.withColumnRenamed("doc_id", "node").join(now.hint("merge"), "node")
                 .withColumn("copy", F.xxhash64("text")).dropDuplicates(["node", "block", "set_key", "copy"]))
        found = workspace.store(
            texts.repartition("block").sortWithinPartitions("block", "node")
            .mapInArrow(lambda b: compare_blocks(b, words, percent), "node long, root long, links long"), "near-duplicate-links")
        links = links.union(found) if links else found
    joined = components(links.select("node", "root"), "near-duplicate-components", workspace)
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (sets.join(joined, "node", "left").join(counted, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    result, _ = store(described.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "near-duplicate-links")
    workspace.clear()
    return result
