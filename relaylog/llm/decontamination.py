"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages are weighted by how rare their words are over the whole corpus. They are dealt
into groups, and a randomised singular value decomposition, summed over Spark's partitions, gives
each group a latent space with as many dimensions as the group has passages. So every passage lies
in its space in full, whatever the size of the benchmark. Windows of every document that come
close to a passage there are candidates. Long passages are sought in overlapping parts of a window's
length. The longest common subsequence with the whole passage decides, and a lower share is enough if the passage's
end, where a question has its answer, is there too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.llm.words import NOT_WORD, blocks, word_hashes

WINDOW = 32
STEP = 8
#: Dimensions of a latent space, and the most passages (or parts of long ones) that share one.
DIMENSIONS = 256
POWER_ROUNDS = 2
MIN_COSINE = 0.35
WINDOWS_AT_ONCE = 256
#: Characters of benchmark text that are searched for at once. A larger benchmark takes several searches.
MAX_CHARACTERS = 1_000_000
MIN_SHARED = 0.6
MIN_SHARED_WITH_ANSWER = 0.4
MIN_ANSWER = 0.8


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, by one integer operation per element of ``b``."""
    places: dict = defaultdict(int)
    for i, x in enumerate(a):
        places[x] |= 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        hit = free & places.get(x, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def cut(words: int) -> list[tuple[int, int]]:
    """Where to cut a passage for the search. Up to two windows long, it stays whole."""
    if words <= 2 * WINDOW:
        return [(0, words)]
    return [(a, min(a + WINDOW, words)) for a in range(0, words - WINDOW // 2, WINDOW // 2)]


class Passages:
    """Benchmark passages as word hashes, with their vocabulary."""

    def __init__(self, rows: list[tuple[int, str]]):
        hashes, at = word_hashes(pa.array([t for _, t in rows], pa.string()), NOT_WORD, fold_case=True)
        kept = [i for i in range(len(rows)) if at[i + 1] > at[i]]
        self.ids = [rows[i][0] for i in kept]
        self.words = [hashes[at[i]: at[i + 1]] for i in kept]
        self.vocabulary = np.unique(hashes)
        #: Each part to search for, as its passage and words, and the latent space of each distinct part.
        self.parts = [(i, w[a:b]) for i, w in enumerate(self.words) for a, b in cut(len(w))]
        self.space_of: dict[bytes, int] = {}
        for _, part in self.parts:
            self.space_of.setdefault(part.tobytes(), len(self.space_of) // DIMENSIONS)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary; its size for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))


def word_weights(documents: DataFrame, passages: Passages) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all documents; last, that of an unseen word."""
    size = len(passages.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in blocks(batch):
                hashes, rows = word_hashes(part.column("text"), NOT_WORD, fold_case=True)
                codes = passages.codes(hashes)
                owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
                seen[:size] += np.bincount(np.unique((owner * (size + 1) + codes)[codes < size]) % (size + 1), minlength=size)
                seen[size] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["code", "n"])

    rows = documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(size + 1)
    seen[rows["code"].to_numpy()] = rows["n"].to_numpy()
    total, seen[size] = seen[size], 0
    return np.log((total + 2) / (seen + 1))


class LatentSpace:
    """The span of a group of weighted passages: an orthonormal basis over the words that they use."""

    def __init__(self, codes: list[np.ndarray], weights: np.ndarray, rng: np.random.Generator):
        self.words = np.unique(np.concatenate(codes))
        self.row = np.full(len(weights), len(self.words), np.int32)  # words of no passage get the last row, which is zero
        self.row[self.words] = np.arange(len(self.words))
        self.basis = rng.standard_normal((len(self.words), min(len(codes), len(self.words))))

    def prepare(self, codes: list[np.ndarray], weights: np.ndarray) -> None:
        """Place words and passages in the space, once its basis is found."""
        self.place = np.vstack([self.basis * weights[self.words, None], np.zeros(self.basis.shape[1])]).astype(np.float32)
        self.targets = np.stack([self.place[self.row[c]].sum(0) / max(1e-9, np.linalg.norm(weights[c])) for c in codes]).T

    def near(self, codes: np.ndarray, squares: np.ndarray, start: np.ndarray, stop: np.ndarray, norm: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Each window with each passage near it, and their cosine."""
        row = self.row[codes]
        known = np.concatenate([[0], np.cumsum(np.where(row < len(self.words), squares, 0))])
        # A window with little weight in the passages' words lies far from all of them.
        windows = np.flatnonzero(known[stop] - known[start] >= MIN_COSINE**2 * norm)
        for some in np.split(windows, range(WINDOWS_AT_ONCE, len(windows), WINDOWS_AT_ONCE)):
            at = start[some, None] + np.arange(WINDOW)
            words = np.where(at < stop[some, None], row[np.minimum(at, len(row) - 1)], len(self.words))
            cosines = (self.place[words].sum(1) @ self.targets) / np.sqrt(norm[some])[:, None]
            for w, passage in zip(*np.nonzero(cosines >= MIN_COSINE), strict=True):
                yield int(some[w]), int(passage), float(cosines[w, passage])


def latent_spaces(benchmark: DataFrame, passages: Passages, weights: np.ndarray) -> list[tuple[LatentSpace, list[int]]]:
    """The latent spaces of all passages, each with the passages that its targets stand for."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
    for passage, part in passages.parts:
        groups[passages.space_of[part.tobytes()]].append((passage, passages.codes(part)))
    rng = np.random.default_rng(0)
    # Equal parts of several passages count once for the size of their space.
    spaces = [LatentSpace(list({c.tobytes(): c for _, c in groups[g]}.values()), weights, rng) for g in range(len(groups))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes, at = word_hashes(batch.column("text"), NOT_WORD, fold_case=True)
            for part in (hashes[x + a: x + b] for x, y in zip(at[:-1], at[1:], strict=True) if y > x for a, b in cut(y - x)):
                g, codes = passages.space_of[part.tobytes()], passages.codes(part)
                rows, weighted = spaces[g].row[codes], weights[codes] / max(1e-9, np.linalg.norm(weights[codes]))
                total = totals.setdefault(g, np.zeros_like(spaces[g].basis))
                np.add.at(total, rows, weighted[:, None] * (weighted @ spaces[g].basis[rows]))
        for g, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([g]), pa.array([total.tobytes()])], ["space", "sums"])

    for _ in range(1 + POWER_ROUNDS):
        totals = [np.zeros_like(s.basis) for s in spaces]
        for r in benchmark.select("text").mapInArrow(sums, "space long, sums binary").toLocalIterator():
            totals[r.space] += np.frombuffer(r.sums).reshape(totals[r.space].shape)
        for space, total in zip(spaces, totals, strict=True):
            space.basis = np.linalg.qr(total)[0]
    for g, space in enumerate(spaces):
        space.prepare([c for _, c in groups[g]], weights)
    return [(space, [i for i, _ in groups[g]]) for g, space in enumerate(spaces)]


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark passage, whole or reworded.

    One row per (document, passage): ``doc_id``, ``item_id``, ``start_word`` (the window's first
    word), ``cosine`` (to the passage or a part of it) and ``shared``, the share of the passage's words that stand there in order.
    All windows of all whole texts are searched. Driver and tasks hold ``MAX_CHARACTERS`` of benchmark
    text at a time; a larger benchmark is searched for in several passes over the documents, which never
    go through the driver. Null and empty texts, on either side, match nothing; a repeated document gives
    repeated rows; other columns are ignored.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // MAX_CHARACTERS)
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes)))
    return reduce(DataFrame.union, (_find(documents, benchmark.where(share == i)) for i in range(max(1, passes))))


def _find(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    schema = "doc_id long, item_id long, start_word long, cosine double, shared double"
    passages = Passages([(r.item_id, r.text) for r in benchmark.orderBy("item_id", "text").toLocalIterator()])
    if not passages.ids:
        return documents.sparkSession.createDataFrame([], schema)
    weights = word_weights(documents, passages)
    spaces = latent_spaces(benchmark, passages, weights)
    words = [w.tolist() for w in passages.words]

    def confirm(item: int, around: list) -> float | None:
        passage = words[item]
        shared = common_subsequence(passage, around) / len(passage)
        if shared >= MIN_SHARED:
            return shared
        answer = passage[-max(3, len(passage) // 4):]
        if shared >= MIN_SHARED_WITH_ANSWER and common_subsequence(answer, around) >= MIN_ANSWER * len(answer):
            return shared
        return None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, tuple] = {}
            ids = batch.column("doc_id").to_pylist()
            first_row = 0
            for part in blocks(batch):
                hashes, rows = word_hashes(part.column("text"), NOT_WORD, fold_case=True)
                codes = passages.codes(hashes)
                count = np.where(np.diff(rows) > 0, np.maximum(np.diff(rows) - WINDOW + STEP - 1, 0) // STEP + 1, 0)
                owner = np.repeat(np.arange(len(count)), count)
                start = rows[owner] + STEP * (np.arange(len(owner)) - (np.cumsum(count) - count)[owner])
                stop = np.minimum(start + WINDOW, rows[owner + 1])
                squares = weights[codes] ** 2
                total = np.concatenate([[0], np.cumsum(squares)])
                norm = np.maximum(total[stop] - total[start], 1e-9)
                candidates = ((w, items[at], cosine) for space, items in spaces for w, at, cosine in space.near(codes, squares, start, stop, norm))
                for w, item, cosine in candidates:
                    row, margin = int(owner[w]), len(words[item])
                    key = (first_row + row, item)
                    if key in found and cosine <= found[key][1]:
                        continue
                    around = hashes[max(rows[row], start[w] - margin): min(rows[row + 1], stop[w] + margin)].tolist()
                    if (shared := confirm(item, around)) is not None:
                        found[key] = (int(start[w] - rows[row]), cosine, shared)
                first_row += part.num_rows
            out = [(ids[row], passages.ids[item], *rest) for (row, item), rest in found.items()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item_id", "start_word", "cosine", "shared"])

    return documents.select("doc_id", "text").mapInArrow(search, schema)
