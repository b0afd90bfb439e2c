"""Ranked lexical search: the exact best documents for each of a set of questions.

Documents are searched in groups. Each question term has a posting list per group, and every
list is cut into blocks of similar documents: hyperplanes through the middle of the group
separate them, as many as the list is long for. A block's summary holds, for each term, the
largest share that the term has in the score of any of its documents. What a question can gain
from a block is at most the sum of the summary over its terms, so a block is skipped only if
that sum cannot reach the question's list of best documents. Lists whose terms could not
lift a document there on their own, even all together, are not opened at all.

The lists of best documents grow with each group, so later groups are skipped more often. The
best of all partitions are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylog.llm.words import NOT_WORD, blocks, word_hashes

TOP = 50
ITEMS_AT_ONCE = 512
#: Documents of the first group of a partition, and the most that a group grows to.
FIRST_GROUP, LARGEST_GROUP = 256, 4096
#: A group ends early when its documents hold so many question terms.
GROUP_POSTINGS = 600_000
BLOCK_DOCUMENTS = 16
HYPERPLANES = 10
CELLS_AT_ONCE = 1 << 22
MERGE_PARTS = 256


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of runs given by their first places and lengths."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of elements whose sizes add up to about ``most``; a larger element stands alone."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield slice(at, stop)
        at = stop


class Questions:
    """Questions as sets of word hashes over a common vocabulary."""

    def __init__(self, rows: list[tuple[int, str]]):
        hashes, at = word_hashes(pa.array([t for _, t in rows], pa.string()), NOT_WORD, fold_case=True)
        self.ids = np.unique(np.array([i for i, _ in rows], np.int64))
        self.vocabulary = np.unique(hashes)
        owner = np.repeat(np.searchsorted(self.ids, [i for i, _ in rows]), np.diff(at))
        pairs = np.unique(owner * len(self.vocabulary) + self.codes(hashes))
        self.question, self.term = np.divmod(pairs, max(1, len(self.vocabulary)))
        self.first = np.searchsorted(self.question, np.arange(len(self.ids) + 1))
        self.asks = np.zeros((len(self.ids), len(self.vocabulary)), bool)
        self.asks[self.question, self.term] = True

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary; its size for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary)) if len(self.vocabulary) else at


def count_terms(documents: DataFrame, questions: Questions) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and the documents that hold each vocabulary term."""
    size = len(questions.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in blocks(batch):
                hashes, rows = word_hashes(part.column("text"), NOT_WORD, fold_case=True)
                codes, owner = questions.codes(hashes), np.repeat(np.arange(part.num_rows), np.diff(rows))
                known = codes < size
                seen[:size] += np.bincount(np.unique(owner[known] * size + codes[known]) % size, minlength=size)
                seen[size:] += (np.diff(rows) > 0).sum(), len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["code", "n"])

    rows = documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(size + 2, np.int64)
    seen[rows["code"].to_numpy()] = rows["n"].to_numpy()
    return int(seen[size]), int(seen[size + 1]), seen[:size]


class Best:
    """The highest-scoring documents of each question so far."""

    def __init__(self, questions: Questions, top: int):
        self.questions, self.top = questions, top
        self.question = self.doc = self.score = np.zeros(0, np.int64)
        self.limit = np.ones(len(questions.ids), np.int64)  # a score of 0 never counts

    def add(self, question: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        question, doc, score = (np.concatenate(x) for x in ((self.question, question), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, question))
        question, doc, score = question[order], doc[order], score[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        self.limit[question[rank == self.top - 1]] = score[rank == self.top - 1]
        self.question, self.doc, self.score = (x[rank < self.top] for x in (question, doc, score))


def search_group(best: Best, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, gain: np.ndarray) -> None:
    """Search a group of documents: ``gain`` is what ``term`` adds to the score of ``owner``; rows in order of owners."""
    questions, size = best.questions, len(best.questions.vocabulary)
    row = np.searchsorted(owner, np.arange(len(ids) + 1))
    length = np.diff(row)

    # Lists to open: each question's terms by rising largest gain, from where their sum reaches its limit.
    most = np.zeros(size, np.int64)
    np.maximum.at(most, term, gain)
    order = np.lexsort((most[questions.term], questions.question))
    sums = np.cumsum(most[questions.term][order])
    before = np.concatenate([[0], sums])[questions.first[questions.question]]
    opened = order[(sums - before >= best.limit[questions.question]) & (most[questions.term][order] > 0)]
    opened = opened[np.argsort(questions.term[opened], kind="stable")]
    wanted = np.zeros(size, bool)
    wanted[questions.term[opened]] = True
    postings = np.flatnonzero(wanted[term])
    if not len(postings):
        return

    # Posting lists, and their blocks by the side of each hyperplane that a document lies on.
    planes = np.random.default_rng(0).standard_normal((size, HYPERPLANES)).astype(np.float32)
    place = np.zeros((len(ids), HYPERPLANES), np.float32)
    full = length > 0
    place[full] = np.add.reduceat(planes[term] * gain[:, None].astype(np.float32), row[:-1][full])
    place[full] /= np.sqrt(np.add.reduceat(gain.astype(np.float64) ** 2, row[:-1][full]))[:, None] + 1
    side = (place > np.median(place[full], 0)) @ (1 << np.arange(HYPERPLANES)[::-1])
    cuts = np.ceil(np.log2(np.maximum(1, np.bincount(term[postings], minlength=size) / BLOCK_DOCUMENTS))).astype(np.int64)
    key = (term[postings] << HYPERPLANES) + (side[owner[postings]] >> np.maximum(0, HYPERPLANES - cuts[term[postings]]))
    order = np.argsort(key, kind="stable")
    member, key = owner[postings][order], key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ends, block_term = np.append(starts[1:], len(key)), key[starts] >> HYPERPLANES

    found = [np.zeros(0, np.int64)]
    for part in _slices(np.full(len(starts), size), CELLS_AT_ONCE):
        # Summaries: the largest gain of each term in each block.
        begin, stop = starts[part], ends[part]
        members = member[begin[0]: stop[-1]]
        of_block = np.repeat(np.arange(len(begin)), stop - begin)
        summary = np.zeros(len(begin) * size, np.int64)
        for some in _slices(length[members], CELLS_AT_ONCE):
            entries = _places(row[members[some]], length[members[some]])
            np.maximum.at(summary, np.repeat(of_block[some], length[members[some]]) * size + term[entries], gain[entries])

        # Each question with each block of the lists it opens; a block stays if its bound reaches the limit.
        low, high = np.searchsorted(questions.term[opened], [block_term[part][0], block_term[part][-1] + 1])
        asked = opened[low:high]
        first, last = (np.searchsorted(block_term[part], questions.term[asked], s) for s in ("left", "right"))
        question, block = np.repeat(questions.question[asked], last - first), _places(first, last - first)
        terms = np.diff(questions.first)
        kept = [np.zeros(0, np.int64)]
        for some in _slices(terms[question], CELLS_AT_ONCE):
            q, b = question[some], block[some]
            shares = summary[np.repeat(b, terms[q]) * size + questions.term[_places(questions.first[q], terms[q])]]
            bound = np.add.reduceat(shares, np.cumsum(terms[q]) - terms[q])
            kept.append(np.flatnonzero(bound >= best.limit[q]) + some.start)
        kept = np.concatenate(kept)

        question, block = question[kept], block[kept]
        inside = stop[block] - begin[block]
        found.append(np.unique(np.repeat(question, inside) * len(ids) + member[_places(begin[block], inside)]))

    # The exact scores of the documents in the blocks that are left.
    question, doc = np.divmod(np.unique(np.concatenate(found)), len(ids))
    for some in _slices(length[doc], CELLS_AT_ONCE):
        q, d = question[some], doc[some]
        entries = _places(row[d], length[d])
        shares = np.where(questions.asks[np.repeat(q, length[d]), term[entries]], gain[entries], 0)
        score = np.add.reduceat(shares, np.cumsum(length[d]) - length[d])
        good = score >= best.limit[q]
        best.add(q[good], ids[d[good]], score[good])


def _search_for(documents: DataFrame, questions: Questions, top: int) -> DataFrame:
    """The best documents of each partition: ``item_id``, ``doc_id``, ``score``."""
    n_documents, n_terms, holding = count_terms(documents, questions)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    size = len(questions.vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, target = Best(questions, top), FIRST_GROUP
        ids, owners, terms, gains, waiting, postings = [], [], [], [], 0, 0

        def search_waiting() -> None:
            if waiting:
                search_group(best, *(np.concatenate(x) for x in (ids, owners, terms, gains)))
                for x in (ids, owners, terms, gains):
                    x.clear()

        for batch in batches:
            for part in blocks(batch):
                hashes, rows = word_hashes(part.column("text"), NOT_WORD, fold_case=True)
                codes, lengths = questions.codes(hashes), np.diff(rows)
                owner = np.repeat(np.arange(part.num_rows), lengths)
                known = codes < size
                pairs, times = np.unique(owner[known] * size + codes[known], return_counts=True)
                owner, term = np.divmod(pairs, size)
                scale = 50 + (50 * lengths * n_documents) // max(1, n_terms)
                ids.append(part.column("doc_id").to_numpy())
                owners.append(owner + waiting)
                terms.append(term)
                gains.append(weights[term] * (1_000_000_000 * times // (1000 * times + 20 * scale[owner])))
                waiting, postings = waiting + part.num_rows, postings + len(pairs)
                if waiting >= target or postings >= GROUP_POSTINGS:
                    search_waiting()
                    waiting, postings, target = 0, 0, min(2 * target, LARGEST_GROUP)
        search_waiting()
        yield pa.RecordBatch.from_arrays([pa.array(questions.ids[best.question]), pa.array(best.doc), pa.array(best.score)],
                                         ["item_id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def _keep_best(found: DataFrame, top: int, *parts) -> DataFrame:
    order = Window.partitionBy("item_id", *parts).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for each item, of all documents.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of
    ASCII letters and digits and of any characters beyond ASCII, with A-Z lower-cased. Each
    different term of an item adds its weight, which falls with the number of documents holding
    it, times a share that rises with its occurrences and falls with the document's length; all
    in whole numbers. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by ``doc_id``. Documents with a score of 0 are left out, so an item may have fewer rows
    or none. Null and empty texts match nothing. Repeated documents are ranked each; rows with
    one ``item_id`` are one item with the terms of all; those without one are left out, and so are documents without a ``doc_id``. Other columns are ignored.

    Items are searched for in sets of bounded size, each in one pass over the documents.
    """
    documents = documents.where("doc_id is not null")
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    sets = math.ceil(items.select("item_id").distinct().count() / ITEMS_AT_ONCE)
    passes = []
    for i in range(sets):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == i)
        questions = Questions([(r.item_id, r.text) for r in some.toLocalIterator()])
        if len(questions.vocabulary):
            passes.append(_search_for(documents, questions, top))
    if not passes:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Two steps, so that no task gets the lists of all partitions.
    best = _keep_best(reduce(DataFrame.union, passes), top, F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
    return _keep_best(best.drop("rank"), top).select("item_id", "rank", "doc_id", "score")
