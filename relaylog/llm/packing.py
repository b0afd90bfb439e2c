"""Packing of tokenised documents into training sequences by length class.

Piece lengths are sorted into the reciprocal classes of a sequence: class k holds the
lengths that fit k times. Every bin of class k takes exactly k pieces, so a worker fills
its bins without knowing the others'. A document longer than a class allows is cut at the
class limit, which keeps padding low. What is left at the end of a partition, less than
one bin of each class, is laid end to end and cut into full sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.llm.words import blocks, hash_spans, text_bytes, word_spans

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>")
VOCABULARY = "word_bpe_49k.json"
#: A worker keeps the table for its lifetime: 20 bytes for each of 2**20 places.
CACHE_BITS = 20
#: Marks that often end a word and are tokens of their own after a letter or digit.
END_MARKS = b".,!?;:%$&*#"


def part_end_marks(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut up to three closing marks off words that have an ASCII letter or digit before them."""
    if not len(starts):
        return starts, stops
    mark, plain = np.zeros(256, bool), np.zeros(256, bool)
    mark[list(END_MARKS)] = True
    plain[[c for c in range(128) if chr(c).isalnum()]] = True
    cut = stops.copy()
    for _ in range(3):
        cut -= mark[data[cut - 1]] & (cut - 1 > starts)
    cut = cut[(cut < stops) & plain[data[cut - 1]]]
    return np.sort(np.concatenate([starts, cut]), kind="stable"), np.sort(np.concatenate([stops, cut]), kind="stable")


class WordTokenizer:
    """Token ids of whole texts, by tokenising each distinct word once.

    Right for tokenizers that drop white space and never join characters across it. A
    table of fixed size remembers the words seen; a word without a place in it is simply
    tokenised again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.keys = np.zeros(1 << CACHE_BITS, np.uint64)
        self.at = np.zeros(1 << CACHE_BITS, np.int64)
        self.count = np.zeros(1 << CACHE_BITS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _store(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used: self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the n + 1 offsets of the texts."""
        data, ends = text_bytes(texts)
        starts, stops = part_end_marks(data, *word_spans(data, ends)[:2])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        rows = np.searchsorted(starts, ends)
        hashes = hash_spans(data, starts, stops) | np.uint64(1)
        mask = np.uint64(len(self.keys) - 1)
        slot = ((hashes >> np.uint64(1)) & mask).astype(np.int64)
        other = ((hashes >> np.uint64(33)) & mask).astype(np.int64)
        slot = np.where(self.keys[slot] == hashes, slot, other)
        at, count = self.at[slot], self.count[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        kept = self.used
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            places = np.cumsum(sizes) - sizes
            # Words that find a free place come first, so that the others' ids can be dropped again.
            one, two = (new >> np.uint64(1)) & mask, (new >> np.uint64(33)) & mask
            place = np.where(self.keys[one] == 0, one, two).astype(np.int64)
            free = np.flatnonzero(self.keys[place] == 0)
            free = free[np.unique(place[free], return_index=True)[1]]
            rest = np.setdiff1d(np.arange(len(new)), free)
            order = np.concatenate([free, rest])
            places[order] = np.cumsum(sizes[order]) - sizes[order]
            base = self._store(np.fromiter((i for k in order.tolist() for i in found[k]), np.uint32, int(sizes.sum())))
            places += base
            self.keys[place[free]], self.at[place[free]], self.count[place[free]] = new[free], places[free], sizes[free]
            kept = base + int(sizes[free].sum())
            at[missing], count[missing] = places[inverse], sizes[inverse]
        begins = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(at - begins[:-1], count) + np.arange(begins[-1])]
        self.used = kept
        return ids, begins[rows]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_for(path: str) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary file, made once per process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def cut_lengths(length: int, capacity: int, slack: float) -> list[tuple[int, int]]:
    """(piece length, class) of the pieces of a document of ``length`` tokens.

    Full sequences come first. What remains is taken whole when it fills its place in a
    bin up to a share of ``slack``, else it is cut at the limit of the next class.
    """
    pieces = [(capacity, 1)] * (length // capacity)
    length %= capacity
    while length:
        k = capacity // length
        if length * k >= capacity * (1 - slack):
            pieces.append((length, k))
            break
        pieces.append((capacity // (k + 1), k + 1))
        length -= capacity // (k + 1)
    return pieces


def pack(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 1,
         slack: float = 0.02) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``. One row per piece: the document,
    the piece's ``start`` and ``length`` in it, the CRC-32 of its ids (little-endian 32-bit),
    the document's token count, the sequence and offset where the piece lies, and the ``ids``
    themselves. A sequence is the ids of its pieces by offset, which leave no gap. Null and
    empty texts are documents of one token. Repeated rows are packed as often as they occur.
    Other columns are ignored; an empty table gives no rows. Sequence ids are unique over all
    partitions, and nothing is shuffled.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence = tokenizer_for(path), TaskContext.get().partitionId() << 36
        open_bins: dict[int, list] = {}
        cuts: dict[int, list[tuple[int, int]]] = {}

        def closed(pieces: list) -> Iterator[tuple]:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                yield doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, ids
                offset += len(ids)
            sequence += 1

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            ids, ends = tokenizer.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                tokens, start = np.append(ids[a:b], np.uint32(end_id)), 0
                if len(tokens) not in cuts:
                    cuts[len(tokens)] = cut_lengths(len(tokens), capacity, slack)
                for length, k in cuts[len(tokens)]:
                    pieces = open_bins.setdefault(k, [])
                    pieces.append((doc, start, tokens[start: start + length], len(tokens)))
                    start += length
                    if len(pieces) == k:
                        yield from closed(open_bins.pop(k))

        def left_over() -> Iterator[tuple]:
            current, room = [], capacity
            for k in sorted(open_bins):
                for doc, start, ids, total in open_bins[k]:
                    while len(ids):
                        current.append((doc, start, ids[:room], total))
                        taken = len(current[-1][2])
                        ids, start, room = ids[taken:], start + taken, room - taken
                        if not room:
                            yield from closed(current)
                            current, room = [], capacity
            if current:
                yield from closed(current)

        for batch in batches:
            for part in blocks(batch):
                yield table(list(rows(part)))
        yield table(list(left_over()))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        *columns, ids = zip(*rows, strict=True) if rows else [[]] * len(names)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        tokens = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(ends, tokens)], names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(fill, SCHEMA)
