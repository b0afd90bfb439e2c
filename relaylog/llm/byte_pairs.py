"""Byte-level BPE: exact token ids of whole texts in linear time, and back.

An Aho-Corasick automaton finds the longest token at every place of a piece. The encoder
takes the longest tokens from left to right. Two neighbours may only stand together if the
merge rules would leave them so; if not, it takes a shorter token, and steps back where none
is left. A place that led nowhere is never tried again, so the work stays proportional to the
length, and the result is the one that the merges give in order of their ranks.

The automaton takes text, so bytes are mapped to the Latin-1 characters of the same codes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers, other characters and white space are encoded apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for Python's faster ``re`` module, right for texts of these characters only:
#: there, its letters and digits are those of the Unicode categories L and N.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_PLAIN = r"[^\x00-\x1B\x20-\x7F\xC0-\xD6\xD8-\xF6\xF8-\u01BA\u2010-\u2027\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FEF]"
#: How many pieces and neighbours a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Longer pieces are rare, and would make the memory of pieces large.
REMEMBERED_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token in a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        self.split_any = regex.compile(pattern).findall
        self.split_plain = re.compile(PLAIN_SPLIT).findall if pattern == SPLIT_PATTERN else self.split_any
        self.not_plain = re.compile(NOT_PLAIN).search
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.size = {i: len(t) for t, i in ranks.items()}
        self.end = max(self.token) + 1
        # Matches are reported by their last character. In reversed text that is where a token starts.
        self.matches = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.matches.add_word(token[::-1].decode("latin-1"), i)
        self.matches.make_automaton()
        self.shorter = {i: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), None) for t, i in ranks.items()}
        self.together: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        # The two tokens that each token is merged from, found in order of rank.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for i in sorted(self.token):
            token, left = self.token[i], self.shorter[i]
            while left is not None:
                right = ranks.get(token[self.size[left]:])
                if right is not None and left < i and right < i and self._stay_apart(left, right):
                    self.halves[i], self.merged[left, right] = (left, right), i
                    break
                left = self.shorter[left]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two tokens side by side.

        Undoes their merges from the latest to the earliest. If the parts that then meet at the
        border have a merge of a lower rank, that merge would have come first.
        """
        limit = self.end
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            undo_left = left in self.halves and (left > right or right not in self.halves)
            if undo_left:
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Of two equal merges the left one comes first.
                limit, right = right + 1, self.halves[right][0]
            else:
                return True

    def _fit(self, left: int, right: int) -> bool:
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) >= REMEMBERED:
                self.together.clear()
            known = self.together[left, right] = self._stay_apart(left, right)
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece of text."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        length = len(piece)
        longest: list[int | None] = [None] * (length + 1)
        for last, i in self.matches.iter(piece[::-1].decode("latin-1")):
            if longest[length - 1 - last] is None:  # the longest match comes first
                longest[length - 1 - last] = i
        ids: list[int] = []
        at, candidate, dead = 0, longest[0], bytearray(length + 1)
        while at < length:
            before = ids[-1] if ids else None
            while candidate is not None and (dead[at + self.size[candidate]] or (before is not None and not self._fit(before, candidate))):
                candidate = self.shorter[candidate]
            if candidate is not None:
                ids.append(candidate)
                at += self.size[candidate]
                candidate = longest[at]
            else:
                dead[at] = 1
                ids.pop()
                at -= self.size[before]
                candidate = before
        return tuple(ids)

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Strings of special tokens are ordinary text."""
        known = self.pieces
        split = self.split_any if self.not_plain(text) else self.split_plain
        return list(chain.from_iterable([known.get(p) or self._piece(p) for p in split(text)]))


_encoders: dict[tuple[str, str], BytePairs] = {}


def encoder_for(path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The worker's encoder for a vocabulary file, made once per process."""
    if (path, pattern) not in _encoders:
        _encoders[path, pattern] = BytePairs(read_ranks(path), pattern)
    return _encoders[path, pattern]


@cache
def _token_bytes(path: str) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(path).items()}


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _lists(found: list[list[int]]) -> pa.Array:
    ends = np.zeros(len(found) + 1, np.int32)
    np.cumsum([len(ids) for ids in found], out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))))


def encode_documents(documents: DataFrame, vocabulary: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text.

    ``vocabulary`` is a rank file that every worker can read; by default the multilingual one in
    the folder ``TOKENIZER_DIR``. Null and empty texts have no ids. Repeated rows are encoded each,
    other columns are ignored, and an empty table gives no rows.
    """
    path = _vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(path, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [encoder.encode(text) if text else [] for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(found)], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ``ids`` of each row stand for. Null ids have none."""
    path = _vocabulary(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(path).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column("ids").flatten().to_numpy().tolist()
                sizes, texts, at = part.column("ids").value_lengths().to_pylist(), [], 0
                for n in sizes:
                    texts.append(None if n is None else b"".join(map(token, ids[at: at + n])))
                    at += n or 0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop("decoded").schema)
    return encoded.drop("decoded").mapInArrow(decode, f"{fields}, decoded binary")
