"""Vectorised word hashing for functions that run on Arrow batches inside Spark tasks.

A text's UTF-8 bytes are split and hashed with NumPy over whole blocks of rows, so no
Python object is made per word. Equal words get equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([32, *range(9, 14)])
NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 18

_STEP = 0x5851F42D4C957F2D
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for key, step in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            values = np.full(size, step, np.uint64)
            values[0] = 1
            _powers[key] = np.multiply.accumulate(values)
    return _powers["up"], _powers["down"]


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text; a longer text stands alone."""
    ends = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets of the rows. A null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, ends: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the n + 1 offsets of the rows into them."""
    inside = np.zeros(len(data) + 1, bool)
    if separators == SPACES:
        inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    else:
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside[:-1] = is_word[data]
    begins, stops = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops &= ~inside[1:]
    edges = ends[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges. ``fold_case`` reads A-Z as a-z."""
    up, down = _power_tables(len(data) + 1)
    if fold_case:
        data = data + (data - np.uint8(65) < 26) * np.uint8(32)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the n + 1 offsets of the rows into them."""
    data, ends = text_bytes(texts)
    starts, stops, rows = word_spans(data, ends, separators)
    return hash_spans(data, starts, stops, fold_case), rows


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n consecutive values from each position; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * MIX
        out ^= out >> np.uint64(31)
        out += hashes[k: len(hashes) - n + 1 + k]
    return mix(out)
