"""Quality rules: exact counts per text, and a likelihood ratio between trusted and raw text.

Hashed character n-grams of the trusted documents and of the whole corpus give two
multinomials. A text's score is the mean log ratio of its n-grams under the two, so it does
not depend on length, and every document is judged by the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylog.llm.words import blocks, hash_spans, mix, ngram_hashes, text_bytes, word_spans

GRAM = 3
BUCKET_BITS = 16
SYMBOLS = b"#*$%&|<>"
MAX_TRUSTED = 20_000
MIN_WORDS = 50
MIN_SCORE = -0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The hash bucket of the n-gram that starts at each byte but the last ones."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64)
    packed = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        packed |= data[k: len(data) - GRAM + 1 + k].astype(np.uint64) << np.uint64(8 * k)
    return (mix(packed) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def gram_places(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams each text has, and their first bytes in the joined texts."""
    count = np.maximum(np.diff(ends) - GRAM + 1, 0)
    return count, np.repeat(ends[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())


def log_ratios(documents: DataFrame, trusted_ids: DataFrame, limit: int = MAX_TRUSTED) -> np.ndarray:
    """Per bucket, the log ratio of its share in trusted texts to its share in all texts.

    The raw counts cover every document. The trusted ones are fitted on up to ``limit`` labelled
    documents, chosen by a hash of their ids; so few ids can be broadcast, and texts are not
    shuffled. One number per bucket reaches the driver, at any input size.
    """
    chosen = (trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
              .withColumn("trusted", F.lit(True)))
    marked = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in blocks(batch):
                data, ends = text_bytes(part.column("text"))
                sizes, places = gram_places(ends)
                buckets = gram_buckets(data)[places]
                mark = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), sizes)
                raw += np.bincount(buckets, minlength=len(raw))
                trusted += np.bincount(buckets[mark], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(trusted[seen])],
                                         ["bucket", "raw", "trusted"])

    totals = (marked.mapInArrow(count, "bucket long, raw long, trusted long").groupBy("bucket")
              .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow())
    raw, trusted = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    raw[totals["bucket"].to_numpy()] += totals["raw"].to_numpy()
    trusted[totals["bucket"].to_numpy()] += totals["trusted"].to_numpy()
    if trusted.sum() == len(trusted):  # nothing is trusted, so nothing tells texts apart
        return np.zeros(len(raw))
    # Trusted counts lean on the raw distribution where they are few.
    share = raw / raw.sum()
    return np.log((trusted - 1 + 100 * share * 100) / (trusted.sum() - len(trusted) + 100 * 100) / share)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The exact counts of each text, by name as in ``COUNTS``."""
    data, ends = text_bytes(texts)
    starts, stops, rows = word_spans(data, ends)
    hashes = hash_spans(data, starts, stops)
    n_words = np.diff(rows)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[ends[1:]] - sums[ends[:-1]]

    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    space = (data == 32) | (data - np.uint8(9) < 5)
    windows = ngram_hashes(hashes, 3)
    count = np.maximum(n_words - 2, 0)
    at = np.repeat(rows[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    text = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((windows[at], text))
    same = (windows[at[order]][1:] == windows[at[order]][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True
    sums = np.concatenate([[0], np.cumsum(covered)])

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    flat = lines.flatten().dictionary_encode()
    bounds = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(flat.dictionary), ""))
    codes = flat.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[has_word[codes]] if len(codes) else np.zeros(0, np.int64)
    codes = codes[has_word[codes]] if len(codes) else codes
    distinct = np.unique(owner * (len(flat.dictionary) + 1) + codes) // (len(flat.dictionary) + 1)
    n_dup = np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))
    return {"n_words": n_words, "word_chars": per_text(((data & 0xC0) != 0x80) & ~space), "n_symbols": per_text(symbol[data]),
            "n_dup_lines": n_dup, "n_repeat_words": sums[rows[1:]] - sums[rows[:-1]]}


def judge_documents(documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Judge every whole text by fixed rules and by the likelihood ratio.

    Returns ``doc_id``, the exact counts, ``base_failed`` (fewer than 50 words, or over half
    of the words in repeated three-word windows), ``kept`` and ``log_ratio``, the mean log ratio
    per n-gram. A document is kept if it passes the fixed rules and its ratio is at least
    ``min_score``. Null and empty texts have zero counts and fail. Repeated rows are judged
    each; other columns are ignored; an empty table gives no rows.
    """
    ratios = log_ratios(documents, trusted_ids)
    schema = ("doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
              + ", base_failed boolean, kept boolean, log_ratio double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = text_counts(part.column("text"))
                data, ends = text_bytes(part.column("text"))
                sizes, places = gram_places(ends)
                sums = np.concatenate([[0.0], np.cumsum(ratios[gram_buckets(data)[places]])])
                last = np.cumsum(sizes)
                score = (sums[last] - sums[last - sizes]) / np.maximum(sizes, 1)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS),
                     pa.array(failed), pa.array(~failed & (score >= min_score)), pa.array(score)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "log_ratio"])

    return documents.select("doc_id", "text").mapInArrow(judge, schema)
