"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's feature is its naive Bayes log-count ratio between toxic and clean labelled
texts; a logistic regression over these features gives the probability. A feature counts
once per text, so long texts are not marked for their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from relaylog.llm.storage import store
from relaylog.llm.words import blocks, mix, text_bytes

SIZES = (5, 7)
MAX_LABELLED = 8000
MIN_TEXTS = 3
MIN_RATIO = 1.0
PRIOR_TEXTS = 20.0
FILTER_BITS = 20


@dataclass
class Model:
    """Sorted n-gram keys with their weights, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the keys and text numbers of all n-grams of case-folded UTF-8 bytes.

    A key holds the n-gram itself, so different n-grams never share one.
    """
    data, ends = text_bytes(texts)
    data = (data + (data - np.uint8(65) < 26) * np.uint8(32)).astype(np.uint64)
    for size in SIZES:
        if len(data) < size:
            continue
        keys = np.full(len(data) - size + 1, size << 56, np.uint64)
        for k in range(size):
            keys |= data[k: len(data) - size + 1 + k] << np.uint64(8 * k)
        count = np.maximum(np.diff(ends) - size + 1, 0)
        at = np.repeat(ends[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        yield keys[at], np.repeat(np.arange(len(count)), count)


def distinct_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text numbers and keys of all n-grams, each once per text."""
    found = [(rows, keys) for keys, rows in grams(texts)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, keys = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def count_grams(sample: DataFrame) -> DataFrame:
    """In how many toxic (``hits``) and clean (``rest``) texts each n-gram occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(bool)
            known, hits, rest = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            first = 0
            for part in blocks(batch):
                rows, keys = distinct_grams(part.column("text"))
                keys, column = np.unique(np.concatenate([known, keys]), return_inverse=True)
                old, new, mark = column[:len(known)], column[len(known):], toxic[first + rows]
                total = np.zeros((2, len(keys)), np.int64)
                total[0, old], total[1, old] = hits, rest
                known, hits, rest = keys, total[0] + np.bincount(new[mark], minlength=len(keys)), total[1] + np.bincount(new[~mark], minlength=len(keys))
                first += part.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(hits), pa.array(rest)], ["gram", "hits", "rest"])

    return (sample.mapInArrow(count, "gram long, hits long, rest long").groupBy("gram")
            .agg(F.sum("hits").alias("hits"), F.sum("rest").alias("rest")))


def regress(rows: np.ndarray, column: np.ndarray, ratio: np.ndarray, toxic: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a regularised logistic regression; text ``rows`` hold features ``column``."""
    weights, bias = np.zeros(len(ratio)), float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    slope, square = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):  # Adam on the log loss
        score = np.bincount(rows, (ratio * weights)[column], len(toxic)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic
        change = np.append(ratio * np.bincount(column, error[rows], len(ratio)) + 0.5 * weights, error.sum()) / max(1, len(toxic))
        slope = 0.9 * slope + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ratio * weights, float(bias)


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Texts and labels of up to ``limit`` labelled documents, chosen by a hash of their ids.

    Rows whose label or text is null are left out; a repeated document counts once.
    """
    ids = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")))


def train(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Model:
    """Fit the ratios and the regression on at most ``limit`` labelled documents.

    N-grams are counted by Spark. The driver gets those that tell the labels apart, and which
    texts hold them. Without labelled texts nothing is toxic.
    """
    sample, _ = store(labelled_sample(documents, labels, limit), "toxicity")
    total, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (n_toxic + 0.5) / (total + 1)
    ratio = (F.log((F.col("hits") + PRIOR_TEXTS * rate) / (F.col("rest") + PRIOR_TEXTS * (1 - rate)))
             - float(np.log(rate / (1 - rate))))
    chosen = (count_grams(sample).where(F.col("hits") + F.col("rest") >= MIN_TEXTS).withColumn("ratio", ratio)
              .where(F.abs("ratio") >= MIN_RATIO).select("gram", "ratio").toArrow())
    keys = chosen["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, ratios = keys[order], chosen["ratio"].to_numpy()[order]

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, toxic = batch.column("doc_id").to_numpy(), batch.column("toxic").to_numpy()
            first = 0
            for part in blocks(batch):
                rows, found = distinct_grams(part.column("text"))
                known = np.isin(found, keys)
                held = np.split(np.searchsorted(keys, found[known]), np.searchsorted(rows[known], np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first: first + part.num_rows]), pa.array(toxic[first: first + part.num_rows]),
                     pa.array([h.astype(np.int32) for h in held], pa.list_(pa.int32()))], ["doc_id", "toxic", "held"])
                first += part.num_rows

    texts = sample.mapInArrow(hold, "doc_id long, toxic int, held array<int>").orderBy("doc_id").toArrow()
    if not texts.num_rows:
        return Model(keys, ratios, -10.0)
    held = texts["held"].combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    weights, intercept = regress(np.repeat(np.arange(len(sizes)), sizes), held.flatten().to_numpy(), ratios, texts["toxic"].to_numpy())
    return Model(keys, weights, intercept)


def probabilities(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability of each text being toxic."""
    score = np.full(len(texts), model.intercept)
    shift = np.uint64(64 - FILTER_BITS)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[(mix(model.keys) >> shift).astype(np.int64)] = True
    for keys, rows in grams(texts):
        near = np.flatnonzero(maybe[(mix(keys) >> shift).astype(np.int64)])
        at = np.searchsorted(model.keys, keys[near])
        at[at == len(model.keys)] = 0
        real = model.keys[at] == keys[near] if len(model.keys) else np.zeros(len(near), bool)
        pairs = np.unique(rows[near[real]] * len(model.keys) + at[real])
        if len(pairs):
            score += np.bincount(pairs // len(model.keys), model.weights[pairs % len(model.keys)], len(texts))
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def score_documents(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """All columns of ``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read. A null text is scored as an empty one. Columns of the same names
    are replaced; an empty table stays empty.
    """
    kept = documents.drop("score", "predicted")
    schema = StructType([*kept.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = probabilities(model, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                    [*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, schema)
