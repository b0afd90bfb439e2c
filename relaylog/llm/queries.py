"""The corpus operators applied to whole stored tables.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylog.llm import (
    byte_pairs,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    ranked_search,
    secrets,
    sharding,
    toxicity,
    urls,
    whitening,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = [f"shard-{i:03d}" for i in range(256)]
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to."""
    return near_duplicates.link_documents(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, by the longest rule that covers it."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "listed string, verdict string")
    return urls.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The places and checksums of all documents' pieces in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, root, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled good are the trusted text."""
    return quality.judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels").where("quality = 1"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train(documents, labels.where(f"not ({HELD_OUT})"))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document is stored in."""
    return sharding.place(_table(spark, root, "documents").select("doc_id", "source", "n_chars"), SHARDS)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.report_personal_data(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages."""
    return decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level tokens of every document: their number, a hash of the ids and one of the text decoded from them."""
    encoded = byte_pairs.decode_documents(byte_pairs.encode_documents(_table(spark, root, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight strongest directions, with unit variance."""
    return whitening.whiten(_table(spark, root, "embeddings"))
