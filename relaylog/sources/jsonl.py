"""JSON Lines output: one object per row, every key present, full time precision."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of times in written objects: microsecond precision, no zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_jsonl(df: DataFrame, path: str, compression: str = "none") -> int:
    """Replace the folder ``path`` with ``df`` as JSON Lines; returns the objects written.

    Nulls are written as ``null`` rather than dropped, and times keep six
    fractional digits. An empty ``df`` still replaces earlier files. As every object
    repeats all its keys, files with ``compression`` "gzip" are far smaller.
    """
    obs = Observation(f"objects_{uuid.uuid4().hex}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("timestampFormat", TIME_FORMAT)
        .option("compression", compression)
        .json(path)
    )
    return int(obs.get["rows"])


def write_json_document(df: DataFrame, path: str) -> int:
    """Replace ``path`` with the rows of a small result (such as a one-row report) in one part file."""
    return write_jsonl(df.coalesce(1), path)


def read_jsonl_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read JSON Lines back with every value as the text it was written from."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).json(path)
