"""CSV feed reading with declared schemas.

Columns bind by header name, never by position. Every field is read as text
and ids are then cast, so the output schema does not depend on the file. A set
of null tokens (by default the ones a spreadsheet export produces) reads as
null; any other text is kept exactly, spaces, quotes and newlines included.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylog.sources.tables import conform_schema

# Text that reads as null: the empty field and the usual spreadsheet null markers.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _nullify(df: DataFrame, tokens) -> DataFrame:
    return df.select(
        *[F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The feed's files, grouped by their first line. Reads the text once."""
    heads = (spark.read.text(path).where("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.first("value").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files")))
    return [[unquote(f) for f in r["files"]] for r in heads.orderBy("header").collect()]


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType, null_tokens=NULL_TOKENS,
                  allow_missing: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a CSV feed with a header into ``schema``.

    RFC 4180 quoting is understood (doubled quotes, quoted newlines). Quoted
    newlines need ``multi_line``, which makes a file unsplittable; large feeds
    should come as many files and be landed once as Parquet. Files of one feed may
    differ in their columns and the order of these. With ``allow_missing`` a path that does
    not exist yields an empty table with the declared columns.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    try:
        raw = reader.csv(path)
        raw.schema  # resolving the schema surfaces a missing path here
    except AnalysisException as exc:
        if allow_missing and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    layouts = _files_by_header(spark, path) if len(raw.inputFiles()) > 1 else []
    parts = [reader.csv(files) for files in layouts] if len(layouts) > 1 else [raw]
    return reduce(DataFrame.unionAll, [conform_schema(_nullify(part, null_tokens), schema) for part in parts])


def null_text_cells(df: DataFrame) -> F.Column:
    """Number of null cells over the string columns of ``df``, as an aggregate expression."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    total = F.lit(0).cast("bigint")
    for c in strings:
        total = total + F.count_if(F.col(c).isNull())
    return total
