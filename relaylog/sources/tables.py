"""Loading the stored feeds with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relaylog.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order and type.

    A missing column becomes a typed null and an extra one is dropped, so the
    output schema never depends on the data.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        sql_type = field.dataType.simpleString()
        if field.name not in current:
            exprs.append(f"CAST(NULL AS {sql_type}) AS {name}")
        elif current[field.name] != field.dataType:
            exprs.append(f"try_cast({name} AS {sql_type}) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None, allow_missing: bool = False) -> DataFrame:
    """Read stored rows into ``schema``. With ``allow_missing`` a path that does not exist is an empty table."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if allow_missing and schema is not None and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return conform_schema(df, schema) if schema is not None else df


def read_messages(spark: SparkSession, root: str, name: str = "messages") -> DataFrame:
    return read_parquet(spark, table_path(root, name), MESSAGE_SCHEMA)


def read_statuses(spark: SparkSession, root: str, name: str = "statuses") -> DataFrame:
    return read_parquet(spark, table_path(root, name), STATUS_SCHEMA)


def read_message_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "message_updates"), MESSAGE_SCHEMA)


def read_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "quality_rules"))
