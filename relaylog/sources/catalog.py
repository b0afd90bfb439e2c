"""Catalog tables: namespaces, replace and append writes.

Writes name the mode in the job's own words: ``replace`` or ``append``. Any
other mode is rejected before anything is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_MODES = ("replace", "append")
#: Message and status uuids are long hexadecimal texts, which Parquet's default codec hardly shortens.
COMPRESSION = "zstd"
#: Parts of a table that is stored by key. For 100 TB, choose so many that a part fits into an executor's memory.
BUCKETS = 64


def check_mode(mode: str) -> None:
    """Raise ``ValueError`` for an unknown write mode."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use 'replace' or 'append'")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def write_table(df: DataFrame, namespace: str, table: str, mode: str = "replace", key: str | None = None) -> int:
    """Write ``df`` as a catalog table and return the number of rows written.

    A replaced table gets a fresh folder, and the catalog is pointed at it once all rows are
    there. So ``df`` may read the table it replaces, a write that fails leaves the old rows, and
    files of a killed write are never in the way. Only a change of columns takes two catalog
    steps. The row count is observed during the write itself, so the data is scanned once.

    With a ``key``, rows are stored in buckets by that column, so that later aggregates and joins
    by it move none of them. Each write to such a table must name the same key.
    """
    check_mode(mode)
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    rows = (df.repartition(BUCKETS, key) if key else df).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.bucketBy(BUCKETS, key) if key else rows.write
    writer = writer.format("parquet").option("compression", COMPRESSION)
    version = f"{table}__{uuid.uuid4().hex}"
    folder = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{version}"
    if mode == "append" and table_exists(spark, namespace, table):
        spark.catalog.refreshTable(qualified(namespace, table))
        writer.mode("append").saveAsTable(qualified(namespace, table))
    elif key:  # Spark writes buckets to tables only, so the new version is a table of its own at first
        writer.option("path", folder).saveAsTable(qualified(namespace, version))
        _point_to(spark, namespace, table, folder, df.schema, version)
    else:
        writer.save(folder)
        _point_to(spark, namespace, table, folder, df.schema)
    return int(obs.get["rows"])


# The folders that this process wrote for each table, the current one last.
_written: dict[tuple[str, str], list[str]] = {}
#: Replaced versions of a table whose files stay, for readers that began before a replace.
KEPT_VERSIONS = 2


def _point_to(spark: SparkSession, namespace: str, table: str, folder: str, schema: StructType, version: str | None = None) -> None:
    """Make ``folder`` the table's content, and remove versions older than the last two if this process wrote them.

    ``version`` names a table that holds the folder already and gives way to ``table``.
    """
    columns = [(f.name, f.dataType) for f in schema]
    name = qualified(namespace, table)
    if table_exists(spark, namespace, table) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        if version:
            spark.sql(f"DROP TABLE {qualified(namespace, version)}")
    elif version:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {qualified(namespace, version)} RENAME TO {name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema, compression=COMPRESSION)
    folders = _written.setdefault((namespace, table), [])
    folders.append(folder)
    while len(folders) > KEPT_VERSIONS + 1:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The table's current rows; another session, such as a stream's, may have replaced them."""
    spark.catalog.refreshTable(qualified(namespace, table))
    return spark.table(qualified(namespace, table))


@dataclass
class WriteResult:
    table_name: str
    ok: bool
    rows: int | None
    error: str | None


def publish(results: dict[str, DataFrame], namespace: str, mode: str = "replace") -> list[WriteResult]:
    """Write several named tables; a failing table is reported and the rest still written."""
    check_mode(mode)
    out = []
    for name, df in results.items():
        try:
            rows = write_table(df, namespace, name, mode)
            out.append(WriteResult(name, True, rows, None))
        except Exception as exc:  # a failed table must not stop the others
            out.append(WriteResult(name, False, None, f"{type(exc).__name__}: {exc}"))
    return out


def results_frame(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """The per-table outcome of ``publish`` as a small DataFrame."""
    return spark.createDataFrame(
        [(r.table_name, r.ok, r.rows, r.error) for r in results],
        "table_name string, ok boolean, rows bigint, error string",
    )
