"""Table maintenance: decide, compact and cluster.

* ``maintain_tables``: in many tables, rewrite the partitions that have gathered small files,
  each sorted by symbol and time (see ``marketlake.plans.partitions``); one failure does not
  stop the rest, and each table yields one status row.
* ``compact``: rewrite a whole table into fewer, larger files, same rows and partitioning (at
  most ``target_files`` per partition when given).
* ``cluster``: rewrite a whole table with rows range-partitioned and sorted by a column, so
  each value's rows sit in few files and Parquet min/max statistics skip the rest.

Every rewrite completes the new table beside the old one, then swaps the two by renaming
(see ``marketlake.sources.fs``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.partitions import MIN_FILES, compact_small_partitions, partitions
from marketlake.plans.silver import EVENT_PARTITIONS, METRIC_PARTITIONS, SILVER_TABLES, build_all_silver
from marketlake.session import prepare, run_folder
from marketlake.sources.fs import (
    path_exists, rebalance_layout, replace_table, spread_layout, table_bytes,
)
from marketlake.sources.tables import read_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
TIMES = ("event_timestamp", "window_start", "event_time")     # the first of them follows the clustering column

STATUS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("files_before", T.LongType()),
    T.StructField("files_after", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("message", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    path: str
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = "stock_symbol"


def data_files(spark: SparkSession, path: str) -> int:
    """Number of data files of the table's current snapshot."""
    return len(spark.read.parquet(path).inputFiles())


def compact(spark: SparkSession, path: str, partition_by: list[str] | None = None,
            target_files: int | None = None) -> dict:
    """Rewrite the table into fewer, larger files, keeping its partitioning.

    With ``target_files``, each partition gets at most that many files (one
    writer task per file).  Without it, adaptive execution sizes the files,
    splitting hot partitions and merging small ones.
    """
    partition_by = list(partition_by or [])
    before = data_files(spark, path)
    df = spark.read.parquet(path)
    layout = spread_layout(partition_by, target_files) if target_files else rebalance_layout(partition_by)
    replace_table(spark, df, path, partition_by, layout)
    return {"files_before": before, "files_after": data_files(spark, path)}


def cluster_layout(partition_by: list[str], by: str, files: int):
    """Range-partition on (partition columns, ``by``, event time) into ``files`` writer tasks
    and sort within each, so each value of ``by`` spans few files.  The time lets a frequent
    value be dealt to several tasks."""
    def layout(df: DataFrame) -> DataFrame:
        keys = [*partition_by, by, *[c for c in TIMES if c in df.columns][:1]]
        return df.repartitionByRange(files, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return layout


def cluster(spark: SparkSession, path: str, by: str = "stock_symbol", partition_by: list[str] | None = None,
            files: int | None = None) -> dict:
    """Rewrite the table range-partitioned and sorted by ``by`` within each partition.

    Without ``files``, one writer task per table partition (at least one) keeps
    the file count near the partition count.
    """
    partition_by = list(partition_by or [])
    before = data_files(spark, path)
    df = spark.read.parquet(path)
    n = files or clustered_file_count(spark, path, partition_by)
    layout = cluster_layout(partition_by, by, n)
    replace_table(spark, df, path, partition_by, layout)
    return {"files_before": before, "files_after": data_files(spark, path)}


def partition_count(df: DataFrame, partition_by: list[str]) -> int:
    """Distinct partition values of a table (answered from the file listing)."""
    if not partition_by:
        return 1
    return max(1, df.select(*partition_by).distinct().count())


def clustered_file_count(spark: SparkSession, path: str, partition_by: list[str],
                         target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Writer tasks for a clustered rewrite: one per target-size slice of the
    data, and at least one per partition value."""
    df = spark.read.parquet(path)
    by_size = -(-table_bytes(spark, path) // target_file_bytes)
    return max(1, partition_count(df, partition_by), by_size)


def maintain_table(spark: SparkSession, spec: TableSpec, min_files: int = MIN_FILES) -> tuple:
    """Rewrite one table's partitions that have gathered small files; returns its status row."""
    try:
        if not path_exists(spark, spec.path):
            return (spec.path, "failed", None, None, None, "table does not exist")
        cluster_by = [spec.cluster_by, *TIMES] if spec.cluster_by else []
        done = compact_small_partitions(spark, spec.path, cluster_by, min_files).agg(
            F.sum("files_before"), F.sum("files_after"), F.count_if("rewritten"), F.max("error")).first()
        before, after, rewritten, error = done
        status = "failed" if error else "rewritten" if rewritten else "skipped"
        rows = spark.read.parquet(spec.path).count() if rewritten else None
        return (spec.path, status, before, after, rows, error)
    except Exception as exc:  # one table's failure must not stop the others
        return (spec.path, "failed", None, None, None, f"{type(exc).__name__}: {exc}")


def maintain_tables(spark: SparkSession, specs: list[TableSpec], min_files: int = MIN_FILES) -> DataFrame:
    """Maintain tables in turn; one status row each."""
    return spark.createDataFrame([maintain_table(spark, s, min_files) for s in specs], STATUS_SCHEMA)


def silver_table_specs(root: str) -> list[TableSpec]:
    """The seven silver tables written by the silver jobs."""
    specs = []
    for table in SILVER_TABLES:
        parts = EVENT_PARTITIONS if table.endswith("_events") else METRIC_PARTITIONS
        specs.append(TableSpec(f"{root}/{table}", tuple(parts), "stock_symbol"))
    return specs


def _built_silver(spark: SparkSession, root: str) -> str:
    prepare(spark)
    out = run_folder(spark, "silver_tables")
    build_all_silver(spark, read_table(spark, root, "tick_bronze"), read_table(spark, root, "trade_bronze"), out)
    return out


def needs_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver tables from bronze, then tell for each how many partitions have
    gathered enough small files (five or more) to be rewritten."""
    out = _built_silver(spark, root)
    rows = []
    for table in SILVER_TABLES:
        found = partitions(spark, f"{out}/{table}")
        due = sum(p.small >= MIN_FILES for p in found)
        rows.append((table, sum(p.files for p in found), len(found), due, due > 0))
    return spark.createDataFrame(
        rows, "table string, files bigint, partitions bigint, due_partitions bigint, needs_compaction boolean")


def maintain_silver_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver tables from bronze, then check, compact and cluster all
    seven; one status row each."""
    out = _built_silver(spark, root)
    return maintain_tables(spark, silver_table_specs(out))
