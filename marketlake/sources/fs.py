"""Table writes that replace data safely, via Spark writers and Hadoop paths.

A rewrite first writes its rows, in their final layout, to a new folder beside the table.
Only when that is complete are folders renamed: the old one to ``_previous-<table>-<id>``
beside the table, then the new one into its place.  A failed write leaves the table as it
was, and readers never list a half-written folder.  The previous version is never
deleted here; remove it once no reader needs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible data file at any depth."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    base = fs.makeQualified(p).toString().rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        rel = files.next().getPath().toString()[len(base):]
        # Hidden files and folders (_SUCCESS, _spark_metadata, .crc) hold no table data.
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def table_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a table folder (file-system metadata only)."""
    p, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` (relative to the table) and ``size`` of every data file; Spark lists them, none is read."""
    p, fs = _hadoop_path(spark, path)
    base = fs.makeQualified(p).toString().rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(path))
    return files.select(F.substring("path", len(base) + 2, 1 << 30).alias("path"), F.col("length").alias("size"))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they do not exist."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the current run created."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def sibling_folder(table_path: str, purpose: str) -> str:
    """A fresh folder name beside the table (hidden from readers of the parent)."""
    parent, _, name = table_path.rstrip("/").rpartition("/")
    return f"{parent}/_{purpose}-{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                max_records_per_file: int | None = None) -> None:
    """Write a table; partitioned writes are rebalanced first so a hot partition
    value is spread over several tasks instead of one."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rebalance_layout(partition_by: list[str]):
    """Layout sized by adaptive execution: partitions split or merged toward the
    advisory partition size, so hot partition values get several files and small
    ones share a task."""
    def layout(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *partition_by)
    return layout


def spread_layout(partition_by: list[str], files_per_partition: int):
    """Layout giving each partition value at most ``files_per_partition`` files:
    rows are hashed into that many buckets per value, one writer task per bucket."""
    def layout(df: DataFrame) -> DataFrame:
        if files_per_partition <= 1:
            return df.repartition(*[F.col(c) for c in partition_by]) if partition_by else df.repartition(1)
        bucket = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in partition_by], bucket) if partition_by \
            else df.repartition(files_per_partition)
    return layout


def partition_folder(spark: SparkSession, **values) -> str:
    """The folder, relative to its table, that Spark keeps these partition values in."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join(f"{name}={escape(str(value))}" for name, value in values.items())


def put_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another place by one rename."""
    old, fs = _hadoop_path(spark, source)
    new, _ = _hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot rename {source} to {target}")


def _swap(spark: SparkSession, staged: str, path: str, previous: str) -> None:
    """Put ``staged`` in the place of ``path``; without ``staged`` that place stays empty."""
    had, has = path_exists(spark, path), path_exists(spark, staged)
    if had:
        put_folder(spark, path, previous)
    try:
        if has:
            put_folder(spark, staged, path)
    except Exception:
        if had:
            put_folder(spark, previous, path)
        raise


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str],
                       folders: list[str]) -> None:
    """Replace what the partition ``folders`` of a table hold with the rows of ``df``.

    ``df`` may read the table itself; its rows must belong in ``folders`` (see
    ``partition_folder``).  A folder for which it has no row is left out of the table
    from then on; all other folders stay as they were.  The table need not exist yet.
    """
    staged, previous = sibling_folder(path, "staging"), sibling_folder(path, "previous")
    try:
        write_table(df, staged, partition_by)
        for folder in folders:
            _swap(spark, f"{staged}/{folder}", f"{path}/{folder}", f"{previous}/{folder}")
    finally:
        remove_own_folder(spark, staged)


def replace_folder(spark: SparkSession, df: DataFrame, path: str, folder: str) -> None:
    """Replace the files of one partition ``folder`` (relative to the table; "" for all) with the rows of ``df``."""
    staged, previous = sibling_folder(path, "staging"), sibling_folder(path, "previous")
    try:
        df.write.parquet(staged)
        _swap(spark, staged, f"{path}/{folder}".rstrip("/"), f"{previous}/{folder}".rstrip("/"))
    finally:
        remove_own_folder(spark, staged)


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                  layout: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace a whole table with ``df``, which may read the table itself.

    ``layout`` shapes the files (their number and order).
    """
    staged = sibling_folder(path, "staging")
    try:
        writer = (layout(df) if layout else df).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(staged)
        _swap(spark, staged, path, sibling_folder(path, "previous"))
    finally:
        remove_own_folder(spark, staged)
