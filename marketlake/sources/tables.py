"""Table scans.  Tables are addressed by path; the format is a parameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of a named table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read the whole current snapshot of a table."""
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named table under a root folder."""
    return table_scan(spark, table_path(root, name))
