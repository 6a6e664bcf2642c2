"""Keep a copy of a table up to date through a feed of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.changes import apply_changes, table_changes
from marketlake.schemas import EVENT_KEY
from marketlake.sources.fs import replace_table


def differing_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows in which two tables differ, each counted as often as it occurs too often in one of them."""
    sides = [df.withColumn("_side", F.lit(side)) for df, side in ((a, 1), (b.select(*a.columns), -1))]
    balance = sides[0].unionByName(sides[1]).groupBy(*a.columns).agg(F.sum("_side").alias("_n"))
    return balance.agg(F.sum(F.abs("_n"))).first()[0] or 0


def capture_changes(spark: SparkSession, old: DataFrame, new: DataFrame, feed: str, keys: list[str] | None = None) -> DataFrame:
    """Write what changed from ``old`` to ``new`` to the table ``feed`` and return it."""
    replace_table(spark, table_changes(old, new, keys or EVENT_KEY), feed)
    return spark.read.parquet(feed)


def update_copy(spark: SparkSession, copy: str, changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Apply ``changes`` to the table at ``copy`` and return it as it is now."""
    replace_table(spark, apply_changes(spark.read.parquet(copy), changes, keys or EVENT_KEY), copy)
    return spark.read.parquet(copy)
