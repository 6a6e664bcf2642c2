"""Helpers on DataFrames that several text operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.session import run_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HEAVY_KEYS = 1000
BATCH_BYTES = 4 << 20
BROADCAST_ROWS = 100_000

# White space that separates words: tab to carriage return, and the blank.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers by the megabyte, not by thousands of rows of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_documents(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: later steps re-read the table when an executor is lost.
    Shuffle files of the write are freed as soon as it ends.
    """
    spark = df.sparkSession
    small_batches(spark)
    path, before = run_folder(spark, name), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` for a function that gives columns by name, in the order of ``schema``.

    ``function`` is called once per task and returns what handles each batch.
    """
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        handle = function()
        for batch in batches:
            for columns in handle(batch):
                yield pa.RecordBatch.from_arrays(
                    [_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values if isinstance(values, pa.Array) and values.type == kind else (
        values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind))


def running_place(df: DataFrame, size: str, into: str, key: str | None = None) -> DataFrame:
    """Add ``into``: the total ``size`` of all rows before this one, within its ``key``.

    Rows count in partition order, then in the order they have there.  Each task sums up
    its own rows; the table is saved, which fixes that order, and the tasks' totals
    (one row for each task and key) are summed up in turn.  A null key is a key.
    """
    added = [f"`{into}` long", "_part int"]
    fields = [f for f in df.schema if f.name not in (into, "_part")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + added)

    def start():
        part, seen = TaskContext.get().partitionId(), {}

        def handle(batch):
            sizes = batch.column(size).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.zeros(len(sizes), dtype=np.int64)
            if key is None:
                codes, names = np.zeros(len(sizes), dtype=np.int64), [None]
            else:
                coded = batch.column(key).dictionary_encode(null_encoding="encode")
                codes, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
            order = np.argsort(codes, kind="stable")
            ends = np.cumsum(sizes[order])
            firsts = np.searchsorted(codes[order], np.arange(len(names) + 1))
            for name, a, b in zip(names, firsts, firsts[1:], strict=False):
                if a < b:
                    base = ends[a] - sizes[order[a]]
                    before[order[a:b]] = ends[a:b] - sizes[order[a:b]] - base + seen.get(name, 0)
                    seen[name] = seen.get(name, 0) + int(ends[b - 1] - base)
            yield {f.name: batch.column(f.name) for f in fields} | {into: before, "_part": np.full(len(sizes), part)}

        return handle

    placed = save(map_arrow(df.select([f.name for f in fields]), start, schema), "placed")
    by = F.lit(0) if key is None else F.col(key)
    totals = placed.groupBy("_part", by.alias("_key")).agg(F.sum(size).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_key").orderBy("_part")) - F.col("_sum")
    bases = totals.select(F.col("_part").alias("_from"), "_key", before.alias("_base"))
    joined = placed.join(small(bases), (F.col("_part") == F.col("_from")) & by.eqNullSafe(F.col("_key")))
    return joined.withColumn(into, F.col(into) + F.col("_base")).drop("_from", "_key", "_base", "_sum")


def sample_each(rows: DataFrame, by: str, most: int, order: Column) -> DataFrame:
    """At most ``most`` rows of each value of ``by``, those with the least ``order``, a 64-bit hash.

    Counts tell below which hash about twice as many rows lie; only these are ranked, so no
    task ranks all rows of a frequent value.
    """
    counts = small(rows.groupBy(by).agg(F.count(F.lit(1)).alias("_all")))
    share = (F.col("_order") / F.lit(2.0 ** 64) + 0.5) * F.col("_all")
    few = rows.withColumn("_order", order).join(counts, by).filter(share <= 2 * most + 20)
    first = F.row_number().over(Window.partitionBy(by).orderBy("_order"))
    return few.withColumn("_rank", first).filter(F.col("_rank") <= most).select(rows.columns)


def small(facts: DataFrame) -> DataFrame:
    """``facts`` to join by broadcast if they have few rows, else by whatever Spark plans.

    Without the hint Spark would shuffle the other side before it sees how small this is.
    """
    return F.broadcast(facts) if facts.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else facts


def attach(rows: DataFrame, facts: DataFrame, key: str, weight: str) -> DataFrame:
    """Left join of ``rows`` with ``facts`` (one row per ``key``), safe for hot keys.

    ``weight`` is the number of ``rows`` each fact meets.  Keys with over a thousandth of
    the rows number under a thousand, so they are joined by broadcast and their rows stay
    where they are; the others are joined by a shuffle.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) > total / HEAVY_KEYS
    names = [c for c in facts.columns if c != key]
    hot = facts.filter(heavy).select(F.col(key).alias("_hot"), F.struct(*names).alias("_fact"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    near = marked.filter(F.col("_hot").isNotNull()).select(*rows.columns, "_fact.*")
    far = marked.filter(F.col("_hot").isNull()).select(*rows.columns)
    return near.unionByName(far.join(facts.filter(~heavy), key, "left").select(*near.columns))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
