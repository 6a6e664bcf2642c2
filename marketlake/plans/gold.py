"""Take framed Avro messages through bronze and silver to gold, one run at a time.

* Bronze: streaming ingestion appends decoded messages to a table for each namespace, and
  all others to the quarantine.  Its checkpoint tells which messages are new.
* Silver: a stream over each bronze table takes in its new files.  Silver is partitioned by
  the date written in ``event_time``, as bronze is; all copies of an event share that text,
  so a partition is made anew from the bronze partition of the same date alone.
* Gold: one row for each symbol and UTC day.  The days of the new events are made anew from
  the silver partitions around them.

Only partitions with new rows are touched.  Each is a function of the tables before it, so a
batch that is tried again after a failure ends in the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.rules import fails, tick_rule, trade_rule
from marketlake.functions.time import event_timestamp
from marketlake.operators import quality as q
from marketlake.operators.avro import merged_fields, record_schema
from marketlake.session import prepare, run_folder
from marketlake.sources.fs import make_folder, partition_folder, replace_partitions
from marketlake.sources.registry import load_registry, namespaces
from marketlake.sources.tables import read_table, table_path
from marketlake.streaming.ingest import ingest_unified, ingestion_id, namespace_path, write_batch
from marketlake.streaming.sources import file_stream, topic_pattern_stream

DAY = dt.timedelta(days=1)
GOLD_SCHEMA = ("stock_symbol string, ticks bigint, trades bigint, close double, avg_spread double, volume bigint, "
               "notional double, vwap double, trade_date date")
GOLD_COLUMNS = ["trade_date", "stock_symbol", "ticks", "trades", "close", "avg_spread", "volume", "notional", "vwap"]


@dataclass(frozen=True)
class Layer:
    """One of the two event streams on its way to gold."""

    name: str
    schema_id: int      # any schema of the stream's namespace
    rule: object


LAYERS = (Layer("ticks", 1, tick_rule), Layer("trades", 2, trade_rule))


def day_figures(ticks: DataFrame, trades: DataFrame) -> DataFrame:
    """One row for each (trade_date, stock_symbol) with a silver tick or trade."""
    day = F.to_date("event_timestamp").alias("trade_date")
    latest = F.max(F.struct("event_timestamp", "event_id", "event_time", "price"))["price"]
    quoted = ticks.filter("event_timestamp is not null").groupBy(day, "stock_symbol").agg(
        F.count(F.lit(1)).alias("ticks"), latest.alias("close"), F.avg("spread").alias("avg_spread"))
    traded = trades.filter("event_timestamp is not null").groupBy(day, "stock_symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("notional"))
    both = quoted.unionByName(traded, allowMissingColumns=True)
    one = both.groupBy("trade_date", "stock_symbol").agg(*[
        F.max(c).alias(c) for c in ("ticks", "trades", "close", "avg_spread", "volume", "notional")])
    return one.withColumn("vwap", F.col("notional") / F.col("volume")).fillna(0, ["ticks", "trades"]).select(*GOLD_COLUMNS)


def _near(column: str, days: list) -> Column:
    """Whether a written date could belong to one of the UTC ``days``."""
    return F.col(column).isin([d + shift * DAY for d in days for shift in (-1, 0, 1)])


class Lake:
    """Tables under ``root`` fed by one stream of messages."""

    def __init__(self, spark: SparkSession, root: str, registry_path: str):
        self.spark, self.root, self.registry_path = prepare(spark), root, registry_path
        entries = load_registry(self._registry())
        self.namespaces = {layer.name: entries[layer.schema_id].namespace for layer in LAYERS}
        grouped = namespaces(entries)
        self.schemas = {name: record_schema(
            merged_fields([list(e.fields) for e in grouped[ns] if e.fields is not None]),
            extra=[T.StructField("event_date", T.DateType())]) for name, ns in self.namespaces.items()}

    def _registry(self) -> DataFrame:
        return self.spark.read.parquet(self.registry_path)

    def bronze(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(namespace_path(self.root, self.namespaces[name])).select(*schema.names)

    def silver(self, name: str) -> DataFrame:
        schema = T.StructType([*self.schemas[name].fields, T.StructField("event_timestamp", T.TimestampType())])
        path = f"{self.root}/silver/{name}"
        make_folder(self.spark, path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def gold(self) -> DataFrame:
        path = f"{self.root}/gold/symbol_days"
        make_folder(self.spark, path)
        return self.spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)

    def take_in(self, messages: str) -> None:
        """Carry every message under ``messages`` that is new since the last run through all layers."""
        stream = topic_pattern_stream(self.spark, messages)
        ingest_unified(stream, self._registry, self.root, f"{self.root}/_checkpoints/bronze").awaitTermination()
        for layer in LAYERS:
            path, checkpoint = namespace_path(self.root, self.namespaces[layer.name]), f"{self.root}/_checkpoints/{layer.name}"
            make_folder(self.spark, path)
            fresh = file_stream(self.spark, path, self.schemas[layer.name]).writeStream.option("checkpointLocation", checkpoint)
            fresh.foreachBatch(self._refresh(layer, checkpoint)).trigger(availableNow=True).start().awaitTermination()

    def _refresh(self, layer: Layer, checkpoint: str):
        """The ``foreachBatch`` function that brings silver and gold up to date with new bronze rows."""
        def process(batch: DataFrame, batch_id: int) -> None:
            when = F.to_date(event_timestamp("event_time"))
            dates = batch.select("event_date", when.alias("day")).distinct().collect()      # a few dates
            written = {r["event_date"] for r in dates}
            if not dates:
                return
            tag = F.lit(f"{ingestion_id(self.spark, checkpoint)}-{batch_id:012d}")
            rejected = batch.filter(fails(layer.rule())).select(*self.schemas[layer.name].names).distinct()
            write_batch(rejected.withColumn("ingest_batch", tag), f"{self.root}/silver_quarantine/{layer.name}", ["ingest_batch"])

            same = F.col("event_date").isin([d for d in written if d])
            bronze = self.bronze(layer.name).filter(same | F.col("event_date").isNull() if None in written else same)
            silver = q.dedup_events(bronze.filter(layer.rule())).withColumn("event_timestamp", event_timestamp("event_time"))
            folders = [partition_folder(self.spark, event_date=d or "__HIVE_DEFAULT_PARTITION__") for d in written]
            replace_partitions(self.spark, silver, f"{self.root}/silver/{layer.name}", ["event_date"], folders)

            days = sorted({r["day"] for r in dates if r["day"]})
            around = [self.silver(x.name).filter(_near("event_date", days)) for x in LAYERS]
            figures = day_figures(*around).filter(F.col("trade_date").isin(days))
            replace_partitions(self.spark, figures, f"{self.root}/gold/symbol_days", ["trade_date"],
                               [partition_folder(self.spark, trade_date=d) for d in days])

        return process


def messages_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Take all Avro messages through bronze and silver; one gold row for each symbol and UTC day."""
    lake = Lake(spark, run_folder(spark, "lake"), table_path(root, "schema_registry"))
    lake.take_in(table_path(root, "avro_messages"))
    return lake.gold()
