"""Replay, point-in-time, backfill and upsert jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality as q
from marketlake.operators import recovery as r
from marketlake.plans.metrics import silver_ticks_of, silver_trades_of
from marketlake.plans.quality import SILVER_TICKS_CTE, SILVER_TRADES_CTE
from marketlake.plans.silver import (
    EVENT_PARTITIONS, METRIC_PARTITIONS, TICKS, TRADES, StreamSpec, with_window_date,
)
from marketlake.schemas import EVENT_KEY
from marketlake.session import prepare, run_folder, work_root
from marketlake.sources.fs import has_data_files, partition_folder, replace_partitions, replace_table, write_table
from marketlake.sources.tables import read_table

DEFAULT_DAY = "2024-03-13"
DEFAULT_INSTANT = dt.datetime(2024, 3, 13, 18, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# Replay.

def replay(spark: SparkSession, bronze_root: str, out_root: str, day: str, symbol: str | None = None) -> DataFrame:
    """Copy one day (and optionally one symbol) of both bronze streams to replay
    extracts, replacing the previous extracts whatever date they held, and
    return the number of rows selected per stream.  Silver is not touched."""
    prepare(spark)
    when = r.parse_day(day)
    counts = []
    for stream, table, extract in (("price_ticks", "tick_bronze", "price_events"),
                                   ("trade_events", "trade_bronze", "trade_events")):
        selected = r.replay_selection(read_table(spark, bronze_root, table), when, symbol)
        path = f"{out_root}/replay/{extract}"
        write_table(selected, path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("selected"))
                      .select(F.lit(stream).alias("stream"), "selected"))
    return counts[0].unionByName(counts[1])


def replay_slice(spark: SparkSession, root: str) -> DataFrame:
    """Replay 2024-03-13, all symbols, into a fresh folder; rows per stream."""
    return replay(spark, root, run_folder(spark, "replay"), DEFAULT_DAY)


def replay_extract_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick rows a replay of 2024-03-13 (all symbols) copies."""
    prepare(spark)
    return r.replay_selection(read_table(spark, root, "tick_bronze"), r.parse_day(DEFAULT_DAY))


def replay_extract_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade rows a replay of 2024-03-13 (all symbols) copies."""
    prepare(spark)
    return r.replay_selection(read_table(spark, root, "trade_bronze"), r.parse_day(DEFAULT_DAY))


# ---------------------------------------------------------------------------
# Point in time.

def ticks_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticks with event time at or before 2024-03-13T18:00:00Z."""
    return r.events_as_of(silver_ticks_of(spark, root), DEFAULT_INSTANT)


def trades_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Clean trades with event time at or before 2024-03-13T18:00:00Z."""
    return r.events_as_of(silver_trades_of(spark, root), DEFAULT_INSTANT)


# ---------------------------------------------------------------------------
# Backfill.

WINDOW_REACH = dt.timedelta(seconds=50)  # window size minus slide


def backfill(spark: SparkSession, bronze: DataFrame, root: str, spec: StreamSpec, day: str,
             symbol: str | None = None) -> None:
    """Recompute one UTC day of a stream's silver events and window metrics.

    * Silver: bronze dates D-1..D+1 are read (a written date may differ from the
      UTC date by the time-zone offset), silver rows of UTC day D recomputed and
      the whole day replaced, so symbols that bronze no longer has disappear.
    * Metrics: every window overlapping day D is recomputed from silver events
      within 50 s of the day (size minus slide) and replaced in the metric
      tables' window_date partitions D-1 and D; other windows stay as they were.
    * ``symbol`` limits both steps to one symbol.
    * Tables that do not exist yet are created.
    """
    prepare(spark)
    d = r.parse_day(day)
    start = dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    rule = spec.rule()

    # Every event within reach of day D has a written date in D-1..D+1, and all
    # copies of one event share their time text, so deduplication over those
    # dates is exact for the keys it covers.  Rows without a written date are
    # read too: a copy may lack it, and the survivor is chosen among all copies.
    nearby = bronze.filter(
        F.col("event_date").between(F.lit(d - dt.timedelta(days=1)), F.lit(d + dt.timedelta(days=1)))
        | F.col("event_date").isNull())
    nearby = r.replay_by_symbol(nearby, symbol)
    # Read twice below (silver slice, then the windows around it): materialize
    # the three-day slice once in the shared checkpoint folder.
    work_root(spark)
    fresh = q.silver_events(nearby, rule).checkpoint()
    replaced = {"event_date": d} | ({"stock_symbol": symbol} if symbol else {})
    replace_partitions(spark, fresh.filter(F.col("event_date") == F.lit(d)), f"{root}/{spec.events}",
                       EVENT_PARTITIONS, [partition_folder(spark, **replaced)])

    around = fresh.filter((F.col("event_timestamp") >= F.lit(start - WINDOW_REACH))
                          & (F.col("event_timestamp") < F.lit(end + WINDOW_REACH)))

    def overlaps():
        hit = (F.col("window_end") > F.lit(start)) & (F.col("window_start") < F.lit(end))
        if symbol:
            hit = hit & (F.col("stock_symbol") == F.lit(symbol))
        return hit

    for table, metric in spec.metrics.items():
        path = f"{root}/{table}"
        merged = metric(around).filter(overlaps())
        days = [d - dt.timedelta(days=1), d]
        if has_data_files(spark, path):
            old = spark.read.parquet(path).filter(F.col("window_date").isin(days))
            merged = old.filter(~overlaps()).drop(*METRIC_PARTITIONS).unionByName(merged)
        replace_partitions(spark, with_window_date(merged), path, METRIC_PARTITIONS,
                           [partition_folder(spark, window_date=day) for day in days])


def windows_of_day(spark: SparkSession, root: str, table: str, day: str) -> DataFrame:
    """Metric rows of every window overlapping a UTC day."""
    d = r.parse_day(day)
    start = dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (
        spark.read.parquet(f"{root}/{table}")
        .filter(F.col("window_date").between(F.lit(d - dt.timedelta(days=1)), F.lit(d)))
        .filter((F.col("window_end") > F.lit(start)) & (F.col("window_start") < F.lit(end)))
        .drop(*METRIC_PARTITIONS)
    )


def backfill_ticks(spark: SparkSession, bronze: DataFrame, root: str, day: str, symbol: str | None = None) -> None:
    backfill(spark, bronze, root, TICKS, day, symbol)


def backfill_trades(spark: SparkSession, bronze: DataFrame, root: str, day: str, symbol: str | None = None) -> None:
    backfill(spark, bronze, root, TRADES, day, symbol)


# ---------------------------------------------------------------------------
# Upsert.

def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: replace rows with matching
    keys (null-safe), insert the rest.  An update batch holding a key twice is
    rejected before anything is written; the merged table is complete before it
    replaces the target, so a failed write leaves the target as it was."""
    keys = keys or EVENT_KEY
    if not r.repeated_keys(updates, keys).isEmpty():
        raise ValueError("update batch holds a key more than once")
    target = spark.read.parquet(path)
    replace_table(spark, r.upsert(target, updates, keys), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_D = "DATE '2024-03-13'"
REPLAY_EXTRACT_TICKS_SQL = f"SELECT * FROM tick_bronze WHERE event_date = {_D}"
REPLAY_EXTRACT_TRADES_SQL = f"SELECT * FROM trade_bronze WHERE event_date = {_D}"
REPLAY_SLICE_SQL = f"""
SELECT 'price_ticks' AS stream, count(*)::BIGINT AS selected FROM tick_bronze WHERE event_date = {_D}
UNION ALL
SELECT 'trade_events' AS stream, count(*)::BIGINT AS selected FROM trade_bronze WHERE event_date = {_D}"""
TICKS_AS_OF_SQL = f"""
WITH {SILVER_TICKS_CTE}
SELECT * FROM silver_ticks WHERE event_timestamp <= TIMESTAMP '2024-03-13 18:00:00'"""
TRADES_AS_OF_SQL = f"""
WITH {SILVER_TRADES_CTE}
SELECT * FROM silver_trades WHERE event_timestamp <= TIMESTAMP '2024-03-13 18:00:00'"""
