"""Non-overlapping price bars (per minute, per day) and realized volatility.

Open and close are the prices earliest and latest by (event_timestamp,
event_id), found with ``min``/``max`` over a struct that starts with those two
fields; high and low follow Spark's double order, where NaN is above every
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import by_event_time


def _bar_aggs() -> list[Column]:
    return [
        F.min(by_event_time("price")).getField("price").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(by_event_time("price")).getField("price").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    ]


MINUTE_COLUMN = "minute_start"


def minute_start() -> Column:
    """The UTC minute holding the event timestamp."""
    return F.date_trunc("minute", "event_timestamp")


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One bar per (UTC minute, symbol) holding at least one timestamped tick.

    Input already carrying ``minute_start`` (for example from a deduplication
    partitioned on (symbol, minute)) is aggregated without another shuffle.
    """
    timed = ticks.filter(F.col("event_timestamp").isNotNull())
    if MINUTE_COLUMN not in ticks.columns:
        timed = timed.withColumn(MINUTE_COLUMN, minute_start())
    return timed.groupBy(MINUTE_COLUMN, "stock_symbol").agg(*_bar_aggs())


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One bar per (UTC date, symbol)."""
    return (
        ticks.filter(F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("trade_date"), "stock_symbol")
        .agg(*_bar_aggs())
    )


def bar_volatility(ticks: DataFrame) -> DataFrame:
    """Daily realized volatility from one-minute closing prices.

    Minute closes are reduced first (one row per symbol-minute), so the ordered
    window that pairs consecutive minutes runs over at most 1,440 rows per
    (symbol, date) partition however many ticks a hot symbol has.
    """
    timed = ticks.filter(F.col("event_timestamp").isNotNull())
    if MINUTE_COLUMN not in ticks.columns:
        timed = timed.withColumn(MINUTE_COLUMN, minute_start())
    closes = (
        timed.groupBy("stock_symbol", MINUTE_COLUMN)
        .agg(F.max(by_event_time("price")).getField("price").alias("close"))
        .withColumn("trade_date", F.to_date(MINUTE_COLUMN))
    )
    ordered = Window.partitionBy("stock_symbol", "trade_date").orderBy("minute_start")
    returns = closes.withColumn("ret", F.ln(F.col("close") / F.lag("close").over(ordered)))
    return returns.groupBy("trade_date", "stock_symbol").agg(
        F.count("ret").alias("returns"),
        F.stddev_samp("ret").alias("volatility"),
    )
