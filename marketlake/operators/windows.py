"""Sliding-window metrics per symbol: OHLC, spread, VWAP, buy/sell volume, latency.

Windows are epoch-aligned and half-open, ``size`` long and starting every
``slide`` (60 s every 10 s by default, so each event lands in six windows).  Rows
without an event timestamp enter no window.

Metrics are computed in two aggregation steps: events are first
reduced to one row per (symbol, slide-wide slice), then each slice is fanned out
to the ``size / slide`` windows that contain it.  Raw events are thus aggregated
once instead of once per window, and the fan-out applies to the much smaller
slice table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import by_event_time, micros

WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "10 seconds"
WINDOW_SIZE_US = 60_000_000
WINDOW_SLIDE_US = 10_000_000

WINDOW_KEY = ["window_start", "window_end", "stock_symbol"]
SLICE_COLUMN = "_slice"


def slice_start(time_col: str = "event_timestamp", slide_us: int = WINDOW_SLIDE_US) -> Column:
    """Start, in epoch microseconds, of the slide-wide slice holding the time.

    Input already carrying a ``_slice`` column of this width (for example from
    a deduplication partitioned on it) is aggregated without another shuffle.
    """
    us = micros(time_col)
    return us - F.pmod(us, F.lit(slide_us))


def sliding_window(df: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                   time_col: str = "event_timestamp") -> Column:
    """Spark's epoch-aligned sliding window on the event timestamp."""
    return F.window(time_col, size, slide)


def sliced_window_agg(df: DataFrame, slice_aggs: list[Column], window_aggs: list[Column],
                      size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US,
                      time_col: str = "event_timestamp", group: str = "stock_symbol") -> DataFrame:
    """Aggregate into slide-wide slices, then merge slices into sliding windows.

    ``slice_aggs`` reduce events of one slice; ``window_aggs`` merge slice rows of
    one window.  Output: ``window_start``, ``window_end``, ``group``, then the
    ``window_aggs`` columns.
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    fan_out = size_us // slide_us
    timed = df.filter(F.col(time_col).isNotNull())
    if SLICE_COLUMN not in df.columns:
        timed = timed.withColumn(SLICE_COLUMN, slice_start(time_col, slide_us))
    sliced = timed.groupBy(group, SLICE_COLUMN).agg(*slice_aggs)
    windows = (
        sliced.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))))
        .withColumn("_ws", F.col("_slice") - F.col("_k") * F.lit(slide_us))
        .groupBy("_ws", group)
        .agg(*window_aggs)
    )
    metric_cols = [c for c in windows.columns if c not in ("_ws", group)]
    return windows.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        group,
        *metric_cols,
    )


def ohlc(ticks: DataFrame, size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US) -> DataFrame:
    """Open and close by (event_timestamp, event_id); high, low; volume sum."""
    return sliced_window_agg(
        ticks,
        [
            F.min(by_event_time("price")).alias("_first"),
            F.max(by_event_time("price")).alias("_last"),
            F.max("price").alias("_high"),
            F.min("price").alias("_low"),
            F.sum("volume").alias("_volume"),
        ],
        [
            F.min("_first").getField("price").alias("open"),
            F.max("_high").alias("high"),
            F.min("_low").alias("low"),
            F.max("_last").getField("price").alias("close"),
            F.sum("_volume").cast("bigint").alias("total_volume"),
        ],
        size_us, slide_us,
    )


def spread_metrics(ticks: DataFrame, size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US) -> DataFrame:
    """Mean, greatest and least of the supplied spread column (not recomputed)."""
    return sliced_window_agg(
        ticks,
        [
            F.sum("spread").alias("_sum"),
            F.count("spread").alias("_n"),
            F.max("spread").alias("_max"),
            F.min("spread").alias("_min"),
        ],
        [
            F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_spread"),
            F.max("_max").alias("max_spread"),
            F.min("_min").alias("min_spread"),
        ],
        size_us, slide_us,
    )


def vwap(trades: DataFrame, size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US) -> DataFrame:
    """Sum of price times volume over sum of volume, and the volume sum."""
    return sliced_window_agg(
        trades,
        [
            F.sum(F.col("price") * F.col("volume")).alias("_pv"),
            F.sum("volume").alias("_v"),
        ],
        [
            F.try_divide(F.sum("_pv"), F.sum("_v").cast("double")).alias("vwap"),
            F.sum("_v").cast("bigint").alias("total_volume"),
        ],
        size_us, slide_us,
    )


def side_volumes(trades: DataFrame) -> DataFrame:
    """Copy volume to ``buy_volume`` or ``sell_volume`` on an exact BUY or SELL; else 0."""
    return trades.withColumn(
        "buy_volume", F.when(F.col("trade_type") == "BUY", F.col("volume")).otherwise(F.lit(0))
    ).withColumn(
        "sell_volume", F.when(F.col("trade_type") == "SELL", F.col("volume")).otherwise(F.lit(0))
    )


def buy_sell_volume(trades: DataFrame, size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US) -> DataFrame:
    """Bought and sold volume per window; other sides count for neither."""
    sided = side_volumes(trades)
    return sliced_window_agg(
        sided,
        [F.sum("buy_volume").alias("_b"), F.sum("sell_volume").alias("_s")],
        [F.sum("_b").cast("bigint").alias("buy_volume"), F.sum("_s").cast("bigint").alias("sell_volume")],
        size_us, slide_us,
    )


def latency_metrics(trades: DataFrame, size_us: int = WINDOW_SIZE_US, slide_us: int = WINDOW_SLIDE_US) -> DataFrame:
    """Mean, greatest and 95th percentile of execution latency.

    The percentile is the value at rank ceil(0.95 n) of the window's n latencies, which
    its slices hand on as arrays.
    """
    latencies = F.sort_array(F.flatten(F.collect_list("_values")))
    rank = F.greatest(F.ceil(F.lit(0.95) * F.sum("_n")), F.lit(1)).cast("int")
    return sliced_window_agg(
        trades,
        [
            F.sum("execution_latency_ms").alias("_sum"),
            F.count("execution_latency_ms").alias("_n"),
            F.max("execution_latency_ms").alias("_max"),
            F.collect_list("execution_latency_ms").alias("_values"),
        ],
        [
            F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_latency_ms"),
            F.max("_max").cast("bigint").alias("max_latency_ms"),
            F.try_element_at(latencies, rank).cast("bigint").alias("p95_latency_ms"),
        ],
        size_us, slide_us,
    )
