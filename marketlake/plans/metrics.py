"""Sliding one-minute window metrics over silver ticks and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.rules import tick_rule, trade_rule
from marketlake.operators import quality as q
from marketlake.operators import windows as w
from marketlake.plans.quality import SILVER_TICKS_CTE, SILVER_TRADES_CTE
from marketlake.session import prepare
from marketlake.sources.tables import read_table


def silver_ticks_of(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return q.silver_ticks(read_table(spark, root, "tick_bronze"))


def silver_trades_of(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return q.silver_trades(read_table(spark, root, "trade_bronze"))


def sliced_silver(spark: SparkSession, root: str, table: str, rule) -> DataFrame:
    """Timestamped silver events deduplicated on their (symbol, 10 s slice)
    partitioning, ready for the sliding-window metrics without another shuffle."""
    prepare(spark)
    return q.timed_silver_events(read_table(spark, root, table), rule(), w.slice_start(), w.SLICE_COLUMN)


def ohlc_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC and volume per symbol, every ten seconds."""
    return w.ohlc(sliced_silver(spark, root, "tick_bronze", tick_rule))


def spread_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-minute mean, greatest and least quoted spread per symbol, every ten seconds."""
    return w.spread_metrics(sliced_silver(spark, root, "tick_bronze", tick_rule))


def vwap_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute volume-weighted average trade price per symbol, every ten seconds."""
    return w.vwap(sliced_silver(spark, root, "trade_bronze", trade_rule))


def buy_sell_volume(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bought and sold volume per symbol, every ten seconds."""
    return w.buy_sell_volume(sliced_silver(spark, root, "trade_bronze", trade_rule))


def latency_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-minute mean, greatest and approximate p95 execution latency per symbol."""
    return w.latency_metrics(silver_trades_of(spark, root))


# Reference SQL: every timestamped silver row joined to the six windows holding it.
_WINDOWED = """
windowed_{src} AS (
  SELECT s.*, (epoch_us(event_timestamp) // 10000000 - k) * 10000000 AS ws
  FROM {src} s, range(6) r(k) WHERE event_timestamp IS NOT NULL
)"""

_WINDOW_COLS = "make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, stock_symbol"

OHLC_1M_SQL = f"""
WITH {SILVER_TICKS_CTE}, {_WINDOWED.format(src='silver_ticks')}
SELECT {_WINDOW_COLS},
       arg_min(price, (event_timestamp, event_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_timestamp, event_id, price)) AS close, sum(volume)::BIGINT AS total_volume
FROM windowed_silver_ticks GROUP BY ws, stock_symbol"""

SPREAD_METRICS_SQL = f"""
WITH {SILVER_TICKS_CTE}, {_WINDOWED.format(src='silver_ticks')}
SELECT {_WINDOW_COLS}, avg(spread) AS avg_spread, max(spread) AS max_spread, min(spread) AS min_spread
FROM windowed_silver_ticks GROUP BY ws, stock_symbol"""

VWAP_1M_SQL = f"""
WITH {SILVER_TRADES_CTE}, {_WINDOWED.format(src='silver_trades')}
SELECT {_WINDOW_COLS}, sum(price * volume) / sum(volume) AS vwap, sum(volume)::BIGINT AS total_volume
FROM windowed_silver_trades GROUP BY ws, stock_symbol"""

BUY_SELL_VOLUME_SQL = f"""
WITH {SILVER_TRADES_CTE}, {_WINDOWED.format(src='silver_trades')}
SELECT {_WINDOW_COLS},
       sum(CASE WHEN trade_type = 'BUY' THEN volume ELSE 0 END)::BIGINT AS buy_volume,
       sum(CASE WHEN trade_type = 'SELL' THEN volume ELSE 0 END)::BIGINT AS sell_volume
FROM windowed_silver_trades GROUP BY ws, stock_symbol"""

LATENCY_METRICS_SQL = f"""
WITH {SILVER_TRADES_CTE}, {_WINDOWED.format(src='silver_trades')}
SELECT {_WINDOW_COLS}, avg(execution_latency_ms) AS avg_latency_ms,
       max(execution_latency_ms)::BIGINT AS max_latency_ms,
       quantile_disc(execution_latency_ms, 0.95)::BIGINT AS p95_latency_ms
FROM windowed_silver_trades GROUP BY ws, stock_symbol"""
