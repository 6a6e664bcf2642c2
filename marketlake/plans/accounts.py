"""Queries on trading accounts and on unusual trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import anomalies, positions
from marketlake.plans.metrics import silver_ticks_of, silver_trades_of
from marketlake.plans.quality import SILVER_TICKS_CTE, SILVER_TRADES_CTE

SCORED_SINCE = "2024-03-15"


def account_positions(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day position of every account in each symbol, valued at the last price."""
    return positions.account_positions(silver_trades_of(spark, root), silver_ticks_of(spark, root))


def trade_anomaly_scores(spark: SparkSession, root: str, since: str = SCORED_SINCE) -> DataFrame:
    """How unusual each trade since a UTC day is, by what the trades before it were like."""
    trades = silver_trades_of(spark, root).filter("event_timestamp is not null").select(
        "event_id", "event_time", "stock_symbol", "event_timestamp", "price", "volume", "execution_latency_ms")
    new = F.col("event_timestamp") >= F.lit(since).cast("timestamp")
    return anomalies.score(trades.filter(new), anomalies.learn(trades.filter(~new))).select(
        "event_id", "event_time", "stock_symbol", "event_timestamp", "anomaly_score")


# Reference SQL (DuckDB).
ACCOUNT_POSITIONS_SQL = f"""
WITH {SILVER_TRADES_CTE}, {SILVER_TICKS_CTE},
sides AS (
  SELECT buyer_id AS account_id, stock_symbol, event_timestamp::DATE AS trade_date, volume AS bought
  FROM silver_trades WHERE event_timestamp IS NOT NULL AND buyer_id IS NOT NULL
  UNION ALL
  SELECT seller_id, stock_symbol, event_timestamp::DATE, -volume
  FROM silver_trades WHERE event_timestamp IS NOT NULL AND seller_id IS NOT NULL),
daily AS (
  SELECT account_id, stock_symbol, trade_date, sum(bought) AS bought FROM sides GROUP BY account_id, stock_symbol, trade_date),
held AS (
  SELECT account_id, stock_symbol, trade_date,
         (sum(bought) OVER (PARTITION BY account_id, stock_symbol ORDER BY trade_date))::BIGINT AS position
  FROM daily),
days AS (SELECT DISTINCT stock_symbol, trade_date FROM held),
marks AS (
  SELECT d.stock_symbol, d.trade_date, t.price AS mark_price
  FROM days d JOIN silver_ticks t ON t.stock_symbol = d.stock_symbol AND t.event_timestamp < d.trade_date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.stock_symbol, d.trade_date
                             ORDER BY t.event_timestamp DESC, t.event_id DESC, t.event_time DESC) = 1)
SELECT account_id, stock_symbol, trade_date, position, mark_price, position * mark_price AS market_value
FROM held LEFT JOIN marks USING (stock_symbol, trade_date)"""
