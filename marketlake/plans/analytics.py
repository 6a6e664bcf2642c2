"""Bars, daily analytics, as-of quotes and rolling statistics over silver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.rules import tick_rule
from marketlake.operators import asof, bars, daily, rolling
from marketlake.operators import quality as q
from marketlake.plans.metrics import silver_ticks_of, silver_trades_of
from marketlake.plans.quality import SILVER_TICKS_CTE, SILVER_TRADES_CTE
from marketlake.session import prepare, work_root
from marketlake.sources.tables import read_table


def minute_silver_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Timestamped silver ticks deduplicated on their (symbol, minute) partitioning."""
    prepare(spark)
    return q.timed_silver_events(read_table(spark, root, "tick_bronze"), tick_rule(), bars.minute_start(),
                                 bars.MINUTE_COLUMN)


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping one-minute bars per symbol."""
    return bars.minute_bars(minute_silver_ticks(spark, root))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC, volume and tick count per symbol."""
    return bars.daily_bars(silver_ticks_of(spark, root))


def bar_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility per symbol from one-minute closes."""
    return bars.bar_volatility(minute_silver_ticks(spark, root))


def daily_trading_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily trade count, volume, notional, VWAP and buy/sell volume per symbol."""
    return daily.daily_trading_kpis(silver_trades_of(spark, root))


def top_symbols_by_notional(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols with the largest traded value each day."""
    return daily.top_symbols_by_notional(silver_trades_of(spark, root))


def exchange_volume_share(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's share of the day's traded volume."""
    return daily.exchange_volume_share(silver_trades_of(spark, root))


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily buying and selling activity of each account."""
    return daily.account_activity(silver_trades_of(spark, root))


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts trading each symbol each day."""
    return daily.approx_distinct_accounts(silver_trades_of(spark, root))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily latency quantiles per symbol."""
    return daily.approx_latency_quantiles(silver_trades_of(spark, root))


def crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Daily crossed quotes and inconsistent spreads per symbol."""
    return daily.crossed_quotes(silver_ticks_of(spark, root))


def latest_quote_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The most recent clean quote of every symbol."""
    return daily.latest_quote_per_symbol(silver_ticks_of(spark, root))


def trade_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each clean trade with the prevailing clean quote of its symbol.

    The as-of join reads each side twice (in-bucket pass and carry-in table), so
    the narrow silver projections it needs are checkpointed once to the shared
    checkpoint folder instead of deduplicating bronze twice.
    """
    work_root(spark)
    trades = silver_trades_of(spark, root).select(*asof.TRADE_COLUMNS).checkpoint()
    ticks = silver_ticks_of(spark, root).select(*asof.QUOTE_COLUMNS).checkpoint()
    return asof.prevailing_quotes(trades, ticks)


def effective_spread(spark: SparkSession, root: str) -> DataFrame:
    """Daily effective spread of trades against the prevailing quote."""
    return asof.effective_spread(trade_quote_asof(spark, root))


def rolling_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute trailing mean price at every clean tick."""
    return rolling.rolling_avg_price(silver_ticks_of(spark, root))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticks far from the symbol's recent prices by a rolling z-score."""
    return rolling.price_anomalies(silver_ticks_of(spark, root))


def order_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Daily bought versus sold volume per symbol and their imbalance."""
    return daily.order_flow_imbalance(silver_trades_of(spark, root))


def symbol_day_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticks, trades and first and last event time per symbol over both streams."""
    return daily.symbol_day_activity(silver_ticks_of(spark, root), silver_trades_of(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_BAR_AGGS = """arg_min(price, (event_timestamp, event_id, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_timestamp, event_id, price)) AS close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS ticks"""

MINUTE_BARS_SQL = f"""
WITH {SILVER_TICKS_CTE}
SELECT date_trunc('minute', event_timestamp) AS minute_start, stock_symbol, {_BAR_AGGS}
FROM silver_ticks WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""

DAILY_BARS_SQL = f"""
WITH {SILVER_TICKS_CTE}
SELECT CAST(event_timestamp AS DATE) AS trade_date, stock_symbol, {_BAR_AGGS}
FROM silver_ticks WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""

BAR_VOLATILITY_SQL = f"""
WITH {SILVER_TICKS_CTE},
closes AS (
  SELECT stock_symbol, date_trunc('minute', event_timestamp) AS m,
         arg_max(price, (event_timestamp, event_id, price)) AS close
  FROM silver_ticks WHERE event_timestamp IS NOT NULL GROUP BY 1, 2),
rets AS (
  SELECT stock_symbol, CAST(m AS DATE) AS trade_date,
         ln(close / lag(close) OVER (PARTITION BY stock_symbol, CAST(m AS DATE) ORDER BY m)) AS r
  FROM closes)
SELECT trade_date, stock_symbol, count(r)::BIGINT AS returns, stddev_samp(r) AS volatility
FROM rets GROUP BY 1, 2"""

_TRADES_DATED = "(SELECT *, CAST(event_timestamp AS DATE) AS trade_date FROM silver_trades WHERE event_timestamp IS NOT NULL)"
_TICKS_DATED = "(SELECT *, CAST(event_timestamp AS DATE) AS trade_date FROM silver_ticks WHERE event_timestamp IS NOT NULL)"

DAILY_TRADING_KPIS_SQL = f"""
WITH {SILVER_TRADES_CTE}
SELECT trade_date, stock_symbol, count(*)::BIGINT AS trades, sum(volume)::BIGINT AS volume,
       sum(price * volume) AS notional, sum(price * volume) / sum(volume) AS vwap,
       sum(CASE WHEN trade_type = 'BUY' THEN volume ELSE 0 END)::BIGINT AS buy_volume,
       sum(CASE WHEN trade_type = 'SELL' THEN volume ELSE 0 END)::BIGINT AS sell_volume
FROM {_TRADES_DATED} GROUP BY 1, 2"""

TOP_SYMBOLS_BY_NOTIONAL_SQL = f"""
WITH {SILVER_TRADES_CTE},
n AS (SELECT trade_date, stock_symbol, sum(price * volume) AS notional FROM {_TRADES_DATED} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC, stock_symbol ASC) AS rank FROM n)
SELECT trade_date, rank::INTEGER AS rank, stock_symbol, notional FROM r WHERE rank <= 10"""

EXCHANGE_VOLUME_SHARE_SQL = f"""
WITH {SILVER_TRADES_CTE},
v AS (SELECT trade_date, exchange, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS trades FROM {_TRADES_DATED} GROUP BY 1, 2)
SELECT trade_date, exchange, volume, trades, volume / sum(volume) OVER (PARTITION BY trade_date) AS share FROM v"""

_SIDES = f"""
sides AS (
  SELECT trade_date, stock_symbol, price, volume, buyer_id AS account_id, true AS is_buy FROM {_TRADES_DATED}
  UNION ALL
  SELECT trade_date, stock_symbol, price, volume, seller_id AS account_id, false AS is_buy FROM {_TRADES_DATED})"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH {SILVER_TRADES_CTE}, {_SIDES}
SELECT account_id, trade_date,
       count(*) FILTER (WHERE is_buy)::BIGINT AS buys, count(*) FILTER (WHERE NOT is_buy)::BIGINT AS sells,
       sum(CASE WHEN is_buy THEN volume ELSE 0 END)::BIGINT AS bought_volume,
       sum(CASE WHEN NOT is_buy THEN volume ELSE 0 END)::BIGINT AS sold_volume,
       sum(price * volume) AS notional
FROM sides WHERE account_id IS NOT NULL GROUP BY 1, 2"""

# Exact distinct counts; the query itself may be within 10% of them.
APPROX_DISTINCT_ACCOUNTS_SQL = f"""
WITH {SILVER_TRADES_CTE}, {_SIDES}
SELECT trade_date, stock_symbol, count(*) FILTER (WHERE is_buy)::BIGINT AS trades,
       count(DISTINCT account_id)::BIGINT AS accounts
FROM sides GROUP BY 1, 2"""

APPROX_LATENCY_QUANTILES_SQL = f"""
WITH {SILVER_TRADES_CTE}
SELECT trade_date, stock_symbol, count(*)::BIGINT AS trades,
       quantile_disc(execution_latency_ms, 0.5)::BIGINT AS p50_ms,
       quantile_disc(execution_latency_ms, 0.95)::BIGINT AS p95_ms,
       quantile_disc(execution_latency_ms, 0.99)::BIGINT AS p99_ms
FROM {_TRADES_DATED} GROUP BY 1, 2"""

CROSSED_QUOTES_SQL = f"""
WITH {SILVER_TICKS_CTE}
SELECT trade_date, stock_symbol, count(*)::BIGINT AS ticks,
       count(*) FILTER (WHERE bid_price > ask_price)::BIGINT AS crossed,
       count(*) FILTER (WHERE abs(spread - (ask_price - bid_price)) > 0.005)::BIGINT AS spread_mismatch
FROM {_TICKS_DATED} GROUP BY 1, 2"""

LATEST_QUOTE_PER_SYMBOL_SQL = f"""
WITH {SILVER_TICKS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol
        ORDER BY event_timestamp DESC, event_id DESC, price DESC, bid_price DESC, ask_price DESC, spread DESC) AS rn
      FROM silver_ticks WHERE event_timestamp IS NOT NULL)
SELECT stock_symbol, event_id, event_timestamp, price, bid_price, ask_price, spread FROM r WHERE rn = 1"""

TRADE_QUOTE_ASOF_SQL = f"""
WITH {SILVER_TICKS_CTE}, {SILVER_TRADES_CTE},
t AS (SELECT event_id, event_time, stock_symbol, event_timestamp, price, volume FROM silver_trades WHERE event_timestamp IS NOT NULL),
q AS (SELECT stock_symbol, event_timestamp AS quote_timestamp, event_id AS quote_event_id, bid_price, ask_price
      FROM silver_ticks WHERE event_timestamp IS NOT NULL),
m AS (
  SELECT t.*, arg_max(q, (q.quote_timestamp, q.quote_event_id, q.bid_price, q.ask_price)) AS best
  FROM t LEFT JOIN q ON q.stock_symbol = t.stock_symbol AND q.quote_timestamp <= t.event_timestamp
  GROUP BY ALL)
SELECT event_id, event_time, stock_symbol, event_timestamp, price, volume,
       best.quote_event_id AS quote_event_id, best.quote_timestamp AS quote_timestamp,
       best.bid_price AS bid_price, best.ask_price AS ask_price
FROM m"""

EFFECTIVE_SPREAD_SQL = f"""
WITH a AS ({TRADE_QUOTE_ASOF_SQL}),
b AS (SELECT CAST(event_timestamp AS DATE) AS trade_date, stock_symbol,
             20000 * abs(price - (bid_price + ask_price) / 2) / ((bid_price + ask_price) / 2) AS bps
      FROM a WHERE quote_event_id IS NOT NULL AND (bid_price + ask_price) / 2 > 0)
SELECT trade_date, stock_symbol, count(*)::BIGINT AS trades, avg(bps) AS avg_bps, max(bps) AS max_bps FROM b GROUP BY 1, 2"""

ROLLING_AVG_PRICE_SQL = f"""
WITH {SILVER_TICKS_CTE}
SELECT event_id, event_time, stock_symbol, event_timestamp, price,
       avg(price) OVER w AS avg_price_5m, count(price) OVER w AS ticks_5m
FROM silver_ticks WHERE event_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY stock_symbol ORDER BY event_timestamp
             RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW)"""

PRICE_ANOMALIES_SQL = f"""
WITH {SILVER_TICKS_CTE},
s AS (
  SELECT event_id, event_time, stock_symbol, event_timestamp, price,
         avg(price) OVER w AS m, stddev_samp(price) OVER w AS sd, count(price) OVER w AS n
  FROM silver_ticks WHERE event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY event_timestamp
               RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW EXCLUDE GROUP))
SELECT event_id, event_time, stock_symbol, event_timestamp, price, (price - m) / sd AS z_score
FROM s WHERE n >= 2 AND sd <> 0 AND NOT isnan((price - m) / sd) AND abs((price - m) / sd) > 4"""

ORDER_FLOW_IMBALANCE_SQL = f"""
WITH {SILVER_TRADES_CTE},
s AS (SELECT trade_date, stock_symbol,
             sum(CASE WHEN trade_type = 'BUY' THEN volume ELSE 0 END)::BIGINT AS buy_volume,
             sum(CASE WHEN trade_type = 'SELL' THEN volume ELSE 0 END)::BIGINT AS sell_volume
      FROM {_TRADES_DATED} GROUP BY 1, 2)
SELECT *, CASE WHEN buy_volume + sell_volume > 0
               THEN (buy_volume - sell_volume)::DOUBLE / (buy_volume + sell_volume) END AS imbalance
FROM s"""

SYMBOL_DAY_ACTIVITY_SQL = f"""
WITH {SILVER_TICKS_CTE}, {SILVER_TRADES_CTE},
k AS (SELECT trade_date, stock_symbol, count(*)::BIGINT AS ticks, min(event_timestamp) AS kf, max(event_timestamp) AS kl
      FROM {_TICKS_DATED} GROUP BY 1, 2),
t AS (SELECT trade_date, stock_symbol, count(*)::BIGINT AS trades, min(event_timestamp) AS tf, max(event_timestamp) AS tl
      FROM {_TRADES_DATED} GROUP BY 1, 2)
SELECT coalesce(k.trade_date, t.trade_date) AS trade_date, coalesce(k.stock_symbol, t.stock_symbol) AS stock_symbol,
       coalesce(ticks, 0)::BIGINT AS ticks, coalesce(trades, 0)::BIGINT AS trades,
       least(kf, tf) AS first_event, greatest(kl, tl) AS last_event
FROM k FULL OUTER JOIN t ON k.trade_date = t.trade_date AND k.stock_symbol = t.stock_symbol"""
