"""Validation, quarantine and deduplication queries over the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import bronze_date, event_timestamp
from marketlake.operators import quality as q
from marketlake.schemas import TICK_COLUMNS, TRADE_COLUMNS
from marketlake.session import prepare
from marketlake.sources.tables import read_table

# ---------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB).  Each is a WITH-list fragment.

# ISO-8601 date-time text read as a UTC timestamp; text without a zone is UTC.
ISO_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)) END"
)

TICK_RULE_SQL = "coalesce(price > 0 AND volume > 0 AND bid_price > 0 AND ask_price > 0 AND spread >= 0, false)"
TRADE_RULE_SQL = "coalesce(price > 0 AND volume > 0 AND execution_latency_ms >= 0, false)"


def _order_rest(columns: list[str]) -> str:
    rest = [c for c in columns if c not in ("event_id", "event_time", "stock_symbol")]
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in rest)


def _silver_cte(name: str, table: str, rule: str, columns: list[str]) -> str:
    cols = ", ".join(
        "CAST(event_timestamp AS DATE) AS event_date" if c == "event_date" else f'"{c}"' for c in columns
    )
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, event_time, stock_symbol ORDER BY {_order_rest(columns)}) AS _rn
  FROM {table} WHERE {rule}
),
{name} AS (
  SELECT {cols}, event_timestamp FROM (
    SELECT *, {ISO_TIMESTAMP_SQL.format(c='event_time')} AS event_timestamp FROM {name}_ranked WHERE _rn = 1)
)"""


# Silver ticks and trades: valid rows, one per event key (least by the other
# columns, nulls first), with the parsed timestamp and its UTC date.
SILVER_TICKS_CTE = _silver_cte("silver_ticks", "tick_bronze", TICK_RULE_SQL, TICK_COLUMNS)
SILVER_TRADES_CTE = _silver_cte("silver_trades", "trade_bronze", TRADE_RULE_SQL, TRADE_COLUMNS)


def _dedup_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, event_time, stock_symbol ORDER BY {_order_rest(columns)}) AS _rn
  FROM {table}) WHERE _rn = 1"""


VALID_TICKS_SQL = f"SELECT * FROM tick_bronze WHERE {TICK_RULE_SQL}"
VALID_TRADES_SQL = f"SELECT * FROM trade_bronze WHERE {TRADE_RULE_SQL}"
INVALID_TICKS_SQL = f"SELECT DISTINCT * FROM tick_bronze WHERE NOT {TICK_RULE_SQL}"
INVALID_TRADES_SQL = f"SELECT DISTINCT * FROM trade_bronze WHERE NOT {TRADE_RULE_SQL}"
DEDUP_TICKS_SQL = _dedup_sql("tick_bronze", TICK_COLUMNS)
DEDUP_TRADES_SQL = _dedup_sql("trade_bronze", TRADE_COLUMNS)

QUARANTINE_COUNTS_SQL = f"""
SELECT 'price_ticks' AS stream, count(*)::BIGINT AS rejected FROM ({INVALID_TICKS_SQL})
UNION ALL
SELECT 'trade_events' AS stream, count(*)::BIGINT AS rejected FROM ({INVALID_TRADES_SQL})"""

SILVER_TICK_TIMES_SQL = f"""
SELECT event_time,
       {ISO_TIMESTAMP_SQL.format(c='event_time')} AS event_timestamp,
       CASE WHEN regexp_matches(event_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(substr(event_time, 1, 10) AS DATE) END AS bronze_date,
       CAST({ISO_TIMESTAMP_SQL.format(c='event_time')} AS DATE) AS silver_date,
       count(*)::BIGINT AS rows
FROM tick_bronze GROUP BY event_time"""


def _reconcile_sql(stream: str, table: str, rule: str) -> str:
    return f"""
SELECT '{stream}' AS stream,
       count(*)::BIGINT AS bronze_rows,
       count(*) FILTER (WHERE NOT {rule})::BIGINT AS invalid_rows,
       count(*) FILTER (WHERE {rule})::BIGINT AS valid_rows,
       (SELECT count(*) FROM (SELECT DISTINCT event_id, event_time, stock_symbol FROM {table} WHERE {rule}))::BIGINT AS silver_rows,
       (count(*) FILTER (WHERE {rule}) - (SELECT count(*) FROM (SELECT DISTINCT event_id, event_time, stock_symbol FROM {table} WHERE {rule})))::BIGINT AS duplicates_removed,
       (SELECT count(*) FROM (SELECT DISTINCT event_id, event_time, stock_symbol FROM {table} WHERE {rule}) k
        WHERE NOT coalesce(regexp_full_match(k.event_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?'), false))::BIGINT AS windowless
FROM {table}"""


SILVER_RECONCILIATION_SQL = (
    _reconcile_sql("price_ticks", "tick_bronze", TICK_RULE_SQL)
    + "\nUNION ALL\n"
    + _reconcile_sql("trade_events", "trade_bronze", TRADE_RULE_SQL)
)

_ISO_OK = "coalesce(regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?'), false)"

DATA_QUALITY_COUNTS_SQL = f"""
WITH f AS (
  SELECT 'price_ticks' AS stream, event_date, r.rule, r.ok FROM tick_bronze,
  LATERAL (VALUES ('price_positive', coalesce(price > 0, false)),
                  ('volume_positive', coalesce(volume > 0, false)),
                  ('bid_positive', coalesce(bid_price > 0, false)),
                  ('ask_positive', coalesce(ask_price > 0, false)),
                  ('spread_nonnegative', coalesce(spread >= 0, false)),
                  ('quote_not_crossed', coalesce(bid_price <= ask_price, false)),
                  ('time_parseable', {_ISO_OK})) r(rule, ok)
  UNION ALL
  SELECT 'trade_events' AS stream, event_date, r.rule, r.ok FROM trade_bronze,
  LATERAL (VALUES ('price_positive', coalesce(price > 0, false)),
                  ('volume_positive', coalesce(volume > 0, false)),
                  ('latency_present', execution_latency_ms IS NOT NULL),
                  ('latency_nonnegative', coalesce(execution_latency_ms >= 0, false)),
                  ('side_known', coalesce(trade_type IN ('BUY', 'SELL'), false)),
                  ('time_parseable', {_ISO_OK})) r(rule, ok)
)
SELECT stream, event_date, rule, count(*)::BIGINT AS failures FROM f WHERE NOT ok GROUP BY ALL"""


# ---------------------------------------------------------------------------
# Queries.

def _ticks(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "tick_bronze")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "trade_bronze")


def valid_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ticks that pass the tick rules, repeats kept."""
    return q.valid_ticks(_ticks(spark, root))


def valid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trades that pass the trade rules, repeats kept."""
    return q.valid_trades(_trades(spark, root))


def invalid_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bronze ticks failing the tick rules (the rule quarantine)."""
    return q.invalid_ticks(_ticks(spark, root))


def invalid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bronze trades failing the trade rules (the rule quarantine)."""
    return q.invalid_trades(_trades(spark, root))


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """All bronze ticks, valid or not, one row per event identity."""
    return q.dedup_events(_ticks(spark, root))


def dedup_trades(spark: SparkSession, root: str) -> DataFrame:
    """All bronze trades, valid or not, one row per event identity (trade_id not in the key)."""
    return q.dedup_events(_trades(spark, root))


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rejected rows per stream."""
    return q.quarantine_counts(_ticks(spark, root), _trades(spark, root))


def silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row accounted for: rejected, removed as duplicate, or kept."""
    return q.silver_reconciliation(_ticks(spark, root), _trades(spark, root))


def data_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows failing each named rule, per stream and bronze date."""
    return q.data_quality_counts(_ticks(spark, root), _trades(spark, root))


def silver_tick_times(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct time text reads as timestamp, bronze date and silver date."""
    ticks = _ticks(spark, root)
    per_text = ticks.groupBy("event_time").agg(F.count(F.lit(1)).alias("rows"))
    ts = event_timestamp("event_time")
    return per_text.select(
        "event_time",
        ts.alias("event_timestamp"),
        bronze_date("event_time").alias("bronze_date"),
        F.to_date(ts).alias("silver_date"),
        "rows",
    )
