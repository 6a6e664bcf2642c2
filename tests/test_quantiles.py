"""Approximate quantiles checked by brute force: every returned value is one of
the group's values, at a rank within max(1, n/100) of ceil(q * n)."""

import math

from marketlake.plans import analytics, messages, metrics
from tests.conftest import duck


def _rank_ok(values, q, got) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, n / 100)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def _check(actual, groups, keys, quantiles):
    exact = {tuple(str(g[k]) for k in keys): g["vals"] for _, g in groups.iterrows()}
    assert len(actual) == len(exact)
    for _, row in actual.iterrows():
        values = list(exact[tuple(str(row[k]) for k in keys)])
        for col, q in quantiles.items():
            assert _rank_ok(values, q, row[col]), (row.to_dict(), col)


def test_daily_latency_quantile_ranks(spark, sf_small):
    from marketlake.plans.quality import SILVER_TRADES_CTE
    actual = analytics.approx_latency_quantiles(spark, sf_small).toPandas()
    groups = duck(sf_small).execute(f"""
        WITH {SILVER_TRADES_CTE}
        SELECT CAST(event_timestamp AS DATE)::VARCHAR AS trade_date, stock_symbol, list(execution_latency_ms) AS vals
        FROM silver_trades WHERE event_timestamp IS NOT NULL GROUP BY 1, 2""").df()
    actual["trade_date"] = actual["trade_date"].astype(str)
    _check(actual, groups, ["trade_date", "stock_symbol"], {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})


def test_message_lag_quantile_ranks(spark, sf_small):
    actual = messages.message_lag_quantiles(spark, sf_small).toPandas()
    lag_sql = messages.LATE_MESSAGES_SQL.replace("WHERE lag_ms > 60000", "WHERE event_timestamp IS NOT NULL")
    groups = duck(sf_small).execute(f"""
        SELECT topic, CAST(event_timestamp AS DATE)::VARCHAR AS event_day, list(lag_ms) AS vals
        FROM ({lag_sql}) GROUP BY 1, 2""").df()
    actual["event_day"] = actual["event_day"].astype(str)
    _check(actual, groups, ["topic", "event_day"], {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})


def test_window_latency_p95_ranks(spark, sf_small):
    from marketlake.plans.quality import SILVER_TRADES_CTE
    actual = metrics.latency_metrics(spark, sf_small).toPandas()
    groups = duck(sf_small).execute(f"""
        WITH {SILVER_TRADES_CTE},
        w AS (SELECT s.*, (epoch_us(event_timestamp) // 10000000 - k) * 10000000 AS ws
              FROM silver_trades s, range(6) r(k) WHERE event_timestamp IS NOT NULL)
        SELECT make_timestamp(ws)::VARCHAR AS window_start, stock_symbol, list(execution_latency_ms) AS vals
        FROM w GROUP BY ws, stock_symbol""").df()
    actual["window_start"] = actual["window_start"].astype(str)
    _check(actual, groups, ["window_start", "stock_symbol"], {"p95_latency_ms": 0.95})
