"""Window metrics against reference SQL, plus hand-computed golden windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import quality as q
from marketlake.operators import windows as w
from marketlake.plans import metrics as pm
from marketlake.schemas import TICK_SCHEMA, TRADE_SCHEMA
from tests.conftest import spark_vs_sql

CASES = [
    (pm.ohlc_1m, pm.OHLC_1M_SQL),
    (pm.spread_metrics, pm.SPREAD_METRICS_SQL),
    (pm.vwap_1m, pm.VWAP_1M_SQL),
    (pm.buy_sell_volume, pm.BUY_SELL_VOLUME_SQL),
    (pm.latency_metrics, pm.LATENCY_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    spark_vs_sql(spark, sf_small, query, sql)


def _tick(eid, time, price, volume, bid, ask, spread):
    # Made-up ticks for the golden windows.
    return ("v1", eid, "price_tick", f"2024-01-01T{time}Z", "AAPL", float(price), volume,
            float(bid), float(ask), float(spread), "NYSE", "QUOTE_UPDATE", "OPEN", dt.date(2024, 1, 1))


def test_golden_ohlc_and_spread(spark):
    rows = [
        _tick("t3", "12:00:25", 99, 30, 98.75, 99.25, 0.5),
        _tick("t1", "12:00:00", 100, 10, 99.875, 100.125, 0.25),
        _tick("t2", "12:00:10", 104, 20, 104, 104, 0),
        _tick("t2", "12:00:10", 104, 20, 104, 104, 0),
        _tick("t4", "12:01:00", 101, 40, 100.875, 101.125, 0.25),
        _tick("t5", "12:00:30", -1, 10, 1, 1, 0),
        _tick("t5", "12:00:30", -1, 10, 1, 1, 0),
        _tick("t6", "12:00:40", 100, 0, 100, 100, 0),
    ]
    bronze = spark.createDataFrame(rows, TICK_SCHEMA)
    silver = q.silver_ticks(bronze)
    assert silver.count() == 4
    assert q.invalid_ticks(bronze).count() == 2
    bars = {r.window_start.strftime("%H:%M:%S"): r for r in w.ohlc(silver).collect()}
    assert len(bars) == 12
    assert tuple(bars["11:59:10"][3:]) == (100, 100, 100, 100, 10)
    assert tuple(bars["11:59:20"][3:]) == (100, 104, 100, 104, 30)
    for start in ("11:59:30", "11:59:40", "11:59:50", "12:00:00"):
        assert tuple(bars[start][3:]) == (100, 104, 99, 99, 60)
    assert tuple(bars["12:00:10"][3:]) == (104, 104, 99, 101, 90)
    assert tuple(bars["12:00:20"][3:]) == (99, 101, 99, 101, 70)
    spreads = {r.window_start.strftime("%H:%M:%S"): r for r in w.spread_metrics(silver).collect()}
    assert tuple(spreads["11:59:20"][3:]) == (0.125, 0.25, 0.0)
    assert tuple(spreads["12:00:20"][3:]) == (0.375, 0.5, 0.25)


def _trade(eid, sec, price, volume, side, latency):
    # Made-up trades for the golden windows.
    return ("v1", eid, "T" + eid, "trade_executed", f"2024-01-01T12:00:0{sec}Z", "AAPL", float(price), volume,
            "ACC1", "ACC2", side, "NYSE", "MARKET", latency, dt.date(2024, 1, 1))


def test_golden_trade_windows(spark):
    rows = [
        _trade("x1", 1, 100, 10, "BUY", 0),
        _trade("x2", 2, 110, 30, "SELL", 10),
        _trade("x2", 2, 110, 30, "SELL", 10),
        _trade("x3", 3, 120, 10, None, 50),
        _trade("x4", 4, 100, 10, "BUY", None),
        _trade("x5", 5, 100, 10, "SELL", -1),
    ]
    silver = q.silver_trades(spark.createDataFrame(rows, TRADE_SCHEMA))
    v = w.vwap(silver).collect()
    assert len(v) == 6 and all(r.vwap == 110 and r.total_volume == 50 for r in v)
    bs = w.buy_sell_volume(silver).collect()
    assert all(r.buy_volume == 10 and r.sell_volume == 30 for r in bs)
    lat = w.latency_metrics(silver).collect()
    assert all(r.avg_latency_ms == 20 and r.max_latency_ms == 50 and r.p95_latency_ms == 50 for r in lat)


def test_open_close_within_low_high(spark, sf_small):
    bars = pm.ohlc_1m(spark, sf_small)
    bad = bars.filter(~((F.col("open") >= F.col("low")) & (F.col("open") <= F.col("high"))
                        & (F.col("close") >= F.col("low")) & (F.col("close") <= F.col("high"))))
    bad = bad.filter(~F.isnan("high"))
    assert bad.count() == 0


def test_latency_counts_each_trade_once_not_once_a_window(spark, sf_small):
    plan = pm.latency_metrics(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "Generate explode" in plan
