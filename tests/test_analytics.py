"""Bars, daily analytics, as-of quotes and rolling statistics against reference SQL."""

import pandas as pd
import pytest

from marketlake.plans import analytics as pa
from tests.conftest import duck, spark_vs_sql

CASES = [
    (pa.minute_bars, pa.MINUTE_BARS_SQL),
    (pa.daily_bars, pa.DAILY_BARS_SQL),
    (pa.bar_volatility, pa.BAR_VOLATILITY_SQL),
    (pa.daily_trading_kpis, pa.DAILY_TRADING_KPIS_SQL),
    (pa.top_symbols_by_notional, pa.TOP_SYMBOLS_BY_NOTIONAL_SQL),
    (pa.exchange_volume_share, pa.EXCHANGE_VOLUME_SHARE_SQL),
    (pa.account_activity, pa.ACCOUNT_ACTIVITY_SQL),
    (pa.crossed_quotes, pa.CROSSED_QUOTES_SQL),
    (pa.latest_quote_per_symbol, pa.LATEST_QUOTE_PER_SYMBOL_SQL),
    (pa.trade_quote_asof, pa.TRADE_QUOTE_ASOF_SQL),
    (pa.effective_spread, pa.EFFECTIVE_SPREAD_SQL),
    (pa.rolling_avg_price, pa.ROLLING_AVG_PRICE_SQL),
    (pa.price_anomalies, pa.PRICE_ANOMALIES_SQL),
    (pa.order_flow_imbalance, pa.ORDER_FLOW_IMBALANCE_SQL),
    (pa.symbol_day_activity, pa.SYMBOL_DAY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    spark_vs_sql(spark, sf_small, query, sql, rtol=1e-7)


def _dated(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(trade_date=pd.to_datetime(df["trade_date"]).dt.strftime("%Y-%m-%d"))


def test_distinct_accounts_within_ten_percent(spark, sf_small):
    actual = _dated(pa.approx_distinct_accounts(spark, sf_small).toPandas())
    exact = _dated(duck(sf_small).execute(pa.APPROX_DISTINCT_ACCOUNTS_SQL).df())
    merged = actual.merge(exact, on=["trade_date", "stock_symbol"], suffixes=("", "_exact"))
    assert len(merged) == len(actual) == len(exact)
    assert (merged.trades == merged.trades_exact).all()
    assert ((merged.accounts - merged.accounts_exact).abs() <= 0.1 * merged.accounts_exact).all()


def test_latency_quantile_ranks(spark, sf_small):
    actual = _dated(pa.approx_latency_quantiles(spark, sf_small).toPandas())
    exact = _dated(duck(sf_small).execute(pa.APPROX_LATENCY_QUANTILES_SQL).df())
    assert len(actual) == len(exact)
    merged = actual.merge(exact, on=["trade_date", "stock_symbol"], suffixes=("", "_exact"))
    assert (merged.trades == merged.trades_exact).all()
    for q in ("p50_ms", "p95_ms", "p99_ms"):
        assert (merged[q] == merged[q + "_exact"]).mean() > 0.95


def test_top_symbols_are_ranked(spark, sf_small):
    df = pa.top_symbols_by_notional(spark, sf_small).toPandas()
    assert df.groupby("trade_date")["rank"].max().le(10).all()
    for _, day in df.groupby("trade_date"):
        assert list(day.sort_values("rank")["rank"]) == list(range(1, len(day) + 1))


def test_exchange_shares_sum_to_one(spark, sf_small):
    df = pa.exchange_volume_share(spark, sf_small).toPandas()
    sums = df.groupby("trade_date")["share"].sum()
    assert ((sums - 1).abs() < 1e-9).all()


def test_rolling_with_narrow_buckets_is_unchanged(spark, sf_small):
    from marketlake.operators import rolling
    from marketlake.plans.metrics import silver_ticks_of
    from tests.conftest import assert_frames_match
    ticks = silver_ticks_of(spark, sf_small)
    wide = rolling.rolling_avg_price(ticks).toPandas()
    narrow = rolling.rolling_avg_price(ticks, bucket_us=60_000_000).toPandas()
    assert_frames_match(narrow, wide, rtol=1e-9)
    wide = rolling.price_anomalies(ticks).toPandas()
    narrow = rolling.price_anomalies(ticks, bucket_us=45_000_000).toPandas()
    assert_frames_match(narrow, wide, rtol=1e-9)
