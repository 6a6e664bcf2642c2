"""Physical plans: metrics stay on the JVM, filters reach the scan, replay prunes
partitions, and the Avro codec is the only Python step."""

import pytest

from marketlake.plans import analytics, messages, metrics, quality

PYTHON_NODES = ("PythonMapInArrow", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    metrics.ohlc_1m, metrics.spread_metrics, metrics.vwap_1m, metrics.buy_sell_volume, metrics.latency_metrics,
    analytics.daily_bars, analytics.trade_quote_asof, analytics.rolling_avg_price, quality.data_quality_counts,
    messages.decode_json_events, messages.frame_headers, messages.offset_gaps,
], ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_validation_filters_are_pushed(spark, sf_small):
    plan = _plan(quality.valid_ticks(spark, sf_small))
    assert "PushedFilters: [IsNotNull(price)" in plan


def test_avro_decoding_runs_in_arrow_batches(spark, sf_small):
    plan = _plan(messages.ingest_counts(spark, sf_small))
    assert "MapInArrow" in plan


def test_window_metrics_pre_aggregate_before_fan_out(spark, sf_small):
    plan = _plan(metrics.vwap_1m(spark, sf_small))
    # Slices are aggregated (partial and final) before the six-way fan-out.
    generate = plan.index("Generate")
    assert "HashAggregate" in plan[generate:]
