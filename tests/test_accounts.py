"""Account positions against SQL, and anomaly scores on the rare trades they should find."""

import math

from marketlake.plans import accounts
from marketlake.plans.metrics import silver_trades_of
from tests.conftest import spark_vs_sql


def test_positions_equal_sql(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        assert len(spark_vs_sql(spark, root, accounts.account_positions, accounts.ACCOUNT_POSITIONS_SQL)) > 0


def test_rare_trades_outscore_others(spark, sf_medium):
    scores = accounts.trade_anomaly_scores(spark, sf_medium)
    sizes = silver_trades_of(spark, sf_medium).select("event_id", "event_time", "stock_symbol", "volume", "execution_latency_ms")
    rows = scores.join(sizes, ["event_id", "event_time", "stock_symbol"]).collect()
    assert len(rows) == scores.count() > 0
    assert all(r["anomaly_score"] is not None and not math.isnan(r["anomaly_score"]) for r in rows)
    rare = [r["anomaly_score"] for r in rows if r["volume"] >= 10_000 or r["execution_latency_ms"] >= 500]
    others = [r["anomaly_score"] for r in rows if r["volume"] < 10_000 and r["execution_latency_ms"] < 500]
    won = sum((a > b) + (a == b) / 2 for a in rare for b in others)
    assert len(rare) >= 10 and won >= 0.95 * len(rare) * len(others)


def test_without_past_trades_every_score_is_a_number(spark, sf_small):
    rows = accounts.trade_anomaly_scores(spark, sf_small, "2000-01-01").collect()
    assert rows and all(r["anomaly_score"] == 0.0 for r in rows)
