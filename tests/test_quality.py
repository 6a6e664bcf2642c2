"""Validation, quarantine and deduplication queries against their reference SQL."""

import pytest

from marketlake.plans import quality as pq
from tests.conftest import spark_vs_sql

CASES = [
    (pq.valid_ticks, pq.VALID_TICKS_SQL),
    (pq.valid_trades, pq.VALID_TRADES_SQL),
    (pq.invalid_ticks, pq.INVALID_TICKS_SQL),
    (pq.invalid_trades, pq.INVALID_TRADES_SQL),
    (pq.dedup_ticks, pq.DEDUP_TICKS_SQL),
    (pq.dedup_trades, pq.DEDUP_TRADES_SQL),
    (pq.quarantine_counts, pq.QUARANTINE_COUNTS_SQL),
    (pq.silver_reconciliation, pq.SILVER_RECONCILIATION_SQL),
    (pq.data_quality_counts, pq.DATA_QUALITY_COUNTS_SQL),
    (pq.silver_tick_times, pq.SILVER_TICK_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    spark_vs_sql(spark, sf_small, query, sql)


def test_reconciliation_adds_up(spark, sf_small):
    rows = pq.silver_reconciliation(spark, sf_small).collect()
    assert {r.stream for r in rows} == {"price_ticks", "trade_events"}
    for r in rows:
        assert r.bronze_rows == r.invalid_rows + r.valid_rows
        assert r.duplicates_removed == r.valid_rows - r.silver_rows
