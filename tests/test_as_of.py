"""Tables as of an instant: the queries against their SQL, and an event exactly then."""

import datetime as dt

import pytest
from marketlake.plans import recovery
from tests.conftest import spark_vs_sql


@pytest.mark.parametrize("query, sql", [
    (recovery.ticks_as_of, recovery.TICKS_AS_OF_SQL),
    (recovery.trades_as_of, recovery.TRADES_AS_OF_SQL),
    (recovery.replay_extract_ticks, recovery.REPLAY_EXTRACT_TICKS_SQL),
    (recovery.replay_extract_trades, recovery.REPLAY_EXTRACT_TRADES_SQL),
])
def test_queries_equal_sql(spark, sf_small, odd_dir, query, sql):
    for root in (sf_small, odd_dir):
        spark_vs_sql(spark, root, query, sql)
