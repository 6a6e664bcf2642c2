"""Golden cases for event time, rules, frames and the edge cases of silver processing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions import bronze_date, event_timestamp
from marketlake.functions.topics import topic_matches
from marketlake.operators import quality as q
from marketlake.operators import windows as w
from marketlake.schemas import TICK_SCHEMA



@pytest.mark.parametrize("text,timestamp,written", [
    ("2024-03-11T14:30:05.123456+00:00", dt.datetime(2024, 3, 11, 14, 30, 5, 123456), dt.date(2024, 3, 11)),
    ("2024-03-11T14:30:05.123Z", dt.datetime(2024, 3, 11, 14, 30, 5, 123000), dt.date(2024, 3, 11)),
    ("2024-01-01T23:30:00-05:00", dt.datetime(2024, 1, 2, 4, 30), dt.date(2024, 1, 1)),
    ("2024-03-11 14:30:05", dt.datetime(2024, 3, 11, 14, 30, 5), dt.date(2024, 3, 11)),
    ("2024-03-11", None, dt.date(2024, 3, 11)),
    ("11/03/2024 14:30:05", None, None),
    ("1710000000", None, None),
    ("N/A", None, None),
    ("", None, None),
    (None, None, None),
])
def test_event_time_readings(spark, text, timestamp, written):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = spark.createDataFrame([(text,)], "t string").select(
        event_timestamp("t").alias("ts"), bronze_date("t").alias("d")).first()
    assert row.ts == timestamp
    assert row.d == written


def test_topic_pattern_is_anchored(spark):
    topics = ["price_ticks", "trade_events", "dlq_events", "ops_heartbeat", "events_raw", "Price_Ticks", "ticks"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    kept = {r.topic for r in df.filter(topic_matches()).collect()}
    assert kept == {"price_ticks", "trade_events", "dlq_events", "ticks"}


def _tick(eid, time, price=100.0, volume=10, spread=0.02, exchange="NYSE"):
    # Made-up ticks for the edge cases.
    return ("v1", eid, "price_tick", time, "AAPL", price, volume, price - 0.01, price + 0.01, spread, exchange,
            "QUOTE_UPDATE", "OPEN", None)


def test_bad_time_stays_in_silver_but_enters_no_window(spark):
    bronze = spark.createDataFrame([_tick("a", "not-a-time"), _tick("b", "2024-01-01T12:00:00Z")], TICK_SCHEMA)
    silver = q.silver_ticks(bronze)
    assert silver.count() == 2
    assert silver.filter(F.col("event_timestamp").isNull() & F.col("event_date").isNull()).count() == 1
    assert w.ohlc(silver).count() == 6


def test_time_spellings_are_different_keys(spark):
    bronze = spark.createDataFrame([_tick("a", "2024-01-01T12:00:00Z"), _tick("a", "2024-01-01T12:00:00+00:00")],
                                   TICK_SCHEMA)
    assert q.silver_ticks(bronze).count() == 2


def test_conflicting_duplicates_keep_the_least_row(spark):
    rows = [_tick("a", "2024-01-01T12:00:00Z", price=p, exchange=x) for p, x in [(101.0, "A"), (100.0, "Z"),
                                                                                   (100.0, "B")]]
    bronze = spark.createDataFrame(rows, TICK_SCHEMA)
    for parts in (1, 3, 7):
        survivor = q.dedup_events(bronze.repartition(parts)).collect()
        assert [(r.price, r.exchange) for r in survivor] == [(100.0, "B")]


def test_tied_time_opens_with_lower_id(spark):
    bronze = spark.createDataFrame([_tick("b", "2024-01-01T12:00:00Z", price=2.0),
                                    _tick("a", "2024-01-01T12:00:00Z", price=1.0)], TICK_SCHEMA)
    bars = w.ohlc(q.silver_ticks(bronze)).collect()
    assert all(r.open == 1.0 and r.close == 2.0 for r in bars)


def test_windows_cross_midnight(spark):
    bronze = spark.createDataFrame([_tick("a", "2024-01-01T23:59:55Z"), _tick("b", "2024-01-02T00:00:05Z")],
                                   TICK_SCHEMA)
    bars = {r.window_start: r.total_volume for r in w.ohlc(q.silver_ticks(bronze)).collect()}
    assert bars[dt.datetime(2024, 1, 1, 23, 59, 10)] == 20
    assert len(bars) == 7


def test_empty_input_keeps_schemas(spark):
    empty = spark.createDataFrame([], TICK_SCHEMA)
    silver = q.silver_ticks(empty)
    assert silver.count() == 0 and "event_timestamp" in silver.columns
    bars = w.ohlc(silver)
    assert bars.count() == 0
    assert bars.columns == ["window_start", "window_end", "stock_symbol", "open", "high", "low", "close",
                            "total_volume"]
    assert q.invalid_ticks(empty).count() == 0
