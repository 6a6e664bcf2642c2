"""Validation rules for ticks and trades.

A rule holds only when it is true: a null comparison fails.  Comparisons follow
Spark's double ordering, in which NaN lies above every number, so a NaN price
passes ``> 0``.

``tick_rule`` and ``trade_rule`` are plain conjunctions, so a ``filter`` on them
reaches the Parquet scan as pushed filters (a filter drops null like false).
Use ``fails`` to select the rows a rule rejects, nulls included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.time import is_iso_datetime


def _holds(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def fails(rule: Column) -> Column:
    """True when the rule is false or null."""
    return ~_holds(rule)


def tick_rule() -> Column:
    """Silver tick rule: price, volume, bid and ask positive, spread non-negative."""
    return (
        (F.col("price") > 0)
        & (F.col("volume") > 0)
        & (F.col("bid_price") > 0)
        & (F.col("ask_price") > 0)
        & (F.col("spread") >= 0)
    )


def trade_rule() -> Column:
    """Silver trade rule: price and volume positive, latency present and non-negative."""
    return (
        (F.col("price") > 0)
        & (F.col("volume") > 0)
        & (F.col("execution_latency_ms") >= 0)
    )


def _side_known() -> Column:
    return F.col("trade_type").isin("BUY", "SELL")


# Named data-quality rules per stream; each returns true when the row passes.
TICK_QUALITY_RULES = {
    "price_positive": lambda: _holds(F.col("price") > 0),
    "volume_positive": lambda: _holds(F.col("volume") > 0),
    "bid_positive": lambda: _holds(F.col("bid_price") > 0),
    "ask_positive": lambda: _holds(F.col("ask_price") > 0),
    "spread_nonnegative": lambda: _holds(F.col("spread") >= 0),
    "quote_not_crossed": lambda: _holds(F.col("bid_price") <= F.col("ask_price")),
    "time_parseable": lambda: is_iso_datetime("event_time"),
}

TRADE_QUALITY_RULES = {
    "price_positive": lambda: _holds(F.col("price") > 0),
    "volume_positive": lambda: _holds(F.col("volume") > 0),
    "latency_present": lambda: F.col("execution_latency_ms").isNotNull(),
    "latency_nonnegative": lambda: _holds(F.col("execution_latency_ms") >= 0),
    "side_known": lambda: _holds(_side_known()),
    "time_parseable": lambda: is_iso_datetime("event_time"),
}
