"""Trailing time-range statistics per symbol: rolling mean and rolling z-score.

A range window partitioned by symbol alone would put a hot symbol's whole
history in one task.  Instead rows are partitioned by (symbol, time bucket);
each row is also copied as context into the buckets whose trailing spans reach
back to it (``ceil(span / bucket)`` following buckets).  With the default bucket
width equal to the span, a partition holds at most two spans of one symbol and
each row is shuffled twice; narrower buckets spread a dense symbol over more
tasks at the price of more context copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import micros

FIVE_MINUTES_US = 300_000_000


def trailing_frame(ticks: DataFrame, span_us: int, stats: dict[str, Column], include_now: bool,
                   bucket_us: int | None = None) -> DataFrame:
    """Add ``stats`` computed over the same symbol's rows in the trailing span.

    With ``include_now`` the frame is [t - span, t], peers at t included;
    otherwise [t - span, t), excluding the row itself and every row at t.
    """
    width = bucket_us or span_us
    reach = -(-span_us // width)  # buckets after a row's own whose spans reach back to it
    timed = ticks.filter(F.col("event_timestamp").isNotNull()).withColumn("_us", micros("event_timestamp"))
    bucket = F.col("_us") - F.pmod(F.col("_us"), F.lit(width))
    # One pass: copy 0 is the row itself, copies 1..reach are context rows.
    both = (
        timed.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(reach))))
        .withColumn("_bucket", bucket + F.col("_ahead") * F.lit(width))
        .withColumn("_own", F.col("_ahead") == 0)
        .drop("_ahead")
    )
    frame = (
        Window.partitionBy("stock_symbol", "_bucket")
        .orderBy("_us")
        .rangeBetween(-span_us, 0 if include_now else -1)
    )
    out = both.select("*", *[expr.over(frame).alias(name) for name, expr in stats.items()])
    return out.filter(F.col("_own")).drop("_us", "_bucket", "_own")


def rolling_avg_price(ticks: DataFrame, span_us: int = FIVE_MINUTES_US, bucket_us: int | None = None) -> DataFrame:
    """Mean price and tick count over [t - 5 min, t] at every timestamped tick."""
    out = trailing_frame(
        ticks, span_us,
        {"avg_price_5m": F.avg("price"), "ticks_5m": F.count("price")},
        include_now=True, bucket_us=bucket_us,
    )
    return out.select("event_id", "event_time", "stock_symbol", "event_timestamp", "price",
                      "avg_price_5m", "ticks_5m")


def price_anomalies(ticks: DataFrame, span_us: int = FIVE_MINUTES_US, threshold: float = 4.0,
                    bucket_us: int | None = None) -> DataFrame:
    """Ticks whose price lies more than ``threshold`` sample deviations from the
    mean of the same symbol's prices in [t - 5 min, t)."""
    out = trailing_frame(
        ticks, span_us,
        {"_mean": F.avg("price"), "_sd": F.stddev_samp("price"), "_n": F.count("price")},
        include_now=False, bucket_us=bucket_us,
    )
    z = (F.col("price") - F.col("_mean")) / F.col("_sd")
    return (
        out.filter((F.col("_n") >= 2) & (F.col("_sd") != 0))
        .withColumn("z_score", z)
        .filter(~F.isnan("z_score") & (F.abs(F.col("z_score")) > threshold))
        .select("event_id", "event_time", "stock_symbol", "event_timestamp", "price", "z_score")
    )
