"""Score trades by how unusual they are, learned from past trades without labels.

What is usual is a list of thresholds for volume, for latency and for how far a price lies
from the symbol's median: each threshold is exceeded by a smaller share of past trades than
the one before.  A trade's score is the rarity of its most unusual side, as a power of ten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 20                  # thresholds for each power of ten
POWERS = 5                  # the rarest threshold is exceeded by one trade in 10 ** POWERS
ACCURACY = 1_000_000        # of the quantiles; their sketch stays below a few MB


@dataclass(frozen=True)
class Usual:
    """Thresholds of each side, and each symbol's median price as a table."""

    thresholds: dict[str, list[float]]
    medians: DataFrame


def _sides(trades: DataFrame, medians: DataFrame) -> DataFrame:
    """``trades`` with how large they are on each side; a price of a new symbol is nothing unusual."""
    far = F.abs(F.ln(F.col("price") / F.col("_median")))
    return trades.join(medians, "stock_symbol", "left").select(
        *[trades[c] for c in trades.columns],
        F.col("volume").cast("double").alias("_volume"), F.col("execution_latency_ms").cast("double").alias("_latency"),
        F.coalesce(far, F.lit(0.0)).alias("_price"))


def learn(past: DataFrame) -> Usual:
    """What is usual among ``past`` trades; the driver receives the thresholds alone."""
    sound = past.filter(~F.isnan("price"))
    medians = sound.groupBy("stock_symbol").agg(F.percentile_approx("price", 0.5).alias("_median"))
    shares = [1 - 10 ** (-step / STEPS) for step in range(1, STEPS * POWERS + 1)]
    sides = ["_volume", "_latency", "_price"]
    row = _sides(sound, medians).agg(*[F.percentile_approx(s, shares, ACCURACY).alias(s) for s in sides]).first()
    return Usual({s: row[s] or [] for s in sides}, medians)


def _rarity(side: str, thresholds: list[float]) -> Column:
    """Powers of ten; beyond the last threshold it grows with the excess, by less than a step."""
    if not thresholds:
        return F.lit(0.0)
    value, steps = F.col(side), F.array(*[F.lit(t) for t in thresholds])
    passed = F.size(F.filter(steps, lambda t: value > t)) / STEPS
    excess = F.when(F.isnan(value), 1.0).otherwise(value / (F.abs(value) + thresholds[-1] + 1))
    return passed + excess / STEPS


def score(trades: DataFrame, usual: Usual) -> DataFrame:
    """``trades`` with ``anomaly_score``, greater for more unusual ones and never null or NaN.

    A price that is no number is as unusual as can be.
    """
    sides = _sides(trades, usual.medians)
    rarity = F.greatest(*[_rarity(s, t) for s, t in usual.thresholds.items()])
    return sides.select(*trades.columns, F.coalesce(rarity, F.lit(0.0)).alias("anomaly_score"))
