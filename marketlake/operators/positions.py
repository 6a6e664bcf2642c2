"""Positions of trading accounts, carried from day to day and valued at the last price.

Trades are first summed up for each account, symbol and day.  Balances then run over these
sums, so a task sees one row a day of an account's trades in a symbol, however many there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_flows(trades: DataFrame) -> DataFrame:
    """What each account bought less what it sold of a symbol on each UTC day that it traded it."""
    sides = F.explode(F.array(
        F.struct(F.col("buyer_id").alias("account_id"), F.col("volume").alias("bought")),
        F.struct(F.col("seller_id").alias("account_id"), (-F.col("volume")).alias("bought"))))
    return (
        trades.filter("event_timestamp is not null")
        .select(sides.alias("side"), "stock_symbol", F.to_date("event_timestamp").alias("trade_date"))
        .filter("side.account_id is not null")
        .groupBy(F.col("side.account_id").alias("account_id"), "stock_symbol", "trade_date")
        .agg(F.sum("side.bought").alias("bought"))
    )


def last_prices(ticks: DataFrame, days: DataFrame) -> DataFrame:
    """The price of each symbol's latest tick up to the end of each of the ``days`` (symbol and trade_date)."""
    latest = F.max(F.struct("event_timestamp", "event_id", "event_time", "price")).alias("latest")
    quoted = ticks.filter("event_timestamp is not null").groupBy(
        "stock_symbol", F.to_date("event_timestamp").alias("trade_date")).agg(latest)
    both = quoted.unionByName(days.select("stock_symbol", "trade_date"), allowMissingColumns=True).groupBy(
        "stock_symbol", "trade_date").agg(F.max("latest").alias("latest"))
    so_far = Window.partitionBy("stock_symbol").orderBy("trade_date")
    return both.select("stock_symbol", "trade_date", F.max("latest").over(so_far)["price"].alias("mark_price"))


def account_positions(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """End-of-day position, last price and value for each account, symbol and day with a trade."""
    flows = daily_flows(trades)
    so_far = Window.partitionBy("account_id", "stock_symbol").orderBy("trade_date")
    held = flows.select("account_id", "stock_symbol", "trade_date", F.sum("bought").over(so_far).alias("position"))
    days = trades.filter("event_timestamp is not null").select(
        "stock_symbol", F.to_date("event_timestamp").alias("trade_date")).distinct()
    return held.join(last_prices(ticks, days), ["stock_symbol", "trade_date"], "left").select(
        "account_id", "stock_symbol", "trade_date", "position", "mark_price",
        (F.col("position") * F.col("mark_price")).alias("market_value"))
