"""Validation, rule quarantine, deduplication and the silver event form.

Order matters: validation runs before deduplication, so an invalid copy of an
event never displaces a valid one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import TICK_QUALITY_RULES, TRADE_QUALITY_RULES, fails, tick_rule, trade_rule
from marketlake.functions.time import event_timestamp, is_iso_datetime
from marketlake.schemas import EVENT_KEY


def valid_rows(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which the rule is true; repeats kept as they occur."""
    return df.filter(rule)


def valid_ticks(df: DataFrame) -> DataFrame:
    """Bronze ticks passing the tick rule."""
    return valid_rows(df, tick_rule())


def valid_trades(df: DataFrame) -> DataFrame:
    """Bronze trades passing the trade rule (a null latency fails)."""
    return valid_rows(df, trade_rule())


def invalid_rows(df: DataFrame, rule: Column) -> DataFrame:
    """Distinct rows for which the rule is not true, as the rule quarantine holds them.

    A null rule counts as failing.  Identical rows collapse to one; Spark's
    grouping treats NaN as equal to NaN and null as equal to null.
    """
    return df.filter(fails(rule)).distinct()


def invalid_ticks(df: DataFrame) -> DataFrame:
    return invalid_rows(df, tick_rule())


def invalid_trades(df: DataFrame) -> DataFrame:
    return invalid_rows(df, trade_rule())


def dedup_events(df: DataFrame, keys: list[str] | None = None, cluster: list[str] | None = None) -> DataFrame:
    """One row per event identity, keeping the least row by the other columns.

    Keys compare as exact text.  Among rows sharing a key the survivor is the
    least by the remaining columns in table order, nulls first (NaN above every
    number), so the result does not depend on row order or partitioning.

    Plan: one shuffle on the key, a sort within partitions and ``row_number``;
    Spark adds a map-side top-1 (window group limit) that drops repeats before
    the shuffle.  Repeats per key are few, so no key is hot.

    ``cluster`` names columns that are functions of the key (such as a time
    slice of ``event_time``).  Rows are then shuffled on those columns instead,
    and a following aggregation grouped by them needs no shuffle of its own.
    """
    keys = keys or EVENT_KEY
    others = [c for c in df.columns if c not in keys and c not in (cluster or [])]
    if not others:
        return df.dropDuplicates(keys)
    if cluster:
        df = df.repartition(*[F.col(c) for c in cluster])
    first = Window.partitionBy(*keys, *(cluster or [])).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return df.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def timed_silver_events(df: DataFrame, rule: Column, cluster: Column, cluster_name: str) -> DataFrame:
    """Silver events that carry a timestamp, deduplicated on a partitioning by
    (stock_symbol, ``cluster``), where ``cluster`` is a function of the event time.

    Copies of one event share their time text and hence their timestamp, so
    filtering untimed rows before deduplication keeps the survivor unchanged.
    """
    timed = (
        valid_rows(df, rule)
        .withColumn("event_timestamp", event_timestamp("event_time"))
        .filter(F.col("event_timestamp").isNotNull())
        .withColumn(cluster_name, cluster)
    )
    deduped = dedup_events(timed, cluster=["stock_symbol", cluster_name])
    return deduped.withColumn("event_date", F.to_date("event_timestamp"))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and replace ``event_date`` by its UTC date."""
    out = df.withColumn("event_timestamp", event_timestamp("event_time"))
    if "event_date" in df.columns:
        out = out.withColumn("event_date", F.to_date("event_timestamp"))
    return out


def silver_events(df: DataFrame, rule: Column) -> DataFrame:
    """Valid, deduplicated events with a typed event time."""
    return with_event_time(dedup_events(valid_rows(df, rule)))


def silver_ticks(tick_bronze: DataFrame) -> DataFrame:
    return silver_events(tick_bronze, tick_rule())


def silver_trades(trade_bronze: DataFrame) -> DataFrame:
    return silver_events(trade_bronze, trade_rule())


def quarantine_counts(tick_bronze: DataFrame, trade_bronze: DataFrame) -> DataFrame:
    """Number of distinct rejected rows per stream."""
    ticks = invalid_ticks(tick_bronze).agg(F.count(F.lit(1)).alias("rejected"))
    trades = invalid_trades(trade_bronze).agg(F.count(F.lit(1)).alias("rejected"))
    return (
        ticks.select(F.lit("price_ticks").alias("stream"), "rejected")
        .unionByName(trades.select(F.lit("trade_events").alias("stream"), "rejected"))
    )


def reconcile(df: DataFrame, rule: Column, stream: str) -> DataFrame:
    """Account for every bronze row: rejected, removed as duplicate or kept.

    Rows are first counted per event key (partial aggregation on the map side),
    then the per-key counts are summed; a key with at least one valid row is one
    silver row, windowless when its time text is not ISO-8601.
    """
    per_key = df.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(rule).alias("_valid"),
    )
    kept = F.col("_valid") > 0
    return per_key.agg(
        F.sum("_rows").alias("bronze_rows"),
        F.sum("_valid").alias("valid_rows"),
        F.count_if(kept).alias("silver_rows"),
        F.count_if(kept & ~is_iso_datetime("event_time")).alias("windowless"),
    ).select(
        F.lit(stream).alias("stream"),
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.col("bronze_rows") - F.col("valid_rows"), F.lit(0)).cast("bigint").alias("invalid_rows"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        "silver_rows",
        (F.coalesce(F.col("valid_rows"), F.lit(0)) - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        "windowless",
    )


def silver_reconciliation(tick_bronze: DataFrame, trade_bronze: DataFrame) -> DataFrame:
    return reconcile(tick_bronze, tick_rule(), "price_ticks").unionByName(
        reconcile(trade_bronze, trade_rule(), "trade_events")
    )


def rule_failures(df: DataFrame, rules: dict[str, Callable[[], Column]], stream: str) -> DataFrame:
    """Rows failing each named rule per bronze ``event_date``, in one pass.

    Each rule becomes a ``count_if`` in a single grouped aggregation; the wide
    row is then unpivoted and zero counts dropped.
    """
    aggs = [F.count_if(~rule()).alias(name) for name, rule in rules.items()]
    per_date = df.groupBy("event_date").agg(*aggs)
    unpivoted = per_date.unpivot("event_date", list(rules), "rule", "failures")
    return unpivoted.filter(F.col("failures") > 0).select(
        F.lit(stream).alias("stream"), "event_date", "rule", F.col("failures").cast("bigint")
    )


def data_quality_counts(tick_bronze: DataFrame, trade_bronze: DataFrame) -> DataFrame:
    return rule_failures(tick_bronze, TICK_QUALITY_RULES, "price_ticks").unionByName(
        rule_failures(trade_bronze, TRADE_QUALITY_RULES, "trade_events")
    )
