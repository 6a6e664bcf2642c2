"""Exact duplicates by naming blocks of text with integers.

A text is cut into blocks of fixed length.  Equal blocks get equal integer names: blocks
are dealt into buckets by a 64-bit hash, the distinct blocks of a bucket are sorted, and
bucket and rank make the name.  Adjacent names are then named in pairs, in the same way,
until one name is left for each document.  Different texts never share a name, whatever
the hash does: it only deals the buckets, and nearly all of them hold a single block, whose
rank needs no sorting.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import attach, lower_ascii, save

BLOCK = 1024        # characters


def _name(rows: DataFrame, bucket: Callable[[Column], Column]) -> DataFrame:
    """Replace the array ``_units`` by the units' names, in the same order."""
    units = rows.select(F.explode("_units").alias("unit")).select(bucket(F.col("unit")).alias("bucket"), "unit")
    units = units.distinct()
    crowded = units.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    first = F.transform("_units", lambda u: F.struct(bucket(u).alias("bucket"), F.lit(1).alias("rank")))
    if crowded.isEmpty():
        return rows.withColumn("_units", first)
    ranked = units.join(crowded, "bucket", "left_semi").select(
        "bucket", "unit", F.dense_rank().over(Window.partitionBy("bucket").orderBy("unit")).alias("rank"))
    single = rows.select("_row", F.posexplode("_units").alias("at", "unit")).withColumn("bucket", bucket(F.col("unit")))
    named = single.join(ranked, ["bucket", "unit"], "left").select(
        "_row", F.struct("at", F.struct("bucket", F.coalesce("rank", F.lit(1)).alias("rank")).alias("name")).alias("u"))
    named = named.groupBy("_row").agg(F.sort_array(F.collect_list("u"))["name"].alias("_units"))
    return rows.drop("_units").join(named, "_row")


def exact_duplicates(
    documents: DataFrame, text: str = "text", bucket: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``documents`` without ``text``, with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.  Of equal
    texts the row with the largest doc_id is kept, and exactly one if that repeats.  Columns
    with one of the three names are replaced.
    """
    others = [c for c in documents.columns if c not in (text, "keep_id", "group_size", "kept")]
    whole = lower_ascii(F.coalesce(text, F.lit("")))
    blocks = F.when(F.length(whole) <= BLOCK, F.array(whole)).otherwise(
        F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    rows = save(documents.select(*others, blocks.alias("_units"), F.monotonically_increasing_id().alias("_row")), "blocks")
    rows = save(_name(rows, bucket), "block-names")
    most = rows.agg(F.max(F.size("_units"))).first()[0] or 1
    while most > 1:
        most = (most + 1) // 2
        last = F.struct(F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("rank"))   # beside an odd name
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("_units") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("_units", 2 * i).alias("a"), F.coalesce(F.get("_units", 2 * i + 1), last).alias("b")))
        rows = save(_name(save(rows.withColumn("_units", pairs), "block-pairs"), bucket), "block-names")
    rows = save(rows.select(*others, "_row", F.get("_units", F.lit(0)).alias("_name")), "names")
    groups = rows.groupBy("_name").agg(
        F.max(F.struct("doc_id", "_row")).alias("_best"), F.count(F.lit(1)).alias("group_size"))
    return attach(rows, groups, "_name", "group_size").select(
        *others, F.col("_best.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best._row")).alias("kept"))
