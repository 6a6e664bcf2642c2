"""Deal documents into shards that are balanced in bytes, tokens and rows at once.

Equal texts form a group that stays together, unless no shard can hold it within the allowed
imbalance; then it is dealt to as few shards as can.  Groups are placed from the largest to the
smallest, each into the shard where the dot product of its sizes and the shard's free
capacity is highest.  All are placed against the same capacities: those too small to tell
in a shard's balance are first bundled, so that the items to place have a bound, whatever
the size of the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import running_place, save

BUNDLES_OF_SHARD = 500      # smaller groups than this fraction of a shard are bundled to about that size
SIZES = ("_bytes", "_tokens", "_rows")
WEIGHTS = (1.0, 0.3, 0.03)  # of bytes, tokens and rows: rows even out by themselves
IMBALANCE = 0.05            # of a shard, by which it may be overfilled to keep a group whole


def place(sizes: np.ndarray, most: np.ndarray, shards: int) -> list[list[int]]:
    """The shards of every item, a row of ``sizes``; all items together fill the shards evenly.

    An item with several shards, ``most`` of them at most, is to be dealt to them in equal parts.
    """
    total = sizes.sum(axis=0)
    scaled = sizes / np.where(total > 0, total / shards, 1.0)
    free = np.ones((shards, sizes.shape[1]))
    placed: list[list[int]] = [[]] * len(sizes)
    for i in np.argsort(-(scaled @ WEIGHTS), kind="stable"):
        best = np.argsort(-(free @ (scaled[i] * WEIGHTS)), kind="stable")
        chosen = best[_holders(scaled[i], free[best], int(min(most[i], shards)))]
        free[chosen] -= scaled[i] / len(chosen)
        placed[i] = chosen.tolist()
    return placed


def _holders(size: np.ndarray, free: np.ndarray, most: int) -> np.ndarray:
    """The fewest shards, the first ones if possible, that can hold an item of ``size`` in equal parts."""
    if most > 1 and size.max() > IMBALANCE:
        for parts in range(1, most + 1):
            fit = np.flatnonzero((size / parts <= free + IMBALANCE).all(axis=1))
            if len(fit) >= parts:
                return fit[:parts]
    return np.arange(max(1, min(most, int(np.ceil(size.max() - IMBALANCE)))))


def assign_shards(documents: DataFrame, group: str, size: str, tokens: str, shards: int = 40) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    ``group`` names what stays together, ``size`` and ``tokens`` the sizes to balance; null
    sizes count as 0 and a null group is a group.  All rows are placed, also repeated ones.
    """
    spark = documents.sparkSession
    others = [c for c in documents.columns if c not in ("shard", "slot")]
    rows = save(documents.select(
        *others, F.coalesce(size, F.lit(0)).cast("double").alias("_bytes"),
        F.coalesce(tokens, F.lit(0)).cast("double").alias("_tokens"), F.lit(1.0).alias("_rows"),
        F.coalesce(group, F.lit("")).alias("_group")), "sized")
    sums = [F.sum(s).alias(s) for s in SIZES]
    total = rows.agg(*sums).first()
    bundles = shards * BUNDLES_OF_SHARD
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles)).cast("int")
    # At most one group for each bundle and kind of size is as large as that.
    large = F.greatest(*[F.col(s) * F.lit(bundles / (total[s] or 1.0)) for s in SIZES]) >= 1
    items = rows.groupBy("_group").agg(*sums).groupBy(
        F.when(large, F.col("_group")).alias("_name"), F.when(~large, bundle).alias("_bundle")).agg(*sums).toPandas()
    items = items.sort_values(["_name", "_bundle"], ignore_index=True)
    most = np.where(items["_name"].isna(), 1, items["_rows"])
    placed = place(items[list(SIZES)].to_numpy(dtype=float), most, shards)
    weight = (items["_bytes"] + items["_rows"]).tolist()
    named = [(n, w, s) for n, w, s in zip(items["_name"], weight, placed, strict=True) if n is not None]
    bundled = [(int(b), s[0]) for n, b, s in zip(items["_name"], items["_bundle"], placed, strict=True) if n is None]
    dealt = rows.join(F.broadcast(spark.createDataFrame(named, "_name string, _weight double, _shards array<int>")), F.col("_group") == F.col("_name"), "left")
    dealt = dealt.withColumn("_bundle", F.when(F.col("_name").isNull(), bundle)).join(
        F.broadcast(spark.createDataFrame(bundled, "_bundle int, _shard int")), "_bundle", "left")
    whole = dealt.filter("_name is null or size(_shards) = 1").select(
        *others, F.coalesce(F.col("_shard"), F.get("_shards", F.lit(0))).alias("shard"), "_rows")
    if any(len(s) > 1 for *_, s in named):
        torn = dealt.filter("size(_shards) > 1").withColumn("_size", F.col("_bytes") + F.col("_rows"))
        torn = running_place(torn, "_size", "_before", key="_group")    # parts are stretches of equal size
        part = F.least(F.floor(F.col("_before") * F.size("_shards") / F.col("_weight")), F.size("_shards") - 1).cast("int")
        whole = whole.unionByName(torn.select(
            *others, F.get("_shards", part).alias("shard"), "_rows"))
    return running_place(whole, "_rows", "slot", key="shard").select(*others, "shard", "slot")
