"""Row-level changes between two versions of a table, and their application to a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _paired(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key in either table, as structs ``l`` and ``r``; keys are unique in both.

    Grouping treats null keys as equal, and one shuffle serves both tables.
    """
    rows = [df.select(*keys, *[(F.struct(*df.columns) if side == own else F.lit(None).cast(other.schema)).alias(side)
                               for side, other in (("l", left), ("r", right))])
            for own, df in (("l", left), ("r", right))]
    return rows[0].unionByName(rows[1]).groupBy(*keys).agg(F.first("l", True).alias("l"), F.first("r", True).alias("r"))


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key whose row differs: ``change``, then the new row, or the old one of a delete.

    Null equals null, and NaN equals NaN.
    """
    pairs = _paired(old, new.select(*old.columns), keys)
    kind: Column = F.when(F.col("l").isNull(), INSERT).when(F.col("r").isNull(), DELETE).otherwise(UPDATE)
    return pairs.filter(~F.col("l").eqNullSafe(F.col("r"))).select(
        kind.alias("change"), F.coalesce("r", "l").alias("row")).select("change", "row.*")


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` after its ``changes``.  Applied twice, they change nothing more."""
    pairs = _paired(table, changes, keys).filter(~F.col("r.change").eqNullSafe(DELETE))
    changed = F.struct(*[F.col(f"r.{c}").alias(c) for c in table.columns])
    return pairs.select(F.when(F.col("r").isNull(), F.col("l")).otherwise(changed).alias("row")).select("row.*")
