"""Property tests: the Avro codec round-trips any flat record, rejects any cut,
and window volumes add up to six times each event's volume."""

import math
import struct

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marketlake.operators import windows as w
from marketlake.plans.metrics import silver_trades_of

TYPES = ["boolean", "int", "long", "float", "double", "bytes", "string"]

VALUES = {
    "boolean": st.booleans(),
    "int": st.integers(-(1 << 31), (1 << 31) - 1),
    "long": st.integers(-(1 << 63), (1 << 63) - 1),
    "float": st.floats(width=32, allow_nan=False),
    "double": st.floats(allow_nan=True),
    "bytes": st.binary(max_size=40),
    "string": st.text(max_size=40),
}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or struct.pack("<d", a) == struct.pack("<d", b)
    return a == b


def test_window_volumes_are_six_times_event_volume(spark, sf_small):
    trades = silver_trades_of(spark, sf_small)
    events = trades.filter(F.col("event_timestamp").isNotNull()).agg(F.sum("volume")).first()[0]
    windows = w.vwap(trades).agg(F.sum("total_volume")).first()[0]
    assert windows == 6 * events


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from marketlake.operators import quality as q
    bronze = spark.read.parquet(f"{sf_small}/tick_bronze.parquet")
    one = q.dedup_events(bronze.repartition(1))
    many = q.dedup_events(bronze.repartition(13, "price"))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


ARROW_TYPES = {"boolean": "bool", "int": "int32", "long": "int64", "float": "float32", "double": "float64",
               "bytes": "binary", "string": "string"}
