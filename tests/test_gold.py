"""Messages carried to gold in several runs end in the same tables as in one."""

from pyspark.sql import functions as F

from marketlake.functions.rules import tick_rule, trade_rule
from marketlake.operators import quality as q
from marketlake.plans import gold
from marketlake.plans import messages as pm


def _same(a, b):
    a, b = (x.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in x.dtypes]) for x in (a, b))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_later_runs_take_in_new_messages_once(spark, sf_small, tmp_path):
    messages = spark.read.parquet(f"{sf_small}/avro_messages.parquet")
    lake = gold.Lake(spark, f"{tmp_path}/lake", f"{sf_small}/schema_registry.parquet")
    for odd in (0, 1):
        messages.filter(F.col("offset") % 2 == odd).write.parquet(f"{tmp_path}/topics/{odd}")
        lake.take_in(f"{tmp_path}/topics/*")
    ticks, trades = pm.unified_bronze_ticks(spark, sf_small), pm.unified_bronze_trades(spark, sf_small)
    expected = gold.day_figures(q.silver_events(ticks, tick_rule()), q.silver_events(trades, trade_rule()))
    assert expected.count() > 0 and _same(lake.gold(), expected)
    assert _same(lake.bronze("ticks"), ticks) and _same(lake.bronze("trades"), trades)
    rejected = spark.read.parquet(f"{tmp_path}/lake/silver_quarantine/trades").drop("ingest_batch").distinct()
    assert rejected.count() == q.invalid_trades(trades).count()

    before = sorted(lake.gold().inputFiles())
    lake.take_in(f"{tmp_path}/topics/*")
    assert sorted(lake.gold().inputFiles()) == before
