"""Messages survive new checkpoints, clean feeds, large registries and odd text."""

import os

from pyspark.sql import functions as F

from marketlake.functions.time import is_iso_datetime
from marketlake.operators import messages as m
from marketlake.plans import messages as pm


def _feed(spark, source, target, condition):
    messages = spark.read.parquet(f"{source}/avro_messages.parquet").filter(condition)
    messages.write.parquet(f"{target}/avro_messages.parquet")
    spark.read.parquet(f"{source}/schema_registry.parquet").write.parquet(f"{target}/schema_registry.parquet")
    return messages


def test_clean_feed_has_an_empty_quarantine(spark, sf_small, tmp_path):
    bad = pm.decode_quarantine(spark, sf_small).select("topic", "partition", "offset")
    messages = spark.read.parquet(f"{sf_small}/avro_messages.parquet")
    clean = m.select_topics(messages).join(bad, ["topic", "partition", "offset"], "left_anti").select(messages.columns)
    clean.write.parquet(f"{tmp_path}/avro_messages.parquet")
    spark.read.parquet(f"{sf_small}/schema_registry.parquet").write.parquet(f"{tmp_path}/schema_registry.parquet")
    assert pm.decode_quarantine(spark, str(tmp_path)).count() == 0


def test_registry_may_hold_any_number_of_schemas(spark, sf_small):
    messages = spark.read.parquet(f"{sf_small}/avro_messages.parquet")
    registry = spark.read.parquet(f"{sf_small}/schema_registry.parquet")
    more = spark.range(5_000_000, 5_120_000).select(
        F.col("id").alias("schema_id"), F.lit("s").alias("subject"), F.lit(1).alias("version"),
        F.lit("other").alias("namespace"), F.lit("{}").alias("schema_json"))
    want = m.resolve_schemas(messages, registry)
    got = m.resolve_schemas(messages, registry.unionByName(more))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_dates_that_do_not_exist_are_not_parseable(spark):
    rows = [("2024-02-29T10:00:00Z", True), ("2024-02-30T10:00:00Z", False), ("N/A", False), (None, False)]
    frame = spark.createDataFrame(rows, "event_time string, want boolean")
    assert frame.filter(is_iso_datetime("event_time") != F.col("want")).isEmpty()


def test_only_strict_json_is_decoded(spark):
    bodies = ["{'event_id': 'a'}", '{"price": NaN, "event_id": "a"}', '{"event_id": "a"}']
    frame = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "offset long, value binary")
    got = {r["offset"]: r["event_id"] for r in m.decode_json(frame, keep=["offset"]).collect()}
    assert got == {0: None, 1: None, 2: "a"}


def test_json_text_is_kept_as_written_and_nothing_may_follow_an_object(spark):
    cases = {
        '{"event_id": 1.50}': "1.50", '{"event_id":1e3}': "1e3", '  {"event_id":-0.0}\n': "-0.0", '{"event_id":7}': "7",
        '{"event_id": "1.0", "note": "\\"event_id\\": 7.00"}': "1.0",
        '{"note": {"event_id": 9.00}, "event_id": 2.10, "more": [{"event_id": 3.00}]}': "2.10",
        '{"event_id": "a"} trailing': None, '{"event_id": "a"}{"event_id": "b"}': None,
        '{"event_id": "a"},{"event_id": "b"}': None, '{"event_id": "a"}]': None,
        '{"event_id": true}': None, '{"event_id": [1.5]}': None, '{"event_id": "true"}': "true", "": None, "[]": None,
    }
    frame = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(cases)], "offset long, value binary")
    got = {r["offset"]: r["event_id"] for r in m.decode_json(frame, keep=["offset"]).collect()}
    assert got == dict(enumerate(cases.values()))
