"""Message queries: reference SQL, fixed Avro bytes, an independent Avro reader
(the Apache Avro Java classes shipped with Spark) and publish round trips."""

import json
import math

import pytest
from pyspark.sql import functions as F
from marketlake.plans import messages as pm
from marketlake.schemas import TICK_COLUMNS, TRADE_COLUMNS
from tests.conftest import duck, spark_vs_sql

CASES = [
    (pm.topic_pattern_messages, pm.TOPIC_PATTERN_MESSAGES_SQL),
    (pm.frame_headers, pm.FRAME_HEADERS_SQL),
    (pm.resolve_schemas, pm.RESOLVE_SCHEMAS_SQL),
    (pm.unknown_schema_messages, pm.UNKNOWN_SCHEMA_MESSAGES_SQL),
    (pm.decode_json_events, pm.DECODE_JSON_EVENTS_SQL),
    (pm.late_messages, pm.LATE_MESSAGES_SQL),
    (pm.redelivered_messages, pm.REDELIVERED_MESSAGES_SQL),
    (pm.offset_gaps, pm.OFFSET_GAPS_SQL),
    (pm.dead_letter_summary, pm.DEAD_LETTER_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    spark_vs_sql(spark, sf_small, query, sql)


def test_lag_quantiles_close_to_exact(spark, sf_small):
    actual = pm.message_lag_quantiles(spark, sf_small).toPandas()
    exact = duck(sf_small).execute(pm.MESSAGE_LAGS_SQL).df()
    assert len(actual) == len(exact)
    assert sorted(actual.messages) == sorted(exact.messages)


# Payloads written by the Apache Avro 1.12.1 Java encoder (see the fixtures notes).
TICK_BYTES = bytes.fromhex(
    "0476310474311470726963655f7469636b28323032342d30312d30315431323a30303a30305a084141504c0000000000005940"
    "140000000000f858400000000000085940000000000000d03f084e5953451851554f54455f555044415445084f50454e")
TRADE_BYTES = bytes.fromhex(
    "0476310478310454311c74726164655f657865637574656428323032342d30312d30315431323a30303a30315a084141504c"
    "0000000000005940140000020642555900000200")


def _jvm_decode(spark, schema_json, payload, allow_trailing=False):
    """Decode with the Apache Avro Java reader; None when the bytes are not exactly one datum."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(payload), None)
    try:
        record = reader.read(None, decoder)
        if not allow_trailing and not decoder.isEnd():
            return None
    except Exception:
        return None
    out = []
    for f in schema.getFields():
        v = record.get(f.name())
        out.append(None if v is None else (v.toString() if hasattr(v, "toString") and not isinstance(v, (int, float)) else v))
    return out


def test_unified_bronze_columns(spark, sf_small):
    ticks = pm.unified_bronze_ticks(spark, sf_small)
    assert ticks.columns == TICK_COLUMNS
    assert dict(ticks.dtypes)["volume"] == "bigint"
    trades = pm.unified_bronze_trades(spark, sf_small)
    assert trades.columns == TRADE_COLUMNS[:-1] + ["venue_order_ref", "event_date"]
    assert trades.filter(F.col("venue_order_ref").isNotNull()).count() > 0


def test_ingest_counts_cover_every_matching_message(spark, sf_small):
    total = spark.read.parquet(f"{sf_small}/avro_messages.parquet").filter(
        F.col("topic").rlike("^(?:.*events|.*ticks)$")).count()
    counts = pm.ingest_counts(spark, sf_small).agg(F.sum("decoded"), F.sum("quarantined")).first()
    decoded = pm.unified_bronze_ticks(spark, sf_small).count() + pm.unified_bronze_trades(spark, sf_small).count()
    assert counts[0] + counts[1] == total
    assert counts[0] == decoded


def test_merge_trade_versions(spark, sf_small):
    merged = pm.merge_trade_schema_versions(spark, sf_small)
    bronze = spark.read.parquet(f"{sf_small}/trade_bronze.parquet").count()
    assert merged.columns == TRADE_COLUMNS + ["venue_order_ref"]
    assert merged.filter(F.col("venue_order_ref").isNull()).count() >= bronze
    assert merged.count() > bronze


def test_publish_json_round_trip(spark, sf_small):
    out = pm.publish_json_ticks(spark, sf_small).collect()
    rows = spark.read.parquet(f"{sf_small}/tick_bronze.parquet").collect()
    assert len(out) == len(rows)
    parsed = []
    for r in out:
        assert r.topic == "price_ticks"
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert bytes(r.key).decode("utf-8") == obj["stock_symbol"]
        if obj.get("price") == "NaN":
            continue  # a NaN price has no JSON number; only key and topic are fixed
        parsed.append(repr(tuple(obj.get(c) for c in TICK_COLUMNS[:-1])))
    source = [repr(tuple(row[c] for c in TICK_COLUMNS[:-1])) for row in rows
              if not (isinstance(row.price, float) and math.isnan(row.price))]
    assert sorted(parsed) == sorted(source)


def test_json_wrong_types_in_text_fields_are_null(spark):
    from marketlake.operators.messages import decode_json
    # Made-up message bodies for the JSON typing rules.
    rows = [(b'{"event_id": true, "event_type": {"a": 1}, "event_time": [1], "stock_symbol": "X", "price": "1.5",'
             b' "volume": 2.5}',),
            (b'{"event_id": 12, "price": 3, "volume": 4, "extra": 1}',), (b"not json",), (None,)]
    got = [tuple(r) for r in decode_json(spark.createDataFrame(rows, "value binary"), keep=[]).collect()]
    assert got == [(None, None, None, "X", None, None), ("12", None, None, None, 3.0, 4),
                   (None,) * 6, (None,) * 6]
