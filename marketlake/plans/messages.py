"""Queries over the broker message tables: topics, frames, schemas, decoding,
routing outcomes, delivery diagnostics and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.frames import frame_magic, frame_payload, frame_schema_id, is_well_framed
from marketlake.functions.time import bronze_date
from marketlake.operators import messages as m
from marketlake.operators import publish
from marketlake.operators.avro import decode_payloads
from marketlake.schemas import COORDINATES, TRADE_COLUMNS
from marketlake.session import prepare, run_folder
from marketlake.sources.fs import write_table
from marketlake.sources.registry import load_registry
from marketlake.sources.tables import read_table
from marketlake.streaming.ingest import namespace_path


def _avro(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "avro_messages")


def _json(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "json_messages")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_registry")


def topic_pattern_messages(spark: SparkSession, root: str) -> DataFrame:
    """Avro messages of every topic whose name ends in events or ticks."""
    return m.select_topics(_avro(spark, root))


def decode_json_events(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON message decoded into the six event fields, with its coordinates."""
    return m.decode_json(_json(spark, root))


def frame_headers(spark: SparkSession, root: str) -> DataFrame:
    """Magic byte, schema id and payload of each framed Avro message."""
    return m.frame_headers(_avro(spark, root))


def resolve_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Namespace and writer schema version of each framed message."""
    return m.resolve_schemas(_avro(spark, root), _registry(spark, root))


def unknown_schema_messages(spark: SparkSession, root: str) -> DataFrame:
    """Framed messages whose schema id is unregistered or has no namespace."""
    return m.unknown_schemas(_avro(spark, root), _registry(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """JSON messages more than a minute late, written to their own table and read back."""
    late = m.late_messages(_json(spark, root))
    path = f"{run_folder(spark, 'late_events')}/late_events"
    late.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-lag quantiles per topic and day."""
    return m.message_lag_quantiles(_json(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Avro message values delivered more than once to one topic partition."""
    return m.redelivered_messages(_avro(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges per topic partition of the Avro feed."""
    return m.offset_gaps(_avro(spark, root))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter topic messages per reason and broker day."""
    return m.dead_letter_summary(_avro(spark, root))


def _routing(spark: SparkSession, root: str, keep: list[str] | None = None):
    registry = _registry(spark, root)
    entries = load_registry(registry)
    msgs = m.select_topics(_avro(spark, root))
    return entries, m.route(msgs, registry, entries, keep)


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "schema_id", "reason", "raw_value"]


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    """Undecodable messages with their raw bytes, reason and quarantine namespace."""
    return outcomes.filter(F.col("outcome") != m.DECODED).select(
        *COORDINATES, "schema_id", F.col("outcome").alias("reason"), F.col("value").alias("raw_value"),
        F.coalesce(F.col("namespace"), F.lit("_unresolved")).alias("namespace"),
    )


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every undecodable message of the ingested topics, written to a quarantine
    partitioned by namespace (``_unresolved`` where none is known) and read back."""
    _, routing = _routing(spark, root)
    quarantine = quarantine_rows(m.outcomes(routing, COORDINATES + ["value"]))
    path = f"{run_folder(spark, 'decode_quarantine')}/quarantine"
    quarantine.write.mode("overwrite").partitionBy("namespace").parquet(path)
    # With a declared schema, a feed without bad messages reads as an empty table.
    return spark.read.schema(quarantine.schema).parquet(path).select(*QUARANTINE_COLUMNS)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded and quarantined messages per (schema id, namespace)."""
    _, routing = _routing(spark, root)
    return (
        m.outcomes(routing, COORDINATES)
        .groupBy("schema_id", "namespace")
        .agg(F.count_if(F.col("outcome") == m.DECODED).alias("decoded"),
             F.count_if(F.col("outcome") != m.DECODED).alias("quarantined"))
    )


def _unified_bronze(spark: SparkSession, root: str, anchor_id: int) -> DataFrame:
    entries, routing = _routing(spark, root)
    namespace = entries[anchor_id].namespace
    _, fields = routing.plan[namespace]
    decoded = m.decode_namespace(routing, namespace, COORDINATES)
    rows = decoded.filter("_decoded").select(*[f.name for f in fields], "event_date")
    path = namespace_path(run_folder(spark, "unified_bronze"), namespace)
    write_table(rows, path, ["event_date"], mode="append")
    # The declared schema has the fields of every version; files of older ones lack the latest.
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def unified_bronze_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded tick messages, written to the tick namespace's bronze table by date and read back."""
    return _unified_bronze(spark, root, 1)


def unified_bronze_trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trade messages of both schema versions, written to one bronze table by date and read back."""
    return _unified_bronze(spark, root, 2)


def merge_trade_schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Trade bronze rows (old version) and messages decoded with the new trade
    version together; the added optional field is null in old rows."""
    entries = load_registry(_registry(spark, root))
    fields = list(entries[3].fields)
    framed = _avro(spark, root).filter(is_well_framed("value") & (frame_magic("value") == 0)
                                       & (frame_schema_id("value") == 3))
    payloads = framed.select(frame_schema_id("value").alias("schema_id"), frame_payload("value").alias("payload"))
    decoded = (
        decode_payloads(payloads, {3: fields}, fields, [], widen_int=True)
        .filter("_decoded")
        .withColumn("event_date", bronze_date("event_time"))
    )
    added = [f.name for f in fields if f.name not in TRADE_COLUMNS]
    old = read_table(spark, root, "trade_bronze")
    return old.unionByName(decoded.select(*TRADE_COLUMNS, *added), allowMissingColumns=True).select(
        *TRADE_COLUMNS, *added)


def publish_json_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick table as JSON messages keyed by symbol."""
    prepare(spark)
    return publish.publish_json(read_table(spark, root, "tick_bronze"), "price_ticks")


def publish_avro_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick table as unkeyed framed Avro messages under schema id 1."""
    entries = load_registry(_registry(spark, root))
    return publish.publish_avro(read_table(spark, root, "tick_bronze"), "price_ticks", 1, list(entries[1].fields))


def publish_avro_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade table as unkeyed framed Avro messages under schema id 2."""
    entries = load_registry(_registry(spark, root))
    return publish.publish_avro(read_table(spark, root, "trade_bronze"), "trade_events", 2, list(entries[2].fields))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TOPIC_OK = "regexp_full_match(topic, '.*events|.*ticks')"
_FRAMED = "coalesce(octet_length(value) >= 5, false)"
_SCHEMA_ID = "CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT)::BIGINT"
_MAGIC = "CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER)"

TOPIC_PATTERN_MESSAGES_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM avro_messages WHERE {_TOPIC_OK}"""

FRAME_HEADERS_SQL = f"""
SELECT topic, "partition", "offset", {_FRAMED} AS well_framed,
       CASE WHEN {_FRAMED} THEN {_MAGIC} END AS magic,
       CASE WHEN {_FRAMED} THEN {_SCHEMA_ID} END AS schema_id,
       CASE WHEN {_FRAMED} THEN unhex(substr(hex(value), 11)) END AS payload
FROM avro_messages"""

RESOLVE_SCHEMAS_SQL = f"""
SELECT f.topic, f."partition", f."offset", f.schema_id, r.namespace, r.subject, r.version
FROM (SELECT topic, "partition", "offset", {_SCHEMA_ID} AS schema_id FROM avro_messages WHERE {_FRAMED}) f
JOIN schema_registry r ON r.schema_id = f.schema_id AND r.namespace IS NOT NULL"""

UNKNOWN_SCHEMA_MESSAGES_SQL = f"""
SELECT f.topic, f."partition", f."offset", f.schema_id
FROM (SELECT topic, "partition", "offset", {_SCHEMA_ID} AS schema_id FROM avro_messages WHERE {_FRAMED}) f
WHERE NOT EXISTS (SELECT 1 FROM schema_registry r WHERE r.schema_id = f.schema_id AND r.namespace IS NOT NULL)"""


def _json_text(field: str) -> str:
    return (f"CASE json_type(j, '$.{field}') WHEN 'VARCHAR' THEN j ->> '$.{field}' "
            f"WHEN 'BIGINT' THEN json_extract(j, '$.{field}')::VARCHAR WHEN 'UBIGINT' THEN json_extract(j, '$.{field}')::VARCHAR "
            f"WHEN 'DOUBLE' THEN json_extract(j, '$.{field}')::VARCHAR END")


_JSON_PARSED = """
parsed AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM json_messages))"""

DECODE_JSON_EVENTS_SQL = f"""
WITH {_JSON_PARSED}
SELECT topic, "partition", "offset",
       {_json_text('event_id')} AS event_id, {_json_text('event_type')} AS event_type,
       {_json_text('event_time')} AS event_time, {_json_text('stock_symbol')} AS stock_symbol,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> '$.price')::DOUBLE END AS price,
       CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.volume' AS INTEGER) END AS volume
FROM parsed"""

_ISO = ("CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') "
        "THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\\d{2}:\\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)) END")

_LAGS = f"""
{_JSON_PARSED},
texts AS (
  SELECT topic, "partition", "offset", {_json_text('event_id')} AS event_id, {_json_text('event_time')} AS t,
         timezone('UTC', "timestamp") AS broker_time
  FROM parsed),
lagged AS (
  SELECT topic, "partition", "offset", event_id, event_timestamp, broker_time,
         CAST(floor((epoch_us(broker_time) - epoch_us(event_timestamp)) / 1000) AS BIGINT) AS lag_ms
  FROM (SELECT *, {_ISO} AS event_timestamp FROM texts))"""

MESSAGE_LAGS_SQL = f"""
WITH {_LAGS}
SELECT topic, CAST(event_timestamp AS DATE) AS event_day, count(*)::BIGINT AS messages,
       quantile_disc(lag_ms, 0.5)::BIGINT AS p50_ms, quantile_disc(lag_ms, 0.95)::BIGINT AS p95_ms,
       quantile_disc(lag_ms, 0.99)::BIGINT AS p99_ms
FROM lagged WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""

LATE_MESSAGES_SQL = f"""
WITH {_LAGS}
SELECT topic, "partition", "offset", event_id, event_timestamp, broker_time, lag_ms FROM lagged WHERE lag_ms > 60000"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", value, count(*)::BIGINT AS deliveries, min("offset") AS first_offset,
       max("offset") AS last_offset, timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen
FROM avro_messages WHERE value IS NOT NULL GROUP BY topic, "partition", value HAVING count(*) >= 2"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM avro_messages))
WHERE nxt > "offset" + 1"""

DEAD_LETTER_SUMMARY_SQL = """
WITH d AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j, timezone('UTC', "timestamp") AS ts
  FROM avro_messages WHERE topic = 'dlq_events')
SELECT CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN j ->> '$.reason' END AS reason,
       CAST(ts AS DATE) AS broker_day, count(*)::BIGINT AS messages, min(ts) AS first_seen, max(ts) AS last_seen,
       max(length(CASE WHEN json_type(j, '$.detail') = 'VARCHAR' THEN j ->> '$.detail' END))::INTEGER AS max_detail_chars
FROM d GROUP BY 1, 2"""
