"""Broker messages: topic selection, JSON decoding, Avro frames, schema
resolution, routing outcomes and delivery diagnostics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.frames import frame_magic, frame_payload, frame_schema_id, is_well_framed
from marketlake.functions.time import bronze_date, event_timestamp, micros
from marketlake.functions.topics import DEFAULT_TOPIC_PATTERN, topic_matches
from marketlake.operators.avro import Field, decode_payloads, merged_fields
from marketlake.schemas import COORDINATES, JSON_EVENT_SCHEMA
from marketlake.sources.registry import SchemaEntry, namespaces

SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
DECODE_ERROR = "decode_error"
DECODED = "decoded"


# Without these, single-quoted text and bare NaN would pass as JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_topics(envelopes: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Messages of every topic whose whole name matches the pattern."""
    return envelopes.filter(topic_matches(pattern))


# Closes the array that a value is parsed in; missing if the value's own text closed it.
_END = "_end_of_value"

_STRING = r'"(?:[^"\\]|\\.)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*"
NESTED_LEVELS = 4


def _written_number(text: Column, name: str) -> Column:
    """A number in the top-level field ``name``, as the JSON text writes it.

    String values and then nested objects and arrays, up to ``NESTED_LEVELS`` deep, are taken
    out first, so that nothing in them is mistaken for the field.
    """
    bare = F.regexp_replace(text, rf"^\s+|({_STRING}\s*+:)|{_STRING}", "$1")
    for _ in range(NESTED_LEVELS):
        bare = F.regexp_replace(bare, r"(?<=[:,\[\s])[\[{][^\[\]{}]*+[\]}]", "")
    return F.regexp_extract(bare, rf'(?s)^.*"{name}"\s*:\s*({_NUMBER})', 1)


def parse_json_fields(envelopes: DataFrame, schema, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the schema's fields of each UTF-8 JSON value.

    ``from_json`` ignores what follows a value, so the value is parsed as the first item of
    an array with a closing item of our own: any other text between them makes it bad JSON.
    Bad JSON and non-objects give nulls, as do mistyped fields.  ``from_json`` also turns
    whatever a text field holds into text.  Where that could be a boolean, object, array or
    fraction, its JSON type is checked on a variant parse: the first three are wrong types,
    and a number's text is taken from the JSON as written (``1.50``, ``1e3``).  All of this
    stays on the JVM, and the checks run only for those rare rows.
    """
    text = F.col("value").cast("string")
    item = T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())])
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(item), STRICT_JSON)
    whole = envelopes.select(*keep, F.col("value").alias("_raw"), items.alias("_items"))
    alone = (F.size("_items") == 2) & (F.get("_items", F.lit(1))[_END] == 1)
    parsed = whole.select(*keep, "_raw", F.when(alone, F.get("_items", F.lit(0))).alias("_e"))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    suspect = {n: F.coalesce(F.col(f"_e.{n}").rlike(r"^(true$|false$|[{\[]|-?[0-9.]+(E-?[0-9]+)?$)"), F.lit(False)) for n in texts}
    any_suspect = F.lit(False)
    for flag in suspect.values():
        any_suspect = any_suspect | flag
    # One variant parse per suspect row, in its own projection.
    checked = parsed.select("*", F.when(any_suspect, F.try_parse_json(F.col("_raw").cast("string"))).alias("_v"))
    fields = []
    for f in schema.fields:
        value = F.col(f"_e.{f.name}")
        if f.name in suspect:
            kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{f.name}", "variant"))
            value = (
                F.when(~suspect[f.name] | kind.isNull() | (kind == "STRING"), value)
                .when(~kind.rlike("^(OBJECT|ARRAY|BOOLEAN)"), _written_number(F.col("_raw").cast("string"), f.name))
            )
        fields.append(value.alias(f.name))
    return checked.select(*keep, *fields)


def decode_json(envelopes: DataFrame, schema=JSON_EVENT_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Parse each UTF-8 JSON value into the schema's fields, flattened.

    Bad JSON, a non-object or text after the object gives all-null fields, a mistyped
    field gives null in that field only, a number in a text field keeps its text as
    written, extra fields are ignored.
    """
    keep = COORDINATES if keep is None else keep
    return parse_json_fields(envelopes, schema, keep)


def frame_headers(envelopes: DataFrame) -> DataFrame:
    """Magic byte, schema id and payload of each framed value."""
    return envelopes.select(
        *COORDINATES,
        is_well_framed("value").alias("well_framed"),
        frame_magic("value").alias("magic"),
        frame_schema_id("value").alias("schema_id"),
        frame_payload("value").alias("payload"),
    )


def resolve_schemas(envelopes: DataFrame, registry: DataFrame) -> DataFrame:
    """Well-framed messages whose id has a registry row with a namespace."""
    known = registry.filter(F.col("namespace").isNotNull()).select("schema_id", "namespace", "subject", "version")
    framed = envelopes.filter(is_well_framed("value")).select(
        *COORDINATES, frame_schema_id("value").alias("schema_id"))
    return framed.join(known, "schema_id", "inner").select(
        *COORDINATES, "schema_id", "namespace", "subject", "version")


def unknown_schemas(envelopes: DataFrame, registry: DataFrame) -> DataFrame:
    """Well-framed messages whose id is unregistered or has no namespace."""
    known = registry.filter(F.col("namespace").isNotNull()).select("schema_id")
    framed = envelopes.filter(is_well_framed("value")).select(
        *COORDINATES, frame_schema_id("value").alias("schema_id"))
    return framed.join(known, "schema_id", "left_anti").select(*COORDINATES, "schema_id")


# ---------------------------------------------------------------------------
# Routing framed Avro messages by schema id.

@dataclass
class Routing:
    """Per-message outcome before decoding, and the decode plan per namespace."""

    classified: DataFrame                 # coordinates, value, schema_id, namespace, _pre (null = decodable)
    plan: dict[str, tuple[dict[int, list[Field]], list[Field]]]  # namespace -> (fields by id, table fields)


def route(envelopes: DataFrame, registry: DataFrame, entries: dict[int, SchemaEntry],
          keep: list[str] | None = None) -> Routing:
    """Classify framed messages: short frame, bad magic, unknown schema, or decodable."""
    keep = keep or COORDINATES
    ns_of = registry.select("schema_id", "namespace")
    framed = envelopes.select(
        *keep, "value",
        is_well_framed("value").alias("_framed"),
        frame_magic("value").alias("_magic"),
        frame_schema_id("value").alias("schema_id"),
        frame_payload("value").alias("payload"),
    ).join(ns_of, "schema_id", "left")
    pre = (
        F.when(~F.col("_framed"), F.lit(SHORT_FRAME))
        .when(F.col("_magic") != 0, F.lit(BAD_MAGIC))
        .when(F.col("namespace").isNull(), F.lit(UNKNOWN_SCHEMA))
    )
    classified = framed.withColumn("_pre", pre).drop("_framed", "_magic")
    plan = {}
    for ns, group in namespaces(entries).items():
        by_id = {e.schema_id: list(e.fields) for e in group if e.fields is not None}
        table_fields = merged_fields([list(e.fields) for e in group if e.fields is not None])
        plan[ns] = (by_id, table_fields)
    return Routing(classified, plan)


def decode_namespace(routing: Routing, namespace: str, passthrough: list[str],
                     widen_int: bool = True) -> DataFrame:
    """Decode the decodable messages of one namespace.

    Output: ``passthrough`` columns, ``_decoded`` (false on a decode error), the
    namespace's table fields and the bronze ``event_date``.
    """
    by_id, fields = routing.plan[namespace]
    candidates = routing.classified.filter(F.col("_pre").isNull() & (F.col("namespace") == namespace))
    decoded = decode_payloads(candidates, by_id, fields, passthrough, widen_int=widen_int)
    has_time = any(f.name == "event_time" for f in fields)
    return decoded.withColumn("event_date", bronze_date("event_time") if has_time else F.lit(None).cast("date"))


def outcomes(routing: Routing, passthrough: list[str]) -> DataFrame:
    """Every routed message with its outcome: one of the four failures or decoded.

    Decoding is checked in one pass over all decodable messages, whatever their
    namespace, keeping only the validity flag.
    """
    by_id = {sid: fields for ns in routing.plan.values() for sid, fields in ns[0].items()}
    cols = list(dict.fromkeys(passthrough + ["schema_id", "namespace", "_pre"]))
    checked = decode_payloads(
        routing.classified.filter(F.col("_pre").isNull()), by_id, [], cols)
    decided = checked.select(
        *[c for c in cols if c != "_pre"],
        F.when(F.col("_decoded"), F.lit(DECODED)).otherwise(F.lit(DECODE_ERROR)).alias("outcome"))
    failed = routing.classified.filter(F.col("_pre").isNotNull()).select(
        *[c for c in cols if c != "_pre"], F.col("_pre").alias("outcome"))
    return failed.unionByName(decided)


# ---------------------------------------------------------------------------
# Delivery diagnostics.

def _lag_ms(broker: Column, event: Column) -> Column:
    diff = micros(broker) - micros(event)
    return ((diff - F.pmod(diff, F.lit(1000))) / 1000).cast("bigint")


def message_lags(envelopes: DataFrame) -> DataFrame:
    """Coordinates, event id, event timestamp, broker time and lag in whole ms."""
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("event_time", T.StringType())])
    fields = parse_json_fields(envelopes.withColumnRenamed("timestamp", "broker_time"), schema,
                               COORDINATES + ["broker_time"])
    return fields.select(
        *COORDINATES,
        "event_id",
        event_timestamp(F.col("event_time")).alias("event_timestamp"),
        "broker_time",
    ).withColumn("lag_ms", _lag_ms(F.col("broker_time"), F.col("event_timestamp")))


def late_messages(envelopes: DataFrame, max_lag_ms: int = 60_000) -> DataFrame:
    """Messages that reached the broker more than ``max_lag_ms`` after their event time."""
    return message_lags(envelopes).filter(F.col("lag_ms") > max_lag_ms).select(
        *COORDINATES, "event_id", "event_timestamp", "broker_time", "lag_ms")


def message_lag_quantiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 delivery lag per topic and event day."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        message_lags(envelopes).filter(F.col("event_timestamp").isNotNull())
        .groupBy("topic", F.to_date("event_timestamp").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select("topic", "event_day", "messages",
                F.col("_q")[0].cast("bigint").alias("p50_ms"),
                F.col("_q")[1].cast("bigint").alias("p95_ms"),
                F.col("_q")[2].cast("bigint").alias("p99_ms"))
    )


def redelivered_messages(envelopes: DataFrame) -> DataFrame:
    """Values delivered two or more times to one topic partition.

    Values can be kilobytes long and most occur once, so repeats are first found
    on a narrow key, (topic, partition, 64-bit hash, length), which is all the
    first shuffle carries.  Only messages whose narrow key repeats are then
    grouped by their exact bytes, so hash collisions cannot merge values.
    """
    keyed = envelopes.filter(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value")) \
        .withColumn("_n", F.length("value"))
    narrow = ["topic", "partition", "_h", "_n"]
    repeated = keyed.groupBy(*narrow).count().filter(F.col("count") >= 2).drop("count")
    candidates = keyed.join(repeated, narrow, "left_semi")
    return (
        candidates.groupBy("topic", "partition", "value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def offset_gaps(envelopes: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Ranges of offsets missing between delivered messages of each topic partition.

    Offsets are split into fixed blocks so no task holds a whole partition's
    log: gaps inside a block come from ``lead`` within (topic, partition, block),
    gaps across blocks from the per-block least and greatest offsets, a table
    of at most one row per block.
    """
    offsets = envelopes.select("topic", "partition", "offset",
                               F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = (
        offsets.withColumn("_next", F.lead("offset").over(within))
        .filter(F.col("_next") > F.col("offset") + 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                (F.col("_next") - 1).alias("gap_end"))
    )
    bounds = offsets.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = Window.partitionBy("topic", "partition").orderBy("_block")
    outer = (
        bounds.withColumn("_next_lo", F.lead("_lo").over(across))
        .filter(F.col("_next_lo") > F.col("_hi") + 1)
        .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"),
                (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(outer).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1)


def dead_letter_summary(envelopes: DataFrame, topic: str = "dlq_events") -> DataFrame:
    """Dead-letter messages per reason and broker day: count, first and last
    broker time, and the longest detail text.  Values are JSON objects with
    ``reason`` and ``detail``; other values count under a null reason."""
    parsed = F.from_json(F.col("value").cast("string"), "reason string, detail string")
    return (
        envelopes.filter(F.col("topic") == F.lit(topic))
        .select(parsed.alias("_e"), "timestamp")
        .groupBy(F.col("_e.reason").alias("reason"), F.to_date("timestamp").alias("broker_day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.max(F.length("_e.detail")).alias("max_detail_chars"),
        )
    )
