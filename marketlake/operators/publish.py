"""Event tables turned into broker messages (JSON keyed by symbol, or framed Avro)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.avro import Field, encode_rows


def publish_json(df: DataFrame, topic: str, key: str = "stock_symbol") -> DataFrame:
    """One message per row: key = UTF-8 of the key column, value = the row as a
    JSON object (dates as yyyy-mm-dd, nulls left out)."""
    return df.select(
        F.col(key).cast("binary").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_avro(df: DataFrame, topic: str, schema_id: int, fields: list[Field]) -> DataFrame:
    """One unkeyed message per row: the row's schema fields as a framed Avro datum."""
    encoded = encode_rows(df, fields, schema_id)
    return encoded.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
