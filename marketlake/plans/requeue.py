"""Try quarantined messages again, after missing schemas have been registered.

Recovered messages are appended to their namespace's bronze table first and then taken out
of the quarantine.  A run that stops in between leaves them in both; the next one finds them
in bronze by their coordinates, does not append them again, and takes them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import messages as m
from marketlake.schemas import COORDINATES
from marketlake.session import prepare, work_root
from marketlake.sources.fs import make_folder, partition_folder, replace_partitions
from marketlake.sources.registry import load_registry
from marketlake.streaming.ingest import (
    QUARANTINE_FOLDER, SOURCE_COLUMNS, namespace_path, read_quarantine, read_unified, write_batch,
)

PLACE = ["namespace", "ingest_batch"]       # partitions of the quarantine


def _already_stored(spark: SparkSession, root: str, namespace: str, rows: DataFrame) -> DataFrame:
    """``rows`` without the messages that the namespace's bronze table holds."""
    stored = read_unified(spark, root, namespace)
    if stored is None:
        return rows
    known = stored.select(*[F.col(s).alias(c) for s, c in zip(SOURCE_COLUMNS, COORDINATES)])
    return rows.join(known, COORDINATES, "left_anti")


def reprocess_quarantine(spark: SparkSession, root: str, registry: DataFrame) -> dict[str, DataFrame]:
    """Move every quarantined message that ``registry`` can decode now to bronze.

    Returns for each namespace in the registry the bronze rows that this run appended, led by
    their ``topic``, ``partition``, ``offset`` and ``schema_id``.  Messages that still fail
    stay in the quarantine as they are.
    """
    prepare(spark)
    work_root(spark)
    waiting = read_quarantine(spark, root).select(
        *COORDINATES, F.col("raw_value").alias("value"), *[F.col(c).alias(f"_{c}") for c in PLACE])
    keep = [*COORDINATES, *[f"_{c}" for c in PLACE]]
    routing = m.route(waiting, registry, load_registry(registry), keep=keep)
    # Checkpointed, for the quarantine that these are read from changes below.
    recovered = {namespace: m.decode_namespace(routing, namespace, [*keep, "schema_id"]).filter("_decoded").checkpoint()
                 for namespace in routing.plan}
    tag, appended = f"requeued-{uuid.uuid4().hex}", {}
    for namespace, decoded in recovered.items():
        _, fields = routing.plan[namespace]
        names = [*[f.name for f in fields], "event_date"]
        rows = _already_stored(spark, root, namespace, decoded).select(
            *names, *[F.col(c).alias(s) for c, s in zip(COORDINATES, SOURCE_COLUMNS)], F.lit(tag).alias("ingest_batch"))
        path = namespace_path(root, namespace)
        if not decoded.isEmpty():
            write_batch(rows, path, ["event_date", "ingest_batch"])
            _take_out(spark, root, decoded)
        make_folder(spark, path)
        stored = spark.read.schema(rows.schema).parquet(path).filter(F.col("ingest_batch") == tag)
        coordinates = [F.col(s).alias(c) for s, c in zip(SOURCE_COLUMNS, COORDINATES)]
        appended[namespace] = stored.select(*coordinates, *names).join(
            decoded.select(*COORDINATES, "schema_id"), COORDINATES).select(*COORDINATES, "schema_id", *names)
    return appended


def _take_out(spark: SparkSession, root: str, decoded: DataFrame) -> None:
    """Rewrite the quarantine's partitions that hold ``decoded`` messages without these."""
    found = decoded.select(*COORDINATES, *[F.col(f"_{c}").alias(c) for c in PLACE])
    touched = found.select(*PLACE).distinct()
    current = read_quarantine(spark, root)
    left = current.join(touched, PLACE, "left_semi").join(found, [*PLACE, *COORDINATES], "left_anti").select(*current.columns)
    replace_partitions(spark, left, f"{root}/{QUARANTINE_FOLDER}", PLACE,
                       [partition_folder(spark, **r.asDict()) for r in touched.collect()])
