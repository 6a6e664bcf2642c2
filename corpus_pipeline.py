"""Prepare a document table for training: filter, deduplicate and pack it.

Each stage takes what the one before kept.  All but the last give rows with the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, language_id, packing, quality, simhash
from marketlake.llm.queries import END_OF_DOCUMENT
from marketlake.llm.tables import read_documents, save
from marketlake.llm.tokens import read_file, token_width, tokenizer_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_key`` for every row; ``doc_id`` may repeat or be null."""
    return save(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed")


def _keep(keyed: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``_key`` is in ``decided``, without it."""
    return keyed.join(decided.select("_key"), "_key", "left_semi").drop("_key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and odd documents."""
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("_document"))
    return quality.judge(whole).filter("kept").select("_document.*")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found; ``lang`` becomes the one found."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.predict(model)("text"))
    kept = found.filter(F.col("_found.lang") != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.col("_found.lang")).select(docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest doc_id, and one if that repeats."""
    keyed = _keyed(docs)
    return _keep(keyed, exact_dedup.exact_duplicates(keyed.select("_key", "doc_id", "text")).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the least doc_id, and one if that repeats."""
    keyed = _keyed(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    found = simhash.near_duplicates(keyed.select(rank.alias("doc_id"), "text"), distance=2, words=3)
    return _keep(keyed, found.filter("doc_id._key = component_id._key").select("doc_id._key"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, laid out in training sequences."""
    tokenizer = read_file(tokenizer_path("word_bpe_49k.json"))
    ids = packing.id_bytes(tokenizer, END_OF_DOCUMENT)("text").alias("ids")
    return packing.pack(docs.select("doc_id", "source", ids), width=token_width(tokenizer))


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
