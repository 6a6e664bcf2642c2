"""Queries over the document and page tables: ``(spark, root) -> DataFrame``.

Each applies one operator to a whole table and condenses its texts, token ids or spans to
counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, exact_dedup, language_id, packing, quality, sharding, simhash, suffix_lm, token_files, toxicity, url_filter
from marketlake.llm.tables import WORD, lower_ascii, read_documents
from marketlake.llm.tokens import read_file, token_width, tokenizer_path
from marketlake.session import run_folder

END_OF_DOCUMENT = 2


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as a count and two checksums."""
    tokenizer = read_file(tokenizer_path("word_bpe_49k.json"))
    encoded = read_documents(spark, root).select("doc_id", bpe.encode(tokenizer)("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(tokenizer)("ids"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens with the corpus' source mixture."""
    tokenizer = read_file(tokenizer_path("word_bpe_49k.json"))
    documents = read_documents(spark, root).select(
        "doc_id", "source", packing.id_bytes(tokenizer, END_OF_DOCUMENT)("text").alias("ids"))
    pieces = packing.pack(documents, length=4096, width=token_width(tokenizer))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "source")


#: Host, path and verdict of the listed urls.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, the listed url that decides on it, and the verdict."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_documents(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate component it belongs to."""
    found = simhash.near_duplicates(read_documents(spark, root), distance=2, words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the doc_id of the copy that stays for its text."""
    documents = read_documents(spark, root).select(
        "doc_id", "text", F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes, tokens and rows."""
    text = F.coalesce("text", F.lit(""))
    sized = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).alias("tokens"), F.sha2(text, 256).alias("digest"))
    placed = sharding.assign_shards(sized, group="digest", size="size", tokens="tokens", shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether it is kept."""
    judged = quality.judge(read_documents(spark, root).select("doc_id", "text", "lang"))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "class_distance", "word_distance")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, predicted from its text by what three quarters of them teach."""
    documents = read_documents(spark, root).select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language_id.fit(documents.filter(~F.col("held_out")))
    predicted = documents.select("doc_id", "held_out", language_id.predict(model)("text").alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum as read back from compressed token files."""
    tokenizer = read_file(tokenizer_path("byte_bpe_50k.json"))
    folder = run_folder(spark, "token-files")
    token_files.write_tokens(
        read_documents(spark, root), folder, packing.id_bytes(tokenizer, END_OF_DOCUMENT), token_width(tokenizer))
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the documents."""
    return suffix_lm.score(read_documents(spark, root).select("doc_id", "text", (_fold(10) == 0).alias("held_out")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, scored by what the labels of two thirds of them teach."""
    documents = read_documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(_fold(3) != 1)
    model = toxicity.fit(documents, labels)
    scored = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
