"""The stages of the document pipeline on rows whose doc_id repeats or is null."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def prose():
    """Made-up texts, all different."""
    rng = random.Random(6)
    return [" ".join("".join(rng.choices("abdeginorst", k=rng.randint(2, 8))) for _ in range(120)) for _ in range(5)]


def kept(spark, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_quality_rules_judge_rows_not_ids(spark, prose):
    rows = [(1, prose[0]), (1, "too short"), (None, prose[1]), (None, "short")]
    got = kept(spark, corpus_pipeline.quality_rules, [(*r, "en", "a") for r in rows])
    assert got == sorted([rows[0], rows[2]], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_duplicates, corpus_pipeline.near_duplicates])
def test_one_of_equal_rows_stays(spark, prose, stage):
    a, b, c, d, _ = prose
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d)]
    assert kept(spark, stage, [(*r, "en", "a") for r in rows]) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def test_documents_without_id_are_packed(spark, prose):
    rows = [(None, prose[0]), (2 ** 60 + 1, prose[1])]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in corpus_pipeline.pack(spark, docs, "").collect()} == {None, 2 ** 60 + 1}
