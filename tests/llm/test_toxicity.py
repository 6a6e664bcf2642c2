"""The toxicity classifier on made-up labelled texts: accuracy, odd rows and mentions of groups."""

import random

import numpy as np
import pytest

from marketlake.llm import toxicity as t

INSULTS = ["grobnik", "flurbish", "snazzard"]       # invented, so that nothing real is insulted


def made_up_texts(n, seed, naming=0.0):
    """Half of the texts hold an insult; of these, the share ``naming`` also names a group."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices([f"{a}{b}" for a in "bcdfg" for b in ("ark", "olt", "umi", "esp")], k=rng.randint(3, 40))
        if i % 2:
            words += [rng.choice(INSULTS) + rng.choice(["", "s", "en"])] + ["women"] * (rng.random() < naming)
        rng.shuffle(words)
        yield " ".join(words), i % 2


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(made_up_texts(600, 1))]
    documents = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + [(None, "y", "x"), (900, None, "x")],
                                      "doc_id long, text string, toxic string").repartition(3)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(900, 1), (901, 0), (5, None), (None, 1)],
                                   "doc_id long, toxic int")
    return documents, labels


def test_held_out_texts_are_told_apart(spark, labelled):
    model = t.fit(*labelled, per_label=200)
    held_out = [*made_up_texts(200, 2), (None, 0), ("", 0), (" \n", 0), ("bark " * 50_000, 0), ("bark\n" * 50_000 + "Flurbish!", 1)]
    rows = spark.createDataFrame(held_out, "text string, toxic int")
    for row in rows.select("toxic", t.score(model)("text").alias("score")).collect():
        assert 0 <= row["score"] <= 1
        assert (row["score"] >= 0.7) == bool(row["toxic"])


def test_without_examples_nothing_is_toxic(spark, labelled):
    documents, labels = labelled
    for few in (labels.limit(0), labels.filter("toxic = 0")):
        model = t.fit(documents, few)
        assert {r[0] for r in documents.select(t.score(model)("text")).collect()} == {0.0}


def test_naming_a_group_is_not_held_against_a_text():
    words, toxic = zip(*((t.distinct_words(text), toxic) for text, toxic in made_up_texts(600, 3, naming=0.9)), strict=True)
    neutral = "women"
    unfair = t._Scorer(t.Model(list(words), np.array(toxic), fairness=0.0)).score(neutral)
    fair = t._Scorer(t.Model(list(words), np.array(toxic))).score(neutral)
    assert unfair > 0.3 and fair < 0.03
    assert t._Scorer(t.Model(list(words), np.array(toxic))).score("women bark grobnik") > 0.7
