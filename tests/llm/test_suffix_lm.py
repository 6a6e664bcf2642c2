"""The suffix tree against a plain version of itself, and on texts it has not seen."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import suffix_lm
from marketlake.llm.suffix_lm import DEPTH, END, GROWTH, SPREAD, START

SCHEMA = "doc_id long, text string, held_out boolean"


def plain_scores(rows):
    """Every text's score by dictionaries of all contexts."""
    texts = [[START] * (DEPTH + 1) + (text or "").encode().lower().split() + [END] for _, text, _ in rows]
    taught = [t for t, (_, _, held_out) in zip(texts, rows, strict=True) if not held_out]
    words = Counter(w for t in taught for w in t[DEPTH + 1:])
    follow, seen, worth = Counter(), Counter(), Counter()
    positions = [(t, i) for t in taught for i in range(DEPTH + 1, len(t))]
    for t, i in positions:
        for d in range(1, DEPTH + 1):
            seen[tuple(t[i - d:i])] += 1
            follow[tuple(t[i - d:i + 1])] += 1

    def chance(t, i, d, shorter, own):
        before, n = seen[tuple(t[i - d:i])] - own, follow[tuple(t[i - d:i + 1])] - own
        prior = SPREAD * before ** GROWTH
        return (n + prior * shorter) / (before + prior)

    def frequency(word):
        return (words[word] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))

    def likely(t, i, longest, own):
        q = frequency(t[i])
        for d in range(1, longest + 1):
            context = tuple(t[i - d:i])
            if seen[context] >= 2 and worth[context] > 0:
                q = chance(t, i, d, q, own)
        return q

    for d in range(1, DEPTH + 1):
        for t, i in positions:
            if seen[tuple(t[i - d:i])] >= 2:
                shorter = likely(t, i, d - 1, 1)
                worth[tuple(t[i - d:i])] += round(1000 * math.log2(chance(t, i, d, shorter, 1) / shorter))
    scores = [sum(math.log10(likely(t, i, DEPTH, 0)) for i in range(DEPTH + 1, len(t))) for t in texts]
    return scores


def phrases(count, seed=7):
    rng = random.Random(seed)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    for i in range(count):
        word, text = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            text.append(f"w{word}")
            word = rng.choice(follow[word])
        yield i, " ".join(text), i % 5 == 0


@pytest.mark.parametrize("part_bytes", [24 << 20, 3000])
def test_scores_equal_plain_version(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(suffix_lm, "PART_BYTES", part_bytes)
    rows = [*phrases(120), (500, None, False), (501, "", True), (502, " \t\n", False), (503, "É W1\x0bw1 é unseen", True),
            (504, "w1 " * 3000, False), (504, "w1 " * 3000, False), (None, "w2 w3", False)]
    found = suffix_lm.score(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = sorted(zip([r[0] or -1 for r in rows], plain_scores(rows), strict=True))
    assert sorted((r["doc_id"] or -1, r["score"]) for r in found) == [(i, pytest.approx(s, rel=1e-9)) for i, s in wanted]
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"]) for r in found}[503] == (6, 3)
    tokens = sum(len((text or "").encode().split()) + 1 for _, text, held_out in rows if not held_out)
    assert {r["train_tokens"] for r in found} == {tokens}


def test_word_order_makes_unseen_texts_likelier(spark):
    rng = random.Random(3)
    rows = list(phrases(400))
    mixed = [(i + 1000, " ".join(rng.sample(text.split(), len(text.split()))), True) for i, text, held_out in rows if held_out]
    scored = suffix_lm.score(spark.createDataFrame(rows + mixed, SCHEMA)).filter("held_out")
    sums = {r["mixed"]: r for r in scored.groupBy((F.col("doc_id") >= 1000).alias("mixed")).agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).collect()}
    assert sums[False]["score"] > 0.8 * sums[False]["base"]
    assert sums[False]["score"] > 0.8 * sums[True]["score"]


def test_empty_table_and_nothing_to_learn_from(spark):
    assert suffix_lm.score(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = suffix_lm.score(spark.createDataFrame([(1, "one two", True)], SCHEMA)).first()
    assert (alone["n_tokens"], alone["n_known"], alone["train_tokens"]) == (3, 0, 0)
    assert alone["score"] == pytest.approx(alone["base_score"]) == pytest.approx(0.0)
