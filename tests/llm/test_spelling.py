"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def by_brute_force(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[w]:
            form[w] = best
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def made_up_texts(seed):
    """Words of few letters with made-up misspellings, some far more frequent than others."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÉ", k=rng.randint(5, 9))) for _ in range(40)]
    for w in words[:25]:
        k = rng.randrange(len(w))
        words += [w[:k] + w[k + 1:], w[:k] + "z" + w[k:], w[:k] + "y" + w[k + 1:]]
    texts = [" ".join([w] * rng.choice([4, 5, 6, 30, 160])) for w in words]
    texts += ["Marketplaces " * 200, "marketplace " * 30, "marketplac " * 5]       # forms lead on to further forms
    return [None, "", " ,;\n", "x" * 5000, *["Long" * 300] * 6, *["Lonk" + "Long" * 299] * 30, *texts, *texts[:5]]


@pytest.mark.parametrize("tile", [1000, 3])
def test_forms_and_roots_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_ROWS", tile)        # small tiles deal every group into several
    texts = made_up_texts(tile)
    rows = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").repartition(3)
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(rows).collect()}
    expected = by_brute_force(texts)
    assert found == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_no_texts_give_no_words(spark):
    assert spelling.group_variants(spark.range(0).select(F.lit("x").alias("text"))).isEmpty()
