"""Periodic runs against a brute-force search of every period."""

import random

import numpy as np

from marketlake.llm import periodic_runs as p


def by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    for _ in range(rng.randint(0, 8)):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 5, 6, 7, 20, 100, 300]))]
        if words and rng.random() < 0.7:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 3))
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = 0
        yield words


def test_runs_equal_brute_force(monkeypatch):
    rng = random.Random(1)
    for round_ in range(300):
        monkeypatch.setattr(p, "GRID_POINTS", 50 if round_ % 3 else 4_000_000)
        texts = list(made_up_texts(rng))
        texts += texts[:1]
        sizes = np.array([*map(len, texts)], dtype=np.int64)
        found = p.find_runs(np.array([w for t in texts for w in t], dtype=np.int64), sizes)
        starts = np.cumsum(sizes) - sizes
        expected = [(start + int(at), length, period) for t, at in zip(texts, starts, strict=True)
                    for start, length, period in by_brute_force(t)]
        assert list(zip(*(x.tolist() for x in found), strict=True)) == expected


def test_repeats_are_taken_out_of_the_text(spark):
    texts = {
        1: "so we said no way no way no way no way and left", 2: "go go go go go", 3: None, 4: " \n", 5: "",
        6: "na\n" * 50_000, 7: "one\ttwo  three",
    }
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = {r["id"]: (r["f"]["collapsed"], [tuple(x) for x in r["f"]["runs"]])
             for r in rows.select("id", p.periodic_runs("text").alias("f")).collect()}
    assert found == {
        1: ("so we said no way and left", [(3, 8, 2)]), 2: ("go go go go go", []), 3: ("", []), 4: ("", []), 5: ("", []),
        6: ("na", [(0, 50_000, 1)]), 7: ("one two three", []),
    }
    assert rows.limit(0).select(p.periodic_runs("text")).isEmpty()
