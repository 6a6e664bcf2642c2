"""Language identification in two steps: the family, then the language within it.

A text is a histogram of its letter trigrams.  One linear classifier for each family tells
the families apart; within a family, a linear support vector machine for every pair of
languages votes.  They are trained on a bounded sample of labelled documents and then
read every whole text.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from marketlake.llm.tables import sample_each, small_batches

UNDETERMINED = "und"
BUCKETS = 1 << 13

# Languages that are told apart within a family; any other one is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
}


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs.split()), lang)


def trigrams(text: str) -> np.ndarray:
    """Bucket of every trigram of bytes in the text's lower-case words, blanks included.

    ASCII characters other than letters count as blanks, and blanks in a row as one.
    """
    plain = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(plain) + b" ", dtype=np.uint8).astype(np.uint32)
    if not plain:
        return np.zeros(0, dtype=np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Histogram of the trigrams; square roots of the shares, so its length is 1."""
    found = trigrams(text or "")
    return np.sqrt(np.bincount(found, minlength=BUCKETS) / max(len(found), 1)).astype(np.float32)


def train(x: np.ndarray, y: np.ndarray, cost: float = 30.0, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss); ``y`` is 1 or -1.

    Both classes weigh the same, however many rows they have.  Accelerated gradient steps.
    """
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * cost
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = ahead - 2 * ((share * slack * y).astype(np.float32) @ x)
        new = ahead - gradient / (1 + 2 * cost)
        ahead = new + (step / (step + 3)) * (new - weights)
        weights = new
    return weights


class Model:
    """The classifiers' weights; ``languages`` are all that it can name."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        labels = np.array(langs)
        self.languages = sorted(set(langs))
        self.families: dict[str, list[str]] = {}
        for lang in self.languages:
            self.families.setdefault(family_of(lang), []).append(lang)
        family = np.array([family_of(x) for x in langs])
        names = list(self.families)
        columns = [train(x, np.where(family == f, 1.0, -1.0)) for f in names] if len(names) > 1 else []
        self.pairs = [p for f in names for p in combinations(self.families[f], 2)]
        for a, b in self.pairs:
            rows = (labels == a) | (labels == b)
            columns.append(train(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        self.weights = np.array(columns, dtype=np.float32).reshape(-1, x.shape[1] if len(x) else BUCKETS).T.copy()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence (0 to 1) of one text."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        margins = features(text) @ self.weights
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
        names, first = list(self.families), len(self.families) if len(self.families) > 1 else 0
        best = int(np.argmax(margins[:first])) if first else 0
        confidence = float(sure[best]) if first else 1.0
        languages = self.families[names[best]]
        votes = dict.fromkeys(languages, 0.0)
        for (a, b), p in zip(self.pairs, sure[first:], strict=True):
            if a in votes and b in votes:
                votes[a] += float(p)
                votes[b] += 1 - float(p)
        winner = max(languages, key=votes.get)
        rivals = len(languages) - 1
        return winner, confidence * (votes[winner] / rivals if rivals else 1.0)


def fit(labelled: DataFrame, per_language: int = 500) -> Model:
    """Train on at most ``per_language`` documents of each ``lang``, the first by a hash of the text.

    The driver receives 16 KB for each of them.  Rows without text or lang teach nothing.
    """
    small_batches(labelled.sparkSession)

    @F.arrow_udf(BinaryType())
    def histogram(texts: pa.Array) -> pa.Array:
        return pa.array([features(t).astype(np.float16).tobytes() for t in texts.to_pylist()], pa.binary())

    usable = labelled.filter("lang is not null and text is not null")
    hashed = usable.select("lang", F.xxhash64("text").alias("order")).distinct()
    chosen = sample_each(hashed, "lang", per_language, F.col("order"))
    sample = usable.withColumn("order", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "order"], "left_semi")
    rows = sample.dropDuplicates(["lang", "order"]).select("lang", histogram("text").alias("x")).collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype=np.float16).reshape(-1, BUCKETS)
    return Model(x.astype(np.float32), [r["lang"] for r in rows])


def predict(model: Model) -> Column:
    """Function of a text column: a struct of ``lang`` and ``score``.

    ``und`` with score 0 for null, for texts without a letter, and if nothing was learned.
    """
    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def language(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return language.asNondeterministic()    # else Spark may predict once for each use of the column


cloudpickle.register_pickle_by_value(sys.modules[__name__])
