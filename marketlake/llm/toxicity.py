"""Score texts for toxicity without holding the mere mention of a group against them.

A text is the set of its words, each with its first letters as further features, which lets
forms of a word share what is learned.  A logistic classifier is trained on a bounded sample
of labelled texts.  Where one of them names a group of people, its counterfactual names
another group instead, and training penalises any difference between the two scores.  A
group that toxic texts often mention therefore gains no weight of its own.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import sample_each, small_batches

# Words that name groups of people.  A word is exchanged for the next one of its line.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "christians muslims jews hindus buddhists atheists",
    "christian muslim jewish hindu buddhist atheist",
    "black white asian african european mexican",
    "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners natives",
    "disabled blind deaf elderly",
)

STARTS = (4, 5, 6, 7)       # first letters of a word that are features too
LEAST_TEXTS = 3             # of the sample that a feature must occur in
CLEAR = 4.0                 # standard errors between a feature's toxic texts and chance that make it clear
STRENGTH = 1e-4             # of the penalty on weights of clear features,
DOUBT = 1.0                 # and of all others
FAIRNESS = 1.0              # strength of the penalty on score changes under exchanged terms
HELD_WORDS = 200_000

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    """The text's words in lower case; marks, digits and white space part them."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())


def features(word: bytes) -> list[int]:
    """Numbers of the whole word and of its first letters."""
    letters = word.decode("utf-8", "replace")
    return [zlib.crc32(word), *(zlib.crc32(f"{letters[:n]}-".encode()) for n in STARTS if len(letters) >= n)]


class Sparse(NamedTuple):
    """A matrix as the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def _matrix(rows: list, known: np.ndarray, signs: list | None = None) -> Sparse:
    """Count each row's ``known`` features; a last column of ones stands for the bias, but not with ``signs``."""
    flat = np.concatenate([*rows, np.zeros(0)]).astype(np.uint32)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.ones(len(flat)) if signs is None else np.concatenate([*signs, np.zeros(0)])
    column = np.minimum(np.searchsorted(known, flat), max(len(known) - 1, 0))
    inside = known[column] == flat if len(known) else np.zeros(len(flat), dtype=bool)
    row, column, value = row[inside], column[inside], value[inside]
    if signs is None:
        row, column = np.r_[row, np.arange(len(rows))], np.r_[column, np.full(len(rows), len(known))]
        value = np.r_[value, np.ones(len(rows))]
    return Sparse(row, column, value, (len(rows), len(known) + 1))


def _clearness(rows: list, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of enough texts, and by how many standard errors their toxic texts differ from chance."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows]).astype(np.uint64)
    pairs = np.unique(row << np.uint64(32) | np.concatenate(rows).astype(np.uint64))
    found, place = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_inverse=True)
    texts, hits = np.bincount(place), np.bincount(place, toxic[(pairs >> np.uint64(32)).astype(np.int64)])
    share = toxic.mean()
    error = np.sqrt(texts * share * (1 - share) * (1 - texts / (len(toxic) + 1)))
    often = texts >= LEAST_TEXTS
    return found[often], (np.abs(hits - texts * share) / error)[often]


def _swaps(words: set[bytes], following: dict[bytes, bytes]) -> tuple[list[int], list[float]]:
    """How the features change when each group that a text names is exchanged for the next one."""
    gone, come = [[f for w in side for f in features(w)] for side in (
        [w for w in words if w in following], [following[w] for w in words if w in following])]
    return gone + come, [-1.0] * len(gone) + [1.0] * len(come)


class Model:
    """Weights of the features, and the score of a text without any."""

    def __init__(self, words: Iterable[set[bytes]], toxic: np.ndarray, terms: tuple[str, ...] = IDENTITY_TERMS,
                 fairness: float = FAIRNESS, steps: int = 200):
        self.weights: dict[int, float] = {}
        self.bias = -np.inf             # nothing is toxic as long as no example tells what is
        if not 0 < toxic.sum() < len(toxic):
            return
        lines = [line.encode().split() for line in terms]
        following = {a: b for line in lines for a, b in zip(line, line[1:] + line[:1], strict=True)}
        rows, swapped = [], []
        for text in words:
            rows.append(np.array([f for w in text for f in features(w)], dtype=np.uint32))
            if not text.isdisjoint(following):
                swapped.append(_swaps(text, following))
        known, clearness = _clearness(rows, toxic)
        x = _matrix(rows, known)
        change = _matrix([s[0] for s in swapped], known, [s[1] for s in swapped])
        penalty = np.r_[np.where(clearness > CLEAR, STRENGTH, DOUBT), 0]
        share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
        fair = fairness / max(len(swapped), 1)

        def slope(w: np.ndarray) -> np.ndarray:
            chance = 1 / (1 + np.exp(-np.clip(x.times(w), -30, 30)))
            return x.back(share * (chance - toxic)) + penalty * w + fair * change.back(change.times(w))

        # The greatest curvature bounds the step; accelerated gradient steps follow.
        probe = np.random.default_rng(0).random(len(known) + 1)
        for _ in range(15):
            probe = x.back(share * x.times(probe)) / 4 + penalty * probe + fair * change.back(change.times(probe))
            bend = np.linalg.norm(probe)
            probe /= bend
        weights = ahead = np.zeros(len(known) + 1)
        for step in range(steps):
            new = ahead - slope(ahead) / (1.1 * bend)
            ahead = new + step / (step + 3) * (new - weights)
            weights = new
        self.weights = dict(zip(known.tolist(), weights[:-1].tolist(), strict=True))
        self.bias = float(weights[-1])


class _Scorer(dict):
    """Word -> the sum of its features' weights."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        weight = sum(self.model.weights.get(f, 0.0) for f in features(word))
        if len(self) >= HELD_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = weight
        return weight

    def score(self, text: str | None) -> float:
        total = self.model.bias + sum(map(self.__getitem__, sorted(distinct_words(text))))
        return float(np.exp(-np.logaddexp(0, -total)))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 2000, terms: tuple[str, ...] = IDENTITY_TERMS) -> Model:
    """Learn from the texts of ``documents`` whose ``doc_id`` has a label (``toxic``, 0 or 1) in ``labels``.

    At most ``per_label`` rows of each label, chosen by a hash of doc_id, are brought to the
    driver.  Null labels and texts teach nothing; rows that repeat each count.
    """
    small_batches(documents.sparkSession)
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = sample_each(usable, "toxic", per_label, F.xxhash64("doc_id"))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")

    def reduce(batches):
        for batch in batches:
            words = [b" ".join(sorted(distinct_words(t.as_py()))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), batch.column(1)], ["words", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(reduce, "words binary, toxic int").collect()
    rows.sort()         # so that the same rows teach the same, in whatever order they come
    return Model((set(bytes(r["words"]).split()) for r in rows), np.array([r["toxic"] for r in rows], dtype=np.int64), terms)


def score(model: Model) -> Column:
    """Function of a text column: how likely the text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any known word.
    """
    def scores(texts: pa.Array) -> pa.Array:
        scorer = _Scorer(model)
        return pa.array([scorer.score(t) for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(scores, "double").asNondeterministic()      # else Spark may score once for each use of the column


cloudpickle.register_pickle_by_value(sys.modules[__name__])
