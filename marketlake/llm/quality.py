"""Quality rules by how far a document's statistics lie from those of its language.

Every document gives two histograms: of character classes, and of a language's most common
words with all other words as one class.  The mean histograms of the documents in each
language are the references, and the common words are those with the greatest mean share.
A document is compared with one language at a time.  It is rejected if its two Jensen-Shannon
distances even from the nearest language are too great together.  Documents in a language
with too few documents for a reference have no words to be compared by: their character
classes alone decide, with small letters of any script as one class.  Histograms of few words
scatter, so short documents may lie farther off, and very short ones are left alone by that
rule.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from marketlake.llm.tables import save

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

# Lower-case, upper-case and other letters, digits, white space, the marks of prose, other marks.
CLASSES = 7

COMMON_WORDS = 25           # told apart in each language
LEAST_SHARE = 0.002         # of a language's words that a common one has
MIN_DOCUMENTS = 50          # that make a reference; fewer may all be odd themselves

MIN_WORDS = 50              # below this, histograms are too coarse to judge by
MAX_DISTANCE = 0.34         # of both histograms together, in a text of any length,
SAMPLING_ERROR = 1.0        # and this much more, divided by the square root of its words
MAX_CLASS_DISTANCE = 0.25   # of the character classes, where the document's language has no reference,
CLASS_SAMPLING_ERROR = 0.3  # and this much more, divided likewise
HELD_WORDS = 200_000        # distinct words that a task sums up before it hands them on


def _character_classes() -> np.ndarray:
    """Class of each byte of UTF-8; bytes within a character have none (``CLASSES``)."""
    table = np.full(256, 6)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = 0, 1, 3
    table[0xC0:], table[0x80:0xC0] = 2, CLASSES
    table[list(SPACES)] = 4
    table[list(b".,;:!?'\"()-")] = 5
    return table


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DISTANCES = ["class_distance", "word_distance"]
SCRIPT_FREE = "script_free_distance"        # of the classes, from whatever language is nearest by them


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    hit = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(hit)] |= hit
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def base_failed(n_words, n_repeat_words):
    """Under 50 words, or over half of them in repeated windows of three; for columns and numbers."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def character_classes(text: bytes, class_of: np.ndarray) -> np.ndarray:
    return np.bincount(class_of[np.frombuffer(text, np.uint8)], minlength=CLASSES + 1)[:CLASSES]


class Reference(NamedTuple):
    """Mean histograms of a language; ``common`` ends with the share of all words not in ``words``."""

    lang: str
    words: list[bytes]
    classes: np.ndarray
    common: np.ndarray


def _shares(batches):
    """Sums over each language's documents: their number, and their shares of each class and word."""
    class_of = _character_classes()
    sums: defaultdict = defaultdict(float)

    def flush():
        keys = list(sums)
        columns = [pa.array([k[i] for k in keys], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.binary()))]
        batch = pa.RecordBatch.from_arrays([*columns, pa.array(list(sums.values()), pa.float64())], ["lang", "class", "word", "share"])
        sums.clear()
        return batch

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            words = (text or b"").split()
            if len(words) < MIN_WORDS or base_failed(len(words), repeated_words(words)):
                continue
            sums[lang, None, None] += 1
            classes = character_classes(text, class_of)
            for i, n in enumerate(classes.tolist()):
                sums[lang, i, None] += n / int(classes.sum())
            for word, n in Counter(text.lower().split()).items():
                sums[lang, None, word] += n / len(words)
            if len(sums) > HELD_WORDS:
                yield flush()
    yield flush()


def references(documents: DataFrame) -> list[Reference]:
    """The reference of every language with ``MIN_DOCUMENTS`` documents that pass the base rules."""
    sums = documents.filter("lang is not null").select("lang", "text").mapInArrow(
        _shares, "lang string, class int, word binary, share double")
    sums = save(sums.groupBy("lang", "class", "word").agg(F.sum("share").alias("share")), "language-shares")
    sizes = sums.filter(F.col("class").isNull() & F.col("word").isNull() & (F.col("share") >= MIN_DOCUMENTS)).select(
        "lang", F.col("share").alias("documents"))
    shares = sums.join(F.broadcast(sizes), "lang").withColumn("share", F.col("share") / F.col("documents"))
    classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES))
    words: dict[str, list] = defaultdict(list)
    for r in shares.filter(F.col("class").isNotNull() | (F.col("word").isNotNull() & (F.col("share") >= LEAST_SHARE))).collect():
        if r["word"] is None:
            classes[r["lang"]][r["class"]] = r["share"]
        else:
            words[r["lang"]].append((-r["share"], bytes(r["word"])))
    out = []
    for lang in sorted(classes):
        common = sorted(words[lang])[:COMMON_WORDS]
        known = [-share for share, _ in common]
        out.append(Reference(lang, [w for _, w in common], classes[lang], np.array([*known, max(0.0, 1 - sum(known))])))
    return out


def measure(languages: list[Reference]) -> Column:
    """Function of a text column: ``STATISTICS`` and both distances from the nearest of ``languages``."""
    fields = [StructField(c, LongType()) for c in STATISTICS] + [StructField(c, DoubleType()) for c in (*DISTANCES, SCRIPT_FREE)]

    @F.arrow_udf(StructType(fields))
    def statistics(texts: pa.Array) -> pa.Array:
        class_of, index = _character_classes(), {}
        for language in languages:
            for word in language.words:
                index.setdefault(word, len(index))
        inside = bytes(range(0x80, 0xC0)) + SPACES
        numbers = np.zeros((len(texts), len(STATISTICS)), dtype=np.int64)
        classes, common = np.zeros((len(texts), CLASSES)), np.zeros((len(texts), len(index)))
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            text = text or b""
            words = text.split()
            numbers[row] = (len(words), len(text.translate(None, inside)), len(text) - len(text.translate(None, SYMBOLS)),
                            repeated_lines(text), repeated_words(words))
            classes[row] = character_classes(text, class_of)
            found = [index[w] for w in text.lower().split() if w in index]
            common[row] = np.bincount(np.array(found, dtype=np.int64), minlength=len(index))
        nearest = np.zeros((2, len(texts)))
        for i, language in enumerate(languages):
            own = common[:, [index[w] for w in language.words]]
            others = numbers[:, :1] - own.sum(axis=1, keepdims=True)
            far = np.stack([distance(classes, language.classes), distance(np.hstack([own, others]), language.common)])
            nearest = far if i == 0 else np.where(far.sum(axis=0) < nearest.sum(axis=0), far, nearest)
        free = [distance(script_free(classes), script_free(language.classes[None, :])[0]) for language in languages]
        least = np.min([*free, np.full(len(texts), 1.0 if free else 0.0)], axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in (*numbers.T, *nearest, least)], [*STATISTICS, *DISTANCES, SCRIPT_FREE])

    return statistics.asNondeterministic()  # else Spark may measure once for each use of the column


def script_free(classes: np.ndarray) -> np.ndarray:
    """Rows of character classes in which letters beyond ASCII count as small ones."""
    return np.hstack([classes[:, :1] + classes[:, 2:3], classes[:, 1:2], classes[:, 3:]])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``counts`` from ``reference``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        from_p = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        from_q = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((from_p + from_q) / 2, 0, 1))


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with ``STATISTICS``, two distances and two verdicts.

    ``base_failed``: under 50 words, or over half of them in repeated windows of three.
    ``kept``: not that, and near enough to one language's references.  Which language is
    nearest does not depend on ``lang``; but where ``lang`` names a language without a
    reference, its words tell nothing, and only texts of unusual characters are rejected.  A
    null text counts as empty and fails; without any reference nothing is rejected by distance.
    Columns with the names of results are replaced.
    """
    results = [*STATISTICS, "base_failed", *DISTANCES, "kept"]
    others = [c for c in documents.columns if c not in (*results, "text")]
    languages = references(documents)
    whole = documents.select(F.struct(*others).alias("row"), measure(languages)("text").alias("m")).select("row", "m.*")
    known = F.coalesce(F.col("row.lang").isin([r.lang for r in languages]), F.lit(True))
    far = F.col("class_distance") + F.col("word_distance") > MAX_DISTANCE + SAMPLING_ERROR / F.sqrt("n_words")
    strange = F.col(SCRIPT_FREE) > MAX_CLASS_DISTANCE + CLASS_SAMPLING_ERROR / F.sqrt("n_words")
    odd = (F.col("n_words") >= MIN_WORDS) & F.when(known, far).otherwise(strange)
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return whole.select("row.*", *STATISTICS, failed.alias("base_failed"), *DISTANCES, (~failed & ~odd).alias("kept"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
