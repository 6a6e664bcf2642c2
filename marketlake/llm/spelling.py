"""Group the spelling variants of a corpus' words.

Words are counted over all texts.  Two words are near if one inserted, deleted or replaced
character turns one into the other.  Such words share the first or the last half of their
letters, so only those are compared, in tiles: a tile's words form a matrix of code points,
padded to one width, and all its rows are compared with each other at once.  The common
prefix and the common suffix of two rows together reach the longer one's length less one
exactly if a single edit parts them.
"""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import save

HELD_WORDS = 400_000        # distinct words that a task counts before it hands them on
TILE_ROWS = 1000            # words of one tile, fewer if they are so long
TILE_LETTERS = 1_000_000    # that their letters would be more than this

# Letters of words: A-Z, a-z and U+00C0 to U+00FF, each a byte of Latin-1.
_LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's runs of letters in Latin-1, with A-Z and no others lower-cased."""
    return (text or "").encode("latin-1", "replace").lower().translate(_LETTERS).split()


def _counts(batches):
    held: Counter = Counter()

    def flush():
        words = pa.array([w.decode("latin-1") for w in held], pa.string())
        batch = pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], ["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            held.update(words_of(text.as_py()))
            if len(held) > HELD_WORDS:
                yield flush()
    yield flush()


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``: words of ``shortest`` letters or more that occur ``least`` times or more.

    Null and empty texts have no words; rows that repeat count each time.
    """
    counted = documents.select("text").mapInArrow(_counts, "word string, n long")
    counted = counted.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least)


def _halves() -> Column:
    """The groups in which a word meets its near ones.

    A group names the length of the shorter word of a pair, and the half of that length
    that both share.  A word may be the shorter one, or the longer one by a letter.
    """
    groups = []
    for shorter in (F.length("word"), F.length("word") - 1):
        half = F.floor(shorter / 2).cast("int")
        groups += [F.struct(F.lit(end).alias("end"), shorter.alias("shorter"), cut("word", half).alias("half"))
                   for end, cut in ((False, F.left), (True, F.right))]
    return F.explode(F.array(*groups))


def code_points(words: list[str]) -> np.ndarray:
    """A row for each word, padded with zeros."""
    width = max(map(len, words))
    return np.array(words, dtype=f"<U{width}").view("<u4").reshape(len(words), width)


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and each of ``b``, how many columns agree from the left."""
    agree = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros(agree.shape, dtype=np.int32)
    for column in range(min(a.shape[1], b.shape[1])):
        agree &= (a[:, column, None] == b[None, :, column]) & (a[:, column, None] > 0)
        if not agree.any():
            break
        length += agree
    return length


def near(a: list[str], b: list[str], shorter: int, end: bool) -> np.ndarray:
    """Which words of ``a`` are near which of ``b``, in one group.

    Pairs whose shorter word has another length belong to another group.  Pairs that share
    both halves count in the group of their first half alone.
    """
    prefix = common_prefix(code_points(a), code_points(b))
    suffix = common_prefix(code_points([w[::-1] for w in a]), code_points([w[::-1] for w in b]))
    size_a, size_b = np.array([*map(len, a)])[:, None], np.array([*map(len, b)])[None, :]
    longer = np.maximum(size_a, size_b)
    found = (prefix + suffix >= longer - 1) & (np.minimum(size_a, size_b) == shorter) & (longer - shorter <= 1)
    found &= ~((prefix == size_a) & (prefix == size_b))         # a word is not near itself
    return found & (prefix < shorter // 2) if end else found


_FOUND = "array<struct<word: string, near: long, best: struct<rank: long, form: string>>>"


def _compare(shorter: pa.Array, end: pa.Array, alone: pa.Array, tiles: pa.Array) -> pa.Array:
    """How many near words each word has in its tile, and which of them is the most frequent."""
    out = []
    for size, last, same, members in zip(*(x.to_pylist() for x in (shorter, end, alone, tiles)), strict=True):
        members.sort(key=lambda m: (-m["n"], m["word"]))
        sides = [[m for m in members if m["first"]], [m for m in members if not m["first"]]]
        found = []
        if same:
            sides[1] = sides[0]
        if all(sides):
            links = near(*[[m["word"] for m in side] for side in sides], size, last)
            for side, linked in [(0, links)] if same else [(0, links), (1, links.T)]:
                counts, best = linked.sum(axis=1), linked.argmax(axis=1)
                for i in np.flatnonzero(counts):
                    form = sides[1 - side][best[i]]
                    found.append({"word": sides[side][i]["word"], "near": int(counts[i]),
                                  "best": {"rank": -form["n"], "form": form["word"]}})
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([
        ("word", pa.string()), ("near", pa.int64()), ("best", pa.struct([("rank", pa.int64()), ("form", pa.string())]))])))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``) of those that have one.

    Of equally frequent near words, the first in code-point order is taken.  A group with
    many words is dealt into tiles, and every two tiles meet in a task of their own.
    """
    grouped = words.select("word", "n", _halves().alias("group"))
    rows = F.greatest(F.lit(2), F.least(F.lit(TILE_ROWS), F.floor(F.lit(TILE_LETTERS) / F.col("group.shorter"))))
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    dealt = grouped.join(sizes.select("group", F.ceil(F.col("size") / rows).alias("tiles")), "group")
    own = F.pmod(F.xxhash64("word"), F.col("tiles"))
    meets = dealt.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    compare = F.arrow_udf(_compare, _FOUND)
    tiles = meets.groupBy("group", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.struct("word", "n", (F.col("own") == low).alias("first"))).alias("members"))
    found = tiles.filter(F.size("members") > 1).select(
        F.explode(compare("group.shorter", "group.end", F.col("low") == F.col("high"), "members")).alias("f")).select("f.*")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last form that following ``form`` from word to word leads to.

    Each round doubles the steps taken.  Forms are ever more frequent, so chains end.
    """
    tops = save(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = tops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if tops.join(further, "root", "left_semi").isEmpty():
            return forms.join(tops, "word")
        tops = save(tops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_variants(documents: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every counted word of the column ``text`` with its form and root.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times as often as
    the word, else null (as is ``form_n``); ``root`` is where the forms lead to in the end,
    the word itself without a form.  No texts or no words give no rows.
    """
    words = save(count_words(documents, shortest, least), "word-counts")
    close = save(words.join(near_words(words), "word", "left"), "near-words")
    rooted = with_roots(close.filter(F.col("form_n") >= ratio * F.col("n")).select("word", "form", "form_n"))
    return close.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near")).join(
        rooted, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
