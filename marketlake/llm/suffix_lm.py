"""Score documents with a probabilistic suffix tree over words.

The next word depends on the longest context, of up to ``DEPTH`` words before it, that the
tree retains.  A context is retained if its next words diverge from those of the context
one word shorter: its own occurrences, each predicted from all others, must be likelier
with it than without.  That test has no share of the corpus in it, so more text gives
more contexts.  Each distribution is smoothed with the next shorter one's, down to the
words' plain frequencies.

No task and no message to the driver holds the whole tree.  Documents are dealt into parts
and their words numbered once.  Word by word longer, each part then asks for the corpus' count
of its own sequences, only of those whose context repeats, and for the worth of the contexts.
Sequences travel packed, one row for each part and range of hashes that meet, so there are
never more rows than sequences.  Words are counted exactly; longer sequences are known by a
64-bit hash.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import save

DEPTH = 2                   # words of the longest context
SPREAD, GROWTH = 1.0, 0.7   # after n occurrences the shorter context counts for SPREAD * n ** GROWTH more
PART_BYTES = 12 << 20       # text handled in one task
START, END = b"\r", b"\n"   # white space, so no word equals them
MIX = np.uint64(0x9E3779B97F4A7C15)     # odd, so that multiplying loses nothing

NUMBERED = "part int, words binary, ids binary, lengths array<int>, doc_id array<long>, held_out array<boolean>"
ASKED = "level int, bucket int, part int, keys binary, amounts binary"
NUMBERED_ARROW = pa.schema([
    ("part", pa.int32()), ("words", pa.binary()), ("ids", pa.binary()), ("lengths", pa.list_(pa.int32())),
    ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))])
ASKED_ARROW = pa.schema([
    ("level", pa.int32()), ("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("amounts", pa.binary())])
ANSWERS = "level int, bucket int, part int, totals binary, tokens long, words long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _number(texts: pa.Table) -> pa.Table:
    """One row for all texts of a part: its distinct words as they come, and every text as their numbers.

    ``DEPTH`` + 1 starts lead each text, so that its first words have contexts.
    """
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__
    lead, found = [START] * (DEPTH + 1), []
    for text in texts.column("text"):
        words = [*lead, *(text.as_py() or "").encode().lower().split(), END]
        found.append(np.array(list(map(place.__getitem__, words)), dtype=np.int32))
    return pa.Table.from_pylist([{
        "part": texts.column("part")[0].as_py(), "words": b" ".join(place), "ids": _planes(np.concatenate(found)),
        "lengths": list(map(len, found)), "doc_id": texts.column("doc_id").to_pylist(),
        "held_out": texts.column("held_out").to_pylist()}], schema=NUMBERED_ARROW)


class Part:
    """One part's texts with what the corpus answered about their sequences of up to ``length`` + 1 words.

    ``keys[d]`` are the hashes of its distinct sequences of ``d`` + 1 words whose first ``d``
    repeat, ``at[d]`` says which of them ends at each position, and ``totals[d]`` how often
    each occurs in training.  ``retained[d]`` marks the contexts of ``d`` words in
    the tree, for the lengths up to ``weighed``.
    A position without such a sequence has the number -1, whose total is zero.
    """

    def __init__(self, numbered: pa.Table, buckets: int, answers: pa.Table | None = None,
                 length: int = 0, weighed: int = 0):
        row = numbered.select(["part", "words", "ids"]).to_pylist()[0]
        self.number, self.buckets, self.words = row["part"], buckets, row["words"].split(b" ")
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words], dtype=np.uint64)
        order = np.argsort(self.bucket(hashes), kind="stable")
        self.words, rank = [self.words[i] for i in order], np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order))
        flat = rank[_from_planes(row["ids"], np.int32)]
        self.lengths = numbered.column("lengths").combine_chunks().flatten().to_numpy()
        starts = np.cumsum(self.lengths) - self.lengths
        counted = np.ones(len(flat), dtype=bool)
        counted[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
        self.counted = np.flatnonzero(counted)          # tokens and the last start of each text
        counted[starts + DEPTH] = False
        self.tokens = np.flatnonzero(counted)
        held_out = numbered.column("held_out").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(bool)
        self.taught = np.repeat(~held_out, self.lengths)
        self.keys, self.at, self.totals, self.retained = [hashes[order]], [flat], [], [None]
        self.last = self.sequence = self.keys[0][flat]
        if answers is None:
            return
        self.totals.append(_answer(answers, 0))
        for d in range(1, length + 1):
            positions, sequences = self.longer()
            keys, at = np.unique(sequences, return_inverse=True)
            self.keys.append(keys)
            self.at.append(np.full(len(flat), -1, dtype=np.int32))
            self.at[d][positions] = at
            self.totals.append(_answer(answers, d))
            if weighed >= d:
                again = self.totals[d - 1] >= 2     # never the last, which stands for no context
                self.retained.append(np.zeros(len(again), dtype=bool))
                self.retained[d][again] = _answer(answers, DEPTH + d)[:-1] > 0

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        """Which of equal ranges of hashes each key lies in."""
        return ((keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)

    def longer(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions where the longest counted context repeats, and the sequences of one word more there."""
        self.sequence = np.roll(self.sequence, 1) * MIX ^ self.last
        repeats = self.totals[-1][self.at[-1][self.counted - 1]] >= 2
        positions = self.counted[repeats]
        return positions, self.sequence[positions]

    def ask(self, level: int, keys: np.ndarray, amounts: np.ndarray) -> list[dict]:
        """Rows that ask for the sum of all parts' ``amounts`` of each key; level 0 names words in full."""
        buckets, first = np.unique(self.bucket(keys), return_index=True)
        edges = [*first, len(keys)]
        return [{
            "level": level, "bucket": int(bucket), "part": self.number, "amounts": _pack(amounts[a:b]),
            "keys": b" ".join(self.words[a:b]) if level == 0 else _planes(keys[a:b]),
        } for bucket, a, b in zip(buckets, edges, edges[1:], strict=False)]

    def after(self, length: int, at: np.ndarray, shorter: np.ndarray, own: int) -> np.ndarray:
        """The chance of the word at each position of ``at`` after the ``length`` words before it.

        ``shorter`` is its chance in the tree after one word less; ``own`` occurrences, those at
        the positions themselves, are left out of the counts.
        """
        before = self.totals[length - 1][self.at[length - 1][at - 1]] - own
        prior = SPREAD * before ** GROWTH
        return (self.totals[length][self.at[length][at]] - own + prior * shorter) / (before + prior)

    def chances(self, at: np.ndarray, tokens: int, words: int, length: int, own: int = 0) -> np.ndarray:
        """The chance of the word at each position after the longest context retained, of up to ``length`` words."""
        chance = (self.totals[0][self.at[0][at]] + 0.1) / (tokens + 0.1 * (words + 1))
        for d in range(1, length + 1):
            known = np.flatnonzero(self.retained[d][self.at[d - 1][at - 1]])
            chance[known] = self.after(d, at[known], chance[known], own)
        return chance

    def worth(self, length: int, tokens: int, words: int) -> np.ndarray:
        """For each context of ``length`` words, how much likelier it makes its own occurrences here.

        Each is predicted from all others.  Thousandths of bits are whole numbers, which add
        up alike in any order.
        """
        at = self.tokens[self.taught[self.tokens]]
        at = at[self.totals[length - 1][self.at[length - 1][at - 1]] >= 2]
        shorter = self.chances(at, tokens, words, length - 1, own=1)
        bits = np.rint(1000 * np.log2(self.after(length, at, shorter, own=1) / shorter))
        return np.bincount(self.at[length - 1][at - 1], bits, minlength=len(self.keys[length - 1])).astype(np.int64)


def _planes(numbers: np.ndarray) -> bytes:
    """All numbers' first bytes, then their second ones, and so on: alike bytes side by side compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack(amounts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, led by their type."""
    narrow = amounts.astype(np.min_scalar_type(-int(np.abs(amounts).max()) - 1))
    return narrow.dtype.char.encode() + narrow.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=chr(packed[0]), offset=1)


def _answer(answers: pa.Table, level: int) -> np.ndarray:
    """The totals of one level in the order of the part's keys, and a zero for the number -1."""
    found = answers.filter(pc.equal(answers.column("level"), level)).sort_by("bucket").column("totals")
    return np.concatenate([*map(_unpack, found.to_pylist()), np.zeros(1, dtype=np.int64)])


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer all parts that ask about one range of hashes: the total of each key, in the order asked."""
    tokens = words = 0
    if asked.column("level")[0].as_py() == 0:
        place: dict[bytes, int] = {START: 0}
        index = np.array([place.setdefault(w, len(place)) for row in asked.column("keys") for w in row.as_py().split(b" ")])
    else:
        _, index = np.unique(np.concatenate([_from_planes(row, np.uint64) for row in asked.column("keys").to_pylist()]), return_inverse=True)
    amounts = [_unpack(row) for row in asked.column("amounts").to_pylist()]
    sums = np.bincount(index, np.concatenate(amounts)).astype(np.int64)
    if asked.column("level")[0].as_py() == 0:
        tokens, words = int(sums[1:].sum()), int((sums[1:] > 0).sum())
    totals = np.split(sums[index], np.cumsum([len(a) for a in amounts])[:-1])
    once = np.arange(len(asked)) == 0       # the range's own sums stand in one of its rows
    return asked.select(["level", "bucket", "part"]).append_column(
        "totals", pa.array([_pack(t) for t in totals], pa.binary())).append_column(
        "tokens", pa.array(once * tokens)).append_column("words", pa.array(once * words))


def score(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and the scores of every document.

    Learns from the rows whose ``held_out`` is false.  A-Z are lower-cased, words split at
    ASCII white space, and an end follows each text's words as one more token; a null text
    has the end alone.  ``n_known`` tokens occur in training, which has ``train_tokens``.
    ``base_score`` adds up the tokens' frequencies, ``score`` is the suffix tree's; both are
    log10 of a probability.  Rows that repeat are all scored.
    """
    documents = documents.select("doc_id", "text", "held_out")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"), "doc_id", "text", "held_out")
    numbered = save(dealt.groupBy("part").applyInArrow(_number, NUMBERED), "numbered-words")

    def count_words(numbered: pa.Table) -> pa.Table:
        part = Part(numbered, parts)
        taught = part.at[0][part.counted[part.taught[part.counted]]]
        return pa.Table.from_pylist(part.ask(0, part.keys[0], np.bincount(taught, minlength=len(part.keys[0]))), schema=ASKED_ARROW)

    def answered(asked: DataFrame) -> DataFrame:
        return save(asked.groupBy("level", "bucket").applyInArrow(_add_up, ANSWERS), "sequence-totals")

    answers = answered(numbered.groupBy("part").applyInArrow(count_words, ASKED))
    sums = answers.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = sums[0] or 0, sums[1] or 0

    def with_answers(function, schema: str) -> DataFrame:
        return numbered.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(function, schema)

    def questions(length: int):
        """What each part asks once its sequences of ``length`` + 1 words are counted."""

        def ask(numbered: pa.Table, answers: pa.Table) -> pa.Table:
            part, rows = Part(numbered, parts, answers, length, length - 1), []
            if length:
                again = part.totals[length - 1][:-1] >= 2
                rows += part.ask(DEPTH + length, part.keys[length - 1][again], part.worth(length, tokens, words)[again])
            if length < DEPTH:
                positions, sequences = part.longer()
                keys, _ = np.unique(sequences, return_counts=True)      # sorts, which is faster than hashing
                taught, n = np.unique(sequences[part.taught[positions]], return_counts=True)
                amounts = np.zeros(len(keys), dtype=np.int64)
                amounts[np.searchsorted(keys, taught)] = n
                rows += part.ask(length + 1, keys, amounts)
            return pa.Table.from_pylist(rows, schema=ASKED_ARROW)

        return ask

    for length in range(DEPTH + 1):
        answers = answers.unionByName(answered(with_answers(questions(length), ASKED)))

    def scored(numbered: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(numbered, parts, answers, DEPTH, DEPTH)
        sizes = part.lengths - DEPTH - 1
        first = np.cumsum(sizes) - sizes
        known = part.totals[0][part.at[0][part.tokens]] > 0
        base, tree = (np.log10(part.chances(part.tokens, tokens, words, length)) for length in (0, DEPTH))
        return pa.table({
            "doc_id": numbered.column("doc_id").combine_chunks().flatten(),
            "held_out": numbered.column("held_out").combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
            "n_known": np.add.reduceat(known.astype(np.int64), first), "train_tokens": np.full(len(sizes), tokens),
            "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(tree, first)})

    return with_answers(scored, SCORES)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
