"""Find runs of words that repeat with a period, such as a phrase said over and over.

Candidates come from a harmonic grid: for every period, places a few periods apart, one of
which lies in each run.  The few places where the next words agree with those one period on
are extended both ways to the whole run.  How far two places agree takes constant time: of
all suffixes, only those at the places of a difference cover are sorted.  Any two places
reach two such suffixes after the same few words, and from there on they agree for the least
common prefix between the two in sorted order, which a sparse table of minima tells.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
SPACING = 13                # any two places have cover places at the same distance
COVER = (0, 1, 3, 9)        # of them, less than SPACING words on
GRID_POINTS = 4_000_000     # looked at at once

RUN_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _shifts() -> np.ndarray:
    """For two places' remainders by ``SPACING``: words to go until both are in the cover."""
    r = np.arange(SPACING)
    inside = np.isin((r[:, None] + r) % SPACING, COVER)         # place, words to go
    return (inside[:, None, :] & inside[None, :, :]).argmax(axis=2)


def _latest(marks: np.ndarray) -> np.ndarray:
    """For each place, the last marked place up to it; the first place is marked."""
    return np.maximum.accumulate(np.where(marks, np.arange(len(marks)), 0))


class Agreement:
    """For how many words two places in one text agree from there on.

    ``words`` are the numbers of the words of several texts.  A number that occurs nowhere
    else ends each text; ``texts`` tells the text of each word.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        self.shifts = _shifts()
        self.words = np.concatenate([words, np.full(2 * SPACING, -1)])
        at = np.flatnonzero(np.isin(np.arange(len(words)) % SPACING, COVER))
        self.number = np.zeros(len(words) + 2 * SPACING, dtype=np.int64)
        self.number[at] = np.arange(len(at))
        blocks = np.column_stack([texts[at], *(self.words[at + i] for i in range(SPACING))])
        order = np.lexsort(blocks.T[::-1])
        rank = np.empty(len(at), dtype=np.int64)
        rank[order] = _latest(np.r_[True, (blocks[order][1:] != blocks[order][:-1]).any(axis=1)])
        # Ranks by the first 1, 2, 4... blocks of words, until no two suffixes are equal.
        ranks, step = [rank], SPACING
        while len(tied := np.flatnonzero(np.bincount(rank)[rank] > 1)):
            following = rank[self.number[at[tied] + step]]
            order = np.lexsort((following, rank[tied]))
            tied, following, old = tied[order], following[order], rank[tied][order]
            new = np.r_[True, old[1:] != old[:-1]]
            rank = rank.copy()
            rank[tied] = old - _latest(new) + _latest(new | np.r_[True, following[1:] != following[:-1]])
            ranks.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        self.minima = self._sparse_table(self._common_blocks(at[order[:-1]], at[order[1:]], ranks))

    def _common_blocks(self, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """How many blocks each two neighbours in sorted order have in common."""
        common = np.zeros(len(a), dtype=np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            equal = ranks[level][self.number[a]] == ranks[level][self.number[b]]
            common += equal << level
            a, b = (x + (equal * SPACING << level) for x in (a, b))
        return common

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree, ``most`` of them at most."""
        alike = np.zeros(len(a), dtype=np.int64)
        for i in range(SPACING):
            alike += (alike == i) & (i < most) & (self.words[a + i] == self.words[b + i])
        return alike

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and from ``b`` on; these are different places of one text."""
        shift = self.shifts[a % SPACING, b % SPACING]
        alike = self._compare(a, b, shift)
        on = np.flatnonzero(alike == shift)
        a, b = a[on] + shift[on], b[on] + shift[on]
        ranks = self.rank[self.number[a]], self.rank[self.number[b]]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), dtype=np.int64)
        for k in np.unique(level):
            of = level == k
            blocks[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
        far = blocks * SPACING
        alike[on] += far + self._compare(a + far, b + far, np.full(len(on), SPACING))
        return alike


def _grid(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """Places, and periods, at which three words agree with those one period on.

    A run has at least ``apart`` + 2 such words in a row, so one of the places lies in it.
    """
    most = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    apart = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - 2
    points = np.maximum(0, (sizes[text] - period - 3) // apart + 1)
    ends = np.cumsum(points)
    first = 0
    while first < len(text):
        before = ends[first] - points[first]
        last = max(first + 1, int(np.searchsorted(ends, before + GRID_POINTS, side="right")))
        part = slice(first, last)
        n = points[part]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, by = starts[text[part]].repeat(n) + nth * apart[part].repeat(n), period[part].repeat(n)
        for ahead in range(3):
            alike = words[at + ahead] == words[at + by + ahead]
            at, by = at[alike], by[alike]
        yield at, by
        first = last


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in texts of ``sizes`` words each, laid end to end.

    A run is a longest stretch of words in which those one period apart are equal; it has at
    least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and no smaller period.  Runs
    are sorted by start, then by period.
    """
    starts = np.cumsum(sizes) - sizes
    found = [np.concatenate(x) for x in zip(*_grid(words, starts, sizes), strict=True)] or [np.zeros(0, dtype=np.int64)] * 2
    at, period = found
    if not len(at):
        return at, at, at
    # Only texts with a candidate are sorted.  An end of its own follows each of them.
    text = np.searchsorted(starts + sizes, at, side="right")
    chosen = np.unique(text)
    size = sizes[chosen] + 1
    begin = np.cumsum(size) - size + 1                      # one end leads the first text
    inside = np.repeat(np.arange(len(chosen)), size)
    own = np.full(size.sum() + 1, -2)
    places = np.arange(len(inside)) - np.repeat(begin - 1, size)
    real = places < sizes[chosen][inside]
    own[1:][real] = words[(starts[chosen][inside] + places)[real]]
    own[1:][~real] = -3 - np.arange(len(chosen))
    inside = np.r_[0, inside]
    move = begin[np.searchsorted(chosen, text)] - starts[text]
    a, b = at + move, at + move + period
    last = len(own) - 1
    ahead = Agreement(own, inside).length(a, b)
    back = Agreement(own[::-1], inside[::-1]).length(last - a + 1, last - b + 1)
    start, length = at - back, back + period + ahead
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # A run is also found at multiples of its period; the least one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs(texts: pa.Array) -> pa.Array:
    numbers: defaultdict = defaultdict(count().__next__)
    split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([*map(len, split)], dtype=np.int64)
    words = np.fromiter((numbers[w] for text in split for w in text), dtype=np.int64, count=sizes.sum())
    start, length, period = find_runs(words, sizes)
    ends = np.cumsum(sizes)
    # Each run adds to the words after its first period, and takes away again at its end.
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    offsets = np.searchsorted(start, np.r_[0, ends])
    first = ends - sizes
    collapsed = []
    for i, text in enumerate(split):
        if offsets[i] < offsets[i + 1]:
            text = [text[k] for k in np.flatnonzero(kept[first[i]:ends[i]])]
        collapsed.append(b" ".join(text))
    place = start - np.repeat(first, np.diff(offsets))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (place, length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text, and the text without their repeats.

    ``runs`` holds start (a word's number), length and period in words, by start, then period.
    ``collapsed`` has the words joined by a blank, less those that any run holds after its
    first period.  Null, empty and blank texts have no runs and collapse to an empty text.
    """
    return F.arrow_udf(_runs, RUN_TYPE).asNondeterministic()(text)     # else Spark may search once for each use of the column


cloudpickle.register_pickle_by_value(sys.modules[__name__])
