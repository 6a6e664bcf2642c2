"""Byte-pair encoding with word ends, and decoding, on the executors.

A word is a row of parts, at first its letters.  The encoder keeps the parts as ids and, for
every boundary between two of them, the pair's rank in one flat list; it scans that list for
its least rank, deletes that boundary and looks up the two ranks beside it anew, until no
pair has a rank.  Words are short, so a scan beats any queue; the rare word of hundreds of bytes
goes through a heap that merges in the same order.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

NO_RANK = 1 << 60
SHORT_WORD = 200
CACHED = 150_000            # of the latest keys; as many older ones are kept until these are full
LONGEST_CACHED = 40
CLOSING = ".,!?;:$%&*#"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: printable bytes for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Recent(dict):
    """What ``make`` gives for each key, kept for the latest keys that are not too long."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordPieceMerger:
    """Encodes texts as the merge table of a tokenizer file says."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        ids = self.vocabulary
        self.ranks = {ids[a] << 32 | ids[b]: i for i, (a, b) in enumerate(model["merges"])}
        self.made = [ids[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        self.chunks, self.merged = Recent(self._chunk), Recent(self._word)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, given as its bytes' letters."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        rank, made = self.ranks.get, self.made
        parts = self._letters(word)
        pairs = [rank(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (least := min(pairs)) < NO_RANK:
            i = pairs.index(least)
            parts[i] = made[least]
            del parts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] << 32 | parts[i], NO_RANK)
            if i < len(pairs):
                pairs[i] = rank(parts[i] << 32 | parts[i + 1], NO_RANK)
        return parts

    def _letters(self, word: str) -> list[int]:
        """Ids of the single letters; the last one takes the word end."""
        return [*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + self.suffix]]

    def _merge_long(self, word: str) -> list[int]:
        parts: list[int | None] = [*self._letters(word)]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]

        def ranked(i: int):
            j = after[i] if i >= 0 else -1
            return (self.ranks.get(parts[i] << 32 | parts[j], NO_RANK), i, parts[i], parts[j]) if j >= 0 else (NO_RANK,)

        heap = [r for i in range(len(parts)) if (r := ranked(i))[0] < NO_RANK]
        heapq.heapify(heap)
        while heap:
            least, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue                                # one of the two has been merged since
            parts[i], parts[j], after[i] = self.made[least], None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for r in (ranked(before[i]), ranked(i)):
                if r[0] < NO_RANK:
                    heapq.heappush(heap, r)
        return [p for p in parts if p is not None]

    def _word(self, word: str) -> bytes:
        """Ids of one word in lower case."""
        return np.array(self.merge(word if word.isascii() else "".join([self.letters[b] for b in word.encode()])), "<i4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of text without a blank or line feed.

        Most chunks are a word of Latin letters with closing marks.  They need no normalizing
        or splitting, and all spellings of a word share its ids.
        """
        word = chunk.rstrip(CLOSING)
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            return self.merged[word.lower()] + (self.chunks[chunk[len(word):]] if len(word) < len(chunk) else b"")
        ids = []
        for piece in self.specials.split(chunk) if self.specials else [chunk]:
            if piece in self.special:
                ids.append(np.array([self.special[piece]], "<i4").tobytes())
                continue
            # Sigma at the end of a word has a lower case of its own in Python's lower().
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            ids += [self.merged[word] for word in self.words.findall(piece)]
        return b"".join(ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null and empty texts have none."""
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), dtype="<i4")


def worker_wide(name: str, tokenizer_json: str, make: Callable):
    """``make(tokenizer_json)``, made once for all the tasks that a worker process runs.

    Modules sent to a worker by value start anew in each task; its ``sys`` module does not.
    """
    made = vars(sys).setdefault("_marketlake_made", {})
    if made.get(name, ("",))[0] != tokenizer_json:
        made[name] = (tokenizer_json, make(tokenizer_json))
    return made[name][1]


def _tokens(tokenizer_json: str) -> pa.Array:
    spec = json.loads(tokenizer_json)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()}
    tokens.update({t["id"]: t["content"] for t in spec["added_tokens"]})
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)])


def encode(tokenizer_json: str) -> Column:
    """Function of a text column: its ids, as an array; none for null and empty texts, all of very long ones."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        merger = worker_wide("merger", tokenizer_json, WordPieceMerger)
        encoded = [merger.encode(t) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*encoded, []]).astype(np.int32)))

    return ids.asNondeterministic()     # else Spark encodes once for each use of the column


def decode(tokenizer_json: str) -> Column:
    """Function of an array of ids: their tokens joined by blanks; unknown ids are left out, null gives ``""``."""
    @F.arrow_udf(StringType())
    def text(ids: pa.Array) -> pa.Array:
        tokens = worker_wide("tokens", tokenizer_json, _tokens)
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        known = (values >= 0) & (values < len(tokens))
        words = tokens.take(pa.array(values[known].astype(np.int32)))
        kept = np.concatenate([[0], np.cumsum(known)])[offsets].astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), words), " ")

    return text


cloudpickle.register_pickle_by_value(sys.modules[__name__])
