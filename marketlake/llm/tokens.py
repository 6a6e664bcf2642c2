"""Token ids of whole texts, for jobs that count, pack or store them.

``TextEncoder`` gives exactly the ids of the ``tokenizers`` library.  Neither kind of
tokenizer used here merges across a space that follows a visible character, so a
text is cut there and each distinct chunk is encoded once; texts repeat most of their
chunks.
"""

from __future__ import annotations

import json
import os
import sys
from array import array

import numpy as np
import tiktoken
from pyspark import cloudpickle
from tokenizers import Tokenizer

from marketlake.llm.bpe import byte_letters, worker_wide

CACHED_CHUNKS = 600_000   # of the latest chunks; as many older ones are kept until these are full
CLOSING = ".,!?;:$%&*#"

# What byte-level vocabularies of this kind split a text into before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_width(tokenizer_json: str) -> int:
    """Bytes that ``TextEncoder`` takes for each id."""
    return TextEncoder(tokenizer_json).dtype.itemsize


class TextEncoder(dict):
    """Chunk -> its ids as little-endian bytes; a chunk not seen yet is encoded on look-up.

    Most chunks are one word of Latin letters and closing marks, or a few with line feeds
    between them.  Those skip the tokenizer's normalizing and splitting, which take longer
    than the merges, and a word with marks shares the ids of the bare word.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.merge = self.tokenizer.model.tokenize
        self.tokenizer.model._resize_cache(0)       # it would hold what is held here
        self.older: dict[str, bytes | None] = {}
        spec = json.loads(tokenizer_json)
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.blank = "\u0120" if (spec["pre_tokenizer"] or {}).get("type") == "ByteLevel" else ""
        self.letters = {chr(c): "".join(byte_letters()[b] for b in chr(c).encode()) for c in range(256)}
        self.marks: dict[str, bytes] = {"": b""}
        self.line_feed = self._encode("a\n")[len(self._encode("a")):]
        self.plain = all(
            self._word(w, self.blank) + self.line_feed + self._word(w, "") == self._encode(f" {w}\n{w}")
            and self._word(w, "") == self._encode(w) for w in ("Word", "\u00c9t\u00e9", "a"))

    def _encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, blank: str) -> bytes:
        word = word.lower() if self.lower else word
        if not word.isascii():
            word = "".join([self.letters[c] for c in word])
        return array(self.code, [t.id for t in self.merge(blank + word)]).tobytes()

    def __missing__(self, chunk: str) -> bytes | None:
        value = self.older[chunk] if chunk in self.older else self._chunk(chunk)
        if len(self) >= CACHED_CHUNKS:
            self.older = dict(self)
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = value
        return value

    def _plain(self, chunk: str, blank: str) -> bytes | None:
        """Ids of one word of Latin letters and its closing marks; None for anything else."""
        word = chunk.rstrip(CLOSING)
        if not (self.plain and word.isalpha() and (word.isascii() or max(word) < "\u0100")):
            return None
        marks = chunk[len(word):]
        if not marks:
            return self._word(word, blank)
        if marks not in self.marks and len(self.marks) < 1000:
            self.marks[marks] = self._encode(marks)
        ids = self[word] if blank == self.blank else self._word(word, blank)
        return ids + (self.marks[marks] if marks in self.marks else self._encode(marks))

    def _chunk(self, chunk: str) -> bytes | None:
        ids = self._plain(chunk, self.blank)
        if ids is None and "\n" in chunk:
            first, *lines = chunk.split("\n")
            parts = [self._plain(first, self.blank), *[self._plain(line, "") for line in lines]]
            ids = None if None in parts else self.line_feed.join(parts)
        if ids is not None:
            return ids
        if not chunk or chunk[-1].isspace():
            return None         # white space that runs on into the next chunk: no cut there
        return self._encode(" " + chunk)

    def encode(self, text: str | None) -> bytes:
        """Ids of one text (null: none), as bytes of ``self.dtype``."""
        if not text:
            return b""
        first, *chunks = text.split(" ")
        if not chunks or not first or first[-1].isspace():
            return self._encode(text)
        parts = list(map(self.__getitem__, chunks))
        if None in parts:
            return self._encode(text)
        start = self._plain(first, "")
        return (self._encode(first) if start is None else start) + b"".join(parts)


class ByteLevelEncoder:
    """Encodes with a byte-level vocabulary whose ids are its merges' ranks, without a cache.

    ``tiktoken`` merges so fast that no chunk need be kept.  It gives the same ids.
    """

    def __init__(self, spec: dict, tokenizer_json: str):
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.dtype = np.dtype("<u2" if len(ranks) + len(special) <= 1 << 16 else "<u4")
        self.json = tokenizer_json

    def encode(self, text: str | None) -> bytes:
        """Ids of one text (null: none), as bytes of ``self.dtype``."""
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype(self.dtype).tobytes()
        except ValueError:      # a stretch of white space too long for its pattern
            ids = Tokenizer.from_str(self.json).encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=self.dtype).tobytes()


def _is_ranked_byte_level(spec: dict) -> bool:
    """Whether a vocabulary is byte-level and numbers its tokens in the order of their merges."""
    model = spec["model"]
    if spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        return False
    return all(model["vocab"]["".join(m)] == 256 + i for i, m in enumerate(model["merges"]))


def make_encoder(tokenizer_json: str) -> TextEncoder | ByteLevelEncoder:
    spec = json.loads(tokenizer_json)
    return ByteLevelEncoder(spec, tokenizer_json) if _is_ranked_byte_level(spec) else TextEncoder(tokenizer_json)


def text_encoder(tokenizer_json: str) -> TextEncoder | ByteLevelEncoder:
    """This worker's encoder, with all it has cached."""
    return worker_wide("text encoder", tokenizer_json, make_encoder)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
