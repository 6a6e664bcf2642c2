"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in a few bits are linked.  A fingerprint is
split into blocks; with so many blocks that the differing bits cannot touch them all, every
close pair agrees on some set of blocks.  Distinct fingerprints meet by those blocks, the
Hamming distance of the pairs that meet is verified, and linked fingerprints are joined to
components.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketlake.llm.components import connect
from marketlake.llm.tables import attach, save

SEED = 42
SHARED_BLOCKS = 4       # agreeing blocks that make two fingerprints meet
PAIRWISE = 256          # more fingerprints than this in one place are compared by masks


def fingerprint(words: int) -> Column:
    """Function of a text column: the SimHash of its shingles of ``words`` words, as a long.

    A-Z are lower-cased; words are split at ASCII white space; a shorter text is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=np.uint64)
        digest, weights = xxhash.xxh64_intdigest, np.uint64(1) << np.arange(64, dtype=np.uint64)
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            parts = text.lower().split() if text else []
            if not parts:
                continue
            shingles = map(b" ".join, zip(*[parts[i:] for i in range(words)], strict=False)) if len(parts) >= words \
                else [b" ".join(parts)]
            hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            out[row] = weights[2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)].sum(dtype=np.uint64)
        return pa.array(out.view(np.int64))

    return simhash


def block_masks(distance: int) -> list[int]:
    """Masks of 64 bits: any two fingerprints within ``distance`` bits agree under one of them."""
    blocks = distance + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]


def close_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` bits of each other.

    Few are compared pair by pair.  Many are sorted once for every set of ``distance`` bits
    on which they may differ, with those bits cleared: equal neighbours are linked.  That
    finds the same components with a number of links in proportion to the fingerprints.
    """
    if len(prints) <= PAIRWISE:
        i, j = np.triu_indices(len(prints), 1)
        near = np.bitwise_count(prints[i] ^ prints[j]) <= distance
        return prints[i[near]], prints[j[near]]
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << b) for b in range(64) if int(varying) >> b & 1]
    left, right = [], []
    for chosen in combinations(bits, min(distance, len(bits))):
        cleared = prints & ~np.bitwise_or.reduce(np.array(chosen, dtype=np.uint64))
        order = np.argsort(cleared)
        same = np.flatnonzero(cleared[order[1:]] == cleared[order[:-1]])
        left.append(prints[order[same]])
        right.append(prints[order[same + 1]])
    links = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
    return links[0], links[1]


def _links(distance: int) -> Column:
    pair = StructType([StructField("a", LongType()), StructField("b", LongType())])

    @F.arrow_udf(ArrayType(pair))
    def links(groups: pa.Array) -> pa.Array:
        offsets, left, right = [0], [], []
        values, cuts = groups.values.to_numpy(), groups.offsets.to_numpy()
        for a, b in zip(cuts, cuts[1:], strict=False):
            i, j = close_links(values[a:b].view(np.uint64), distance)
            left.append(i.view(np.int64))
            right.append(j.view(np.int64))
            offsets.append(offsets[-1] + len(i))
        flat = [pa.array(np.concatenate([*side, np.zeros(0, dtype=np.int64)])) for side in (left, right)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, ["a", "b"]))

    return links


def near_duplicates(documents: DataFrame, distance: int = 2, words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every document.

    Two documents are in one component if a chain of fingerprints, each within ``distance``
    bits of the next, leads from one to the other; the least doc_id names it.  Texts without
    words share fingerprint 0 and are linked like any others.  Rows that repeat are kept.
    """
    rows = save(documents.select("doc_id", fingerprint(words)("text").alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows"))
    prints = save(prints, "distinct-fingerprints")

    # At most 2 to the power of the bits outside the mask can meet in one place.
    masks = F.explode(F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(distance)]))
    met = (
        prints.select("fingerprint", masks.alias("mask"))
        .groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("blocks"))
        .agg(F.collect_list("fingerprint").alias("group")).filter(F.size("group") > 1)
    )
    links = met.select(F.explode(_links(distance)("group")).alias("link")).select("link.a", "link.b").distinct()
    joined = connect(save(links, "fingerprint-links"))
    named = prints.join(joined, prints["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least", "rows", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = save(named.join(least, "component").select("fingerprint", "rows", "component_id"), "components")
    return attach(rows, facts, "fingerprint", "rows").select("doc_id", "fingerprint", "component_id")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
