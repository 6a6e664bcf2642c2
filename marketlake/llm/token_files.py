"""Files of token ids, compressed with canonical Huffman codes of limited length.

Codes come from the counts of all ids.  A folder holds the codes' lengths, which is all a
canonical code needs, and the documents in ascending order of doc_id, in one subfolder for
each range of them.  A file's rows are blocks that are decoded independently.  A block
notes the bit offset of every 128th id, so a reader can enter there: decoding looks up one
id for each of these entry points at once, again and again.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import map_arrow, running_place

LONGEST = 18                # bits; bounds the decoding table to 2**18 entries
STEP = 128                  # ids between two checkpoints
BLOCK = 1 << 18             # ids after which a block is closed
BLOCKS = ("range int, start long, doc_ids array<long>, sizes array<long>, ids long, bits binary, checkpoints binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code (0: never used): the shortest total with no code over ``longest``.

    Package-merge: each round pairs up the cheapest packages and offers the pairs beside the
    single ids again; an id's code has a bit for each chosen package that it is in.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of over {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    rounds, packages = [], np.zeros(0, dtype=np.int64)
    for _ in range(longest):
        costs = np.concatenate([single, packages])
        order = np.argsort(costs, kind="stable")
        rounds.append(order)
        costs = costs[order]
        packages = costs[0:len(costs) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(used) - 2
    for order in reversed(rounds):
        taken = order[:chosen]
        lengths[used[taken[taken < len(used)]]] += 1
        chosen = 2 * int((taken >= len(used)).sum())
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes: counted upwards by length, then by id, each shifted to ``LONGEST`` bits."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    widths = np.uint64(1) << (LONGEST - lengths[order].astype(np.uint64))
    codes[order] = np.cumsum(widths) - widths
    return codes


def compress(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' bit string, and the bit offset of every ``STEP``-th id."""
    if not len(ids):
        return b"", b""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    # Each code lies in one or two words of 32 bits; codes do not overlap, so words are sums.
    shifted = codes[ids] << (np.uint64(64 - LONGEST) - (at & 31).astype(np.uint64))
    word = at >> 5
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    bits = np.zeros(int(word[-1]) + 3, dtype=np.uint64)
    bits[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
    bits[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return bits.astype(">u4").tobytes(), at[::STEP].astype("<i8").tobytes()


class Decoder:
    """Table-driven: the next ``LONGEST`` bits name the id and its code's length."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        widths = 1 << (LONGEST - lengths[order].astype(np.int64))
        self.ids = np.repeat(order.astype("<u4"), widths)
        self.sizes = np.repeat(lengths[order], widths)

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        at = np.frombuffer(checkpoints, dtype="<i8").copy()
        out = np.zeros((STEP, len(at)), dtype="<u4")
        for step in range(STEP):
            if step == count - (len(at) - 1) * STEP:
                at = at[:-1]        # the last entry point has fewer ids
            if not len(at):
                break
            word = at >> 5
            window = (words[word] << np.uint64(32) | words[word + 1]) << (at & 31).astype(np.uint64)
            code = (window >> np.uint64(64 - LONGEST)).astype(np.int64)
            out[step, :len(at)] = self.ids[code]
            at = at + self.sizes[code]
        return out.T.ravel()[:count]


def _count(width: int):
    def start():
        def handle(batch):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=f"<u{width}")
            counts = np.bincount(ids)
            used = np.flatnonzero(counts)
            yield {"id": used, "n": counts[used]}
        return handle
    return start


def _blocks(lengths: np.ndarray, width: int):
    codes = canonical_codes(lengths)

    def start():
        def handle(batch):
            sizes = batch.column("_size").to_numpy()
            places, doc_ids = batch.column("_place").to_numpy(), batch.column("doc_id")
            ranges, ids = batch.column("_part").to_numpy(), batch.column("ids")
            # Close a block where the range of doc_ids changes or enough ids have come together.
            full = np.cumsum(sizes) // BLOCK
            cuts = np.flatnonzero((full[1:] != full[:-1]) | (ranges[1:] != ranges[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
                if a == b:
                    continue
                values = np.frombuffer(b"".join(ids[a:b].to_pylist()), dtype=f"<u{width}")
                bits, checkpoints = compress(values, codes, lengths)
                yield {"range": [ranges[a]], "start": [places[a]], "doc_ids": [doc_ids[a:b].to_pylist()],
                       "sizes": [sizes[a:b].tolist()], "ids": [len(values)], "bits": [bits],
                       "checkpoints": [checkpoints]}
        return handle
    return start


def write_tokens(documents: DataFrame, folder: str, ids, width: int) -> None:
    """Write the ids of all ``documents`` (``doc_id``, ``text``) to the new folder ``folder``.

    ``ids`` is a function of a text column that gives little-endian ids of ``width`` bytes.
    Documents lie in ascending order of doc_id, nulls first; rows that repeat are all written.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.select("doc_id", ids("text").alias("ids"))
    placed = running_place(
        encoded.withColumn("_size", (F.length("ids") / width).cast("long")), "_size", "_place")
    counts = {r["id"]: r["n"] for r in map_arrow(placed.select("ids"), _count(width), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).collect()}      # a row for each id of the vocabulary
    table = np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    table[list(counts)] = list(counts.values())
    lengths = code_lengths(table)
    spark = documents.sparkSession
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")
    blocks = map_arrow(placed.select("_part", "_place", "doc_id", "_size", "ids"), _blocks(lengths, width), BLOCKS)
    blocks.write.partitionBy("range").option("compression", "none").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (four bytes each)."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()[0], dtype=np.uint8)

    def start():
        decoder = Decoder(lengths)

        def handle(batch):
            for row in batch.to_pylist():
                ids = decoder.decode(row["bits"], row["checkpoints"], row["ids"])
                cuts = np.concatenate([[0], np.cumsum(row["sizes"])])
                data = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
                    None, pa.py_buffer(np.ascontiguousarray(cuts * 4, dtype=np.int64)), pa.py_buffer(ids)])
                yield {"doc_id": row["doc_ids"], "start": row["start"] + cuts[:-1], "ids": data}
        return handle

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    return map_arrow(blocks, start, "doc_id long, start long, ids binary")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
