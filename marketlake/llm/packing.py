"""Pack documents into training sequences that all hold the corpus' mixture of sources.

Every source is a queue of tokens.  Deficit round-robin fills one sequence after
another: a source earns its share of each sequence, is served whole tokens up to what it
has earned, and carries the rest on.  Shares are the sources' parts of the corpus, so all
queues run dry together and only the last sequence is short.

The work is dealt into stretches of about a million tokens.  A stretch takes the same
fraction of every queue, so what was served and earned before it follows from the
queues' lengths alone, and stretches are filled independently and still carry deficits
over their borders.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketlake.llm.tables import running_place, save, small
from marketlake.llm.tokens import text_encoder

STRETCH = 1 << 20
PIECES = "doc_id long, source string, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def id_bytes(tokenizer_json: str, end_id: int) -> Column:
    """Function of a text column: its ids and ``end_id`` as little-endian bytes.

    A null text counts as empty.  Ids take two bytes if the vocabulary allows, else four.
    """
    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(tokenizer_json)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        return pa.array([encoder.encode(t) + end for t in texts.to_pylist()], type=pa.binary())

    return encode.asNondeterministic()      # else Spark encodes once for each use of the column


def fill(room: int, length: int, shares: np.ndarray, earned: np.ndarray, queued: np.ndarray) -> np.ndarray:
    """Deficit round-robin: tokens served to each sequence (row) from each source (column).

    ``room`` is what the first sequence still takes; ``earned`` the deficits carried in;
    ``queued`` the tokens waiting in each queue, all of which are served.
    """
    queued, earned, served = queued.copy(), earned.copy(), []
    while left := int(queued.sum()):
        room = min(room, left)
        earned += room * shares
        turn = np.clip(np.floor(earned), 0, queued).astype(np.int64)
        while gap := room - int(turn.sum()):
            # Whole tokens do not add up to the sequence: the next ones go to, or are
            # taken back from, the sources that are owed most, or least.
            able = np.flatnonzero(turn < queued if gap > 0 else turn > 0)
            owed = (earned - turn)[able]
            able = able[np.argsort(-owed if gap > 0 else owed, kind="stable")][:abs(gap)]
            step = max(1, abs(gap) // len(able))
            turn[able] += np.minimum(step, queued[able] - turn[able]) if gap > 0 else -np.minimum(step, turn[able])
        earned -= turn
        queued -= turn
        served.append(turn)
        room = length
    return np.array(served, dtype=np.int64).reshape(-1, len(shares))


def _stretch(length: int, width: int):
    """Cut the documents of one stretch into pieces and lay these out in sequences."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("place", "ascending")])
        num = {c: table.column(c).to_numpy() for c in ("place", "start", "size", "doc_tokens")}
        coded = table.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.flatnonzero(np.r_[True, coded[1:] != coded[:-1]])
        queued = np.add.reduceat(num["size"], first)
        shares = table.column("share").to_numpy()[first]
        begin = table.column("begin")[0].as_py()
        earned = begin * shares - table.column("served").to_numpy()[first]
        turns = fill(length - begin % length, length, shares, earned, queued)

        # In queue order, with the queues one after another, cut at every border of a
        # document and of a turn.
        ends_of_docs, ends_of_turns = np.cumsum(num["size"]), np.cumsum(turns.T.ravel())
        ends = np.unique(np.concatenate([ends_of_docs, ends_of_turns]))
        ends = ends[ends > 0]
        starts = np.r_[0, ends[:-1]]
        doc = np.searchsorted(ends_of_docs, starts, side="right")
        turn = np.searchsorted(ends_of_turns, starts, side="right")
        # Where each turn begins in the stretch: by sequence, then by source.
        laid = (np.cumsum(turns.ravel()) - turns.ravel()).reshape(turns.shape).T.ravel()
        at = begin + laid[turn] + starts - (ends_of_turns - turns.T.ravel())[turn]

        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype=f"<u{width}").astype("<u4")
        cuts = np.r_[starts, ends[-1:]].astype(np.int64) * 4
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(doc)),
            "source": table.column("source").take(pa.array(doc)),
            "start": num["start"][doc] + starts - (ends_of_docs - num["size"])[doc],
            "doc_tokens": num["doc_tokens"][doc],
            "sequence_id": at // length,
            "offset": at % length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts),
                                         [None, pa.py_buffer(cuts), pa.py_buffer(ids)]).cast(pa.binary()),
        })

    return pack


def pack(documents: DataFrame, length: int = 4096, width: int = 2) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``length`` tokens.

    ``documents`` has ``doc_id``, ``source`` and ``ids`` (little-endian, ``width`` bytes
    each); other columns are left out.  A null source is a source of its own; a document
    without ids has no piece; rows that repeat are packed as often as they occur.  The
    result has ``doc_id``, ``source``, ``start`` (in the document), ``doc_tokens``,
    ``sequence_id``, ``offset`` and the piece's ``ids``, four bytes each.
    """
    sized = documents.select("doc_id", "source", "ids", (F.length("ids") / width).cast("long").alias("doc_tokens"))
    queues = running_place(sized.filter("doc_tokens > 0"), "doc_tokens", "place", key="source").drop("_part")
    totals = save(queues.groupBy(F.col("source").alias("_source")).agg(F.sum("doc_tokens").alias("queue")), "queues")
    corpus = totals.agg(F.sum("queue")).first()[0] or 0
    stretches = max(1, corpus // STRETCH)

    # Stretch s serves [s * queue div stretches, (s + 1) * queue div stretches) of a queue.
    number = f"cast({stretches} as decimal(20,0))"
    stretch_of = lambda token: f"cast((({token} + 1) * {number} - 1) div queue as long)"
    served = lambda stretch: f"cast(({stretch}) * cast(queue as decimal(20,0)) div {stretches} as long)"
    split = (
        queues.join(small(totals), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("stretch", F.explode(F.expr(
            f"sequence({stretch_of('place')}, {stretch_of('place + doc_tokens - 1')})")))
        .withColumn("from", F.greatest("place", F.expr(served("stretch"))))
        .withColumn("to", F.least(F.col("place") + F.col("doc_tokens"), F.expr(served("stretch + 1"))))
        .select(
            "stretch", "doc_id", "source", "doc_tokens", F.col("from").alias("place"),
            (F.col("from") - F.col("place")).alias("start"), (F.col("to") - F.col("from")).alias("size"),
            F.expr(f"substring(ids, cast((from - place) * {width} + 1 as int), cast((to - from) * {width} as int))")
            .alias("ids"),
            F.expr(served("stretch")).alias("served"), (F.col("queue") / F.lit(float(corpus or 1))).alias("share"))
    )
    # Tokens that all queues served before a stretch: one short row for each stretch.
    sums = split.groupBy(F.col("stretch").alias("_stretch")).agg(F.sum("size").alias("_size"))
    begins = save(sums.select(
        "_stretch", (F.sum("_size").over(Window.orderBy("_stretch")) - F.col("_size")).alias("begin")), "stretches")
    return (
        split.join(small(begins), F.col("stretch") == F.col("_stretch")).drop("_stretch")
        .groupBy("stretch").applyInArrow(_stretch(length, width), PIECES)
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
