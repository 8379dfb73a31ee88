"""Packing documents into training sequences by the sum-of-squares rule.

A sequence has room for a fixed number of tokens. Each piece goes to the open
sequence whose choice makes the squared counts of open sequences, taken over
the room they have left, sum to the least. That keeps every size of gap in
stock, so later pieces find a gap that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.llm.wordids import share_vocabulary, word_ids
from tessera.session import checkpoint_root

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def cut_documents(documents: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut every
    ``capacity`` tokens. Null and empty texts are one piece, the end id alone."""
    shared = share_vocabulary(documents.sparkSession, vocabulary)
    end = np.uint32(end_id).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(shared)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.of(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(own) // 4, crc32(own)))
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order: each one's bin and offset there, and
    the room left in each bin."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    counts = np.zeros(capacity + 1, np.int64)
    bins, offsets, room = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    for i, length in enumerate(lengths.tolist()):
        if length == capacity:
            bins[i], offsets[i] = len(room), 0
            room.append(0)
            continue
        # Moving a bin from gap g to g - length adds 2 * (counts[g - length] - counts[g] + 1)
        # to the sum; full bins count for nothing, and a new bin leaves no gap behind.
        cost = 2 * (counts[: capacity + 1 - length] - counts[length:] + 1)
        cost[0] = 1 - 2 * counts[length]
        cost[counts[length:] == 0] = np.iinfo(np.int64).max
        cost[-1] = 2 * counts[capacity - length] + 1
        gap = int(cost.argmin()) + length
        if gap == capacity:
            chosen = len(room)
            room.append(capacity)
        else:
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
        left = gap - length
        bins[i], offsets[i], room[chosen] = chosen, capacity - gap, left
        if left:
            open_bins[left].append(chosen)
            counts[left] += 1
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int, block: int = 1 << 16) -> DataFrame:
    """Place every piece in a sequence: ``pieces`` with ``sequence_id`` and
    ``offset``, gapless from 0 in each sequence.

    Pieces are dealt at random to blocks of about ``block``, and each task
    packs its block from the longest piece to the shortest. What a block has
    left in sequences with over a hundredth of their room unused is packed
    again with the other blocks' leftovers, until one block holds them all. So
    no task sees more than about one block, whatever the size of the corpus,
    and its unfilled sequences don't add up over blocks.

    ``length`` must be from 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    spare = capacity // 100
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long").add("settled", "boolean")

    def place(last: bool, level: int, blocks: int):
        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if held := list(batches):
                rows = pd.concat(held, ignore_index=True)
                rows = rows.sort_values("length", ascending=False, kind="stable", ignore_index=True)
                bins, rows["offset"], room = sum_of_squares(rows["length"].to_numpy(), capacity)
                # Levels, blocks and bins each number their own: the sequence's id is unique.
                rows["sequence_id"] = (bins * blocks + TaskContext.get().partitionId()) * 64 + level
                rows["settled"] = last | (room[bins] <= spare)
                yield rows[schema.names]

        return packed

    seen = Observation()
    waiting = pieces.select(names).observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    count, level, done = seen.get["rows"], 0, []
    while True:
        blocks = -(-count // block) or 1
        seen = Observation()
        dealt = (
            waiting.repartition(blocks)
            .mapInPandas(place(blocks == 1, level, blocks), schema)
            .observe(seen, F.count_if(~F.col("settled")).alias("rows"))
            .checkpoint(eager=True)
        )
        done.append(dealt.filter("settled").drop("settled"))
        count, before = seen.get["rows"], count
        if not count:
            break
        waiting, level = dealt.filter("not settled").select(names), level + 1
        if count > before // 2:  # pieces that leave room wherever they go: one more round can't fill it
            done.append(dealt.filter("not settled").drop("settled"))
            break
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed


def pack_documents(
    documents: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens: one
    row for each piece (``cut_documents``) with its sequence and offset there.

    Only documents longer than a sequence are cut. Null and empty texts take
    one token, repeated rows are packed as often as they occur, and an empty
    table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    return pack(cut_documents(documents, capacity, end_id, vocabulary), capacity)
