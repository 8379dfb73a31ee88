"""Token files: a corpus as one long sequence of token ids, in document order.

A token file is a Parquet table of blocks. A block holds the ids of some
consecutive documents, each closed by an end id, as Simple-8b words
(``simple8b``), with the documents' ids and lengths, so any document can be
found in its block without decoding the others. Blocks carry their place:
the file part that holds them and the number of ids before them in that part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import simple8b
from tessera.llm.wordids import share_vocabulary, word_ids

BLOCK_IDS = 1 << 18
BLOCKS = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("before", pa.int64()),
        ("offsets", pa.list_(pa.int64())),
        ("words", pa.binary()),
    ]
)
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_token_file(documents: DataFrame, path: str, end_id: int, vocabulary: str | None = None) -> None:
    """Encode every whole text and write the ids to ``path``, in ascending
    ``doc_id`` order (null first; rows that share a ``doc_id`` in the order of
    their texts' hashes).

    A null or empty text is its end id alone. Only ``doc_id`` and ``text`` are
    read. The rows are spread by ranges of (doc_id, hash), so one repeated id
    doesn't gather in one task, and each task keeps one block in memory.
    """
    shared = share_vocabulary(documents.sparkSession, vocabulary)
    end = np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, ids, docs, lengths = word_ids(shared), 0, [], [], []

        def block() -> pa.RecordBatch:
            words, offsets = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
            values = docs, lengths, before, offsets.tolist(), words.tobytes()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCKS)], schema=BLOCKS)

        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encoder.of(text.as_py()) + end
                ids.append(own)
                docs.append(doc)
                lengths.append(len(own) // 4)
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, ids, docs, lengths = before + held, 0, [], [], []
        if docs:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(blocks, "doc_ids array<long>, lengths array<long>, before long, offsets array<long>, words binary")
        .select(F.spark_partition_id().alias("part"), "*")
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` (with the end id) and ``ids`` (binary,
    little-endian unsigned 32-bit)."""
    stored = spark.read.parquet(path)
    # One row for each part of the file, so the running total is a short list.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    firsts, total = [], 0
    for row in sizes.orderBy("part").collect():
        firsts.append((row["part"], total))
        total += row["size"]
    first = spark.createDataFrame(firsts, "part int, first long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                words, offsets = np.frombuffer(block["words"], np.uint64), np.array(block["offsets"], np.int64)
                ids = simple8b.decode(words, offsets, int(ends[-1])).astype("<u4").tobytes()
                own = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), block["lengths"])]
                starts = block["first"] + block["before"] + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(own, pa.binary())],
                    schema=DOCUMENTS,
                )

    return stored.join(F.broadcast(first), "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
