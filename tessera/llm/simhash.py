"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. It is cut into segments, and two fingerprints
within the maximal distance must nearly agree on one of them. So each looks
up, for every segment, the few values close to its own, and only the
fingerprints found there are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.llm.components import connect
from tessera.session import checkpoint_root

BITS = 64
SEED = 42
# Row b, column k: bit k (from the highest) of byte b.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included: a bit is set if
    it is in over half of their hashes. Upper-case ASCII letters count as lower
    case, a text with fewer words is one shingle, and one without words gives 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    n = max(1, len(words) - shingle + 1)
    spans = zip((ends - sizes + 1)[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.dtype(">u8"), n)
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("pb,bk->pk", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS)
    return int.from_bytes(np.packbits(2 * ones.ravel() > n).tobytes(), "big", signed=True)


def row_key(documents: DataFrame) -> list[Column]:
    """``doc_id`` and ``text_hash``, which tell apart rows that aren't copies of each other."""
    return [documents["doc_id"].cast("long").alias("doc_id"), F.xxhash64(documents["text"].cast("binary")).alias("text_hash")]


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``fingerprint`` (a long) of every whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("fingerprint", pa.int64())])

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], schema=schema)

    return documents.select(*row_key(documents), F.col("text").cast("binary").alias("text")).mapInArrow(
        computed, "doc_id long, text_hash long, fingerprint long"
    )


def ball(width: int, radius: int) -> list[int]:
    """The numbers of ``width`` bits with at most ``radius`` ones."""
    return [sum(1 << b for b in own) for r in range(radius + 1) for own in combinations(range(width), r)]


def close_pairs(distinct: DataFrame, count: int, distance: int, crowded: int = 2048) -> DataFrame:
    """Links (``a``, ``b``) that connect every two fingerprints at most
    ``distance`` bits apart. ``distinct`` holds ``count`` distinct longs, ``f``.

    With r = distance // segments, two such fingerprints differ by at most r
    bits in one of the first (distance % segments + 1) segments or by at most
    r - 1 in one of the others. There are as many segments as give each value
    of a segment about one fingerprint. Both sides of the comparison name the
    values within half of that reach: two values that are close enough have one
    in common, and no fingerprint needs more than about a hundred rows.

    A segment value with over ``crowded`` fingerprints isn't compared pair by
    pair. Whoever looks it up names all numbers within half the distance of
    itself instead. Two fingerprints are close exactly if they name a common
    number, and as few fingerprints can name one, linking them in a star is
    cheap. So a dense group of near copies makes no quadratic work. This needs
    an even ``distance``.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    segments = min(max(round(BITS / math.log2(max(count, 2))), 2), BITS // 8)
    radius, wide = divmod(distance, segments)
    tables, probes = [], []
    for s in range(segments):
        low, high = BITS * s // segments, BITS * (s + 1) // segments
        reach = radius if s <= wide else radius - 1
        if reach < 0:
            continue

        value = F.shiftrightunsigned("f", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        key = value + F.lit(s << 40)
        tables += [key.bitwiseXOR(F.lit(m)) for m in ball(high - low, reach // 2)]
        probes += [key.bitwiseXOR(F.lit(m)) for m in ball(high - low, reach - reach // 2)]
    table = distinct.select(F.explode(F.array(*tables)).alias("key"), F.col("f").alias("b"))
    lookups = distinct.select(F.explode(F.array(*probes)).alias("key"), F.col("f").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    hot = table.groupBy("key").count().filter(F.col("count") > crowded).select("key").checkpoint(eager=True)
    if hot.isEmpty():
        return lookups.join(table, "key").filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    pairs = lookups.join(table.join(hot, "key", "left_anti"), "key").filter((F.col("a") != F.col("b")) & near).select("a", "b")
    half = ball(BITS, distance // 2)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in half]
    crowd = lookups.join(hot, "key", "left_semi").select("a").distinct()
    named = crowd.select("a", F.explode(F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("a").bitwiseXOR(m))).alias("middle"))
    stars = named.groupBy("middle").agg(F.min("a").alias("b"), F.collect_set("a").alias("a")).filter(F.size("a") > 1)
    return pairs.unionByName(stars.select(F.explode("a").alias("a"), "b").filter("a != b")).distinct()


def drop_near_copies(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the
    smallest ``doc_id`` and then text hash. Rows without an id come last.

    Only rows of the same group replace each other, even if others share their id.
    """
    marked, component = components(documents, shingle, distance)
    # Equal keys have equal texts, so the smallest key of each fingerprint is enough to find the group's.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    smallest = marked.groupBy("fingerprint").agg(F.min(key).alias("key")).join(component, F.col("fingerprint") == F.col("f"))
    kept = smallest.groupBy("root").agg(F.min("key").alias("key")).select("key.doc_id", "key.text_hash")
    repeated = marked.groupBy("doc_id", "text_hash").count().filter("count > 1").select("doc_id", "text_hash")
    again = repeated.checkpoint(eager=True)

    def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        doc_id, text_hash = row_key(rows)
        return rows.join(keys, doc_id.eqNullSafe(keys["doc_id"]) & (text_hash == keys["text_hash"]), how)

    left = matching(documents, kept, "left_semi")
    if again.isEmpty():
        return left
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    once = matching(left, again, "left_semi").select(*row_key(left), row).dropDuplicates(["doc_id", "text_hash"]).select("row.*")
    return matching(left, again, "left_anti").unionByName(once)


def components(documents: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The ``fingerprints`` of all documents, and for each distinct one, ``f``,
    how many ``copies`` it has, the ``root`` that its group shares with no other
    and the group's smallest ``doc_id`` as ``component_id``."""
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint(eager=True)
    seen = Observation()
    first = (
        marked.groupBy(F.col("fingerprint").alias("f"))
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .checkpoint(eager=True)
    )
    roots = connect(close_pairs(first.select("f"), seen.get["rows"], distance))
    linked = first.join(roots, first["f"] == roots["node"]).select("f", "root", "first")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "root").select("f", "root", "smallest")
    component = first.join(moved, "f", "left").select(
        "f", "copies", F.coalesce("root", "f").alias("root"), F.coalesce("smallest", "first").alias("component_id")
    )
    return marked, component.checkpoint(eager=True)


def group_near_copies(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    of every document: the smallest ``doc_id`` that can be reached over links
    of at most ``distance`` differing bits.

    Equal fingerprints are linked through one row, so a group of copies costs
    no more than its members. Null and empty texts share the fingerprint 0 and
    are linked like any other. A null ``doc_id`` is never a component's id
    unless all its documents have none. Only ``doc_id`` and ``text`` are read.
    """
    marked, component = components(documents, shingle, distance)
    total = component.agg(F.sum("copies")).first()[0] or 0
    # Fewer than 1000 fingerprints can each hold over a thousandth of the documents.
    # They are broadcast, so no task gets all copies of a common text.
    common = F.broadcast(component.filter(F.col("copies") * 1000 > total))
    same = F.col("fingerprint") == F.col("f")
    rare = marked.join(common, same, "left_anti").join(component, same)
    return marked.join(common, same).unionByName(rare).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
