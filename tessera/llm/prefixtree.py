"""The tree of opening turns that conversations share.

Every distinct sequence of first turns is a node. The tree is built by van
Emde Boas recursion: all sequences are cut at half depth and each distinct cut
prefix gets a name. The upper halves form a tree, and the lower ones a forest
below each name. All of them are cut again at once, until only single turns are
left. So the number of steps grows with the logarithm of the longest
conversation. Then the totals of what hangs below each cut are grafted onto the
nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import checked_broadcast
from tessera.session import checkpoint_root

ID_RANGE = 1 << 16  # ids written together


def name_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as one row, ``conv_id`` and ``turns``: for each number of
    first turns from 0 on, their ``name`` and the last one's ``size``.

    Texts are reduced to digests before a conversation is gathered."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    own = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        own = own.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    gathered = own.filter(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")
    )
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("name", pa.binary()), ("size", pa.int64())])))])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.column(1).to_pylist():
                path, names = hashlib.sha256(), [{"name": b"", "size": 0}]
                for turn in own:
                    path.update(turn["digest"])
                    names.append({"name": path.digest()[:16], "size": turn["size"]})
                rows.append(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, schema[1].type)], schema=schema)

    return gathered.mapInArrow(named, "conv_id long, turns array<struct<name: binary, size: long>>")


def merged(pieces: DataFrame) -> DataFrame:
    """Equal pieces below the same cut as one, with the number and the smallest id of their conversations."""
    return pieces.groupBy("cuts", "depth", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def cut(pieces: DataFrame, half: int) -> DataFrame:
    """The upper and lower halves of all pieces. ``cuts`` names the cut prefixes
    that a piece hangs below, the nearest one last; ``depth`` is its first node's."""
    below = F.concat("cuts", F.array(F.get("turns", F.lit(half - 1))["name"]))
    upper = F.struct("cuts", "depth", F.slice("turns", 1, half).alias("turns"))
    lower = F.struct(below.alias("cuts"), (F.col("depth") + half).alias("depth"), F.slice("turns", half + 1, 1 << 30).alias("turns"))
    parts = F.when(F.size("turns") > half, F.array(upper, lower)).otherwise(F.array(upper))
    return merged(pieces.select("n_convs", "conv_id", F.explode(parts).alias("part")).select("n_convs", "conv_id", "part.*"))


def digest_ends(ended: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending ids of the conversations that end at each
    node (``name``, ``conv_id``), joined by commas.

    Ids are written out in ranges, so many tasks share a common ending, and the
    one that digests a node only passes over finished text."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    written = ended.groupBy("name", F.shiftright("conv_id", ID_RANGE.bit_length() - 1).alias("range")).agg(ids)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends"])
        for batch in batches:
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == name:
                    digest.update(b"," + text.encode())
                    continue
                if digest:
                    yield row()
                name, digest = own, hashlib.sha256(text.encode())
        if digest:
            yield row()

    ordered = written.repartition("name").sortWithinPartitions("name", "range")
    return ordered.select("name", "ids").mapInArrow(digested, "name binary, ends string")


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all first turns (``role``, ``text``) of ``turns``, ordered by ``turn``.

    Returns one row for each node, the empty beginning included: ``conv_id``
    (the smallest of the conversations that start with it), ``depth`` (number
    of turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without a child in its subtree, itself included), ``saved_tokens``
    (characters that its subtree stores once instead of once for each
    conversation) and ``ends_sha256`` (``digest_ends``).

    ``conversations`` adds conversations by ``conv_id`` that may have no turn.
    Null roles and texts count as empty, null turn numbers come first, and
    equal ones are ordered by a digest of their content. Rows without a
    ``conv_id`` belong to no conversation. Without any conversation there is no
    node.
    """
    checkpoint_root(turns.sparkSession)
    named = name_prefixes(turns, conversations).checkpoint(eager=True)
    whole = named.select(F.array().cast("array<binary>").alias("cuts"), F.lit(0).alias("depth"), "turns", F.lit(1).alias("n_convs"), "conv_id")
    pieces, grafts = merged(whole).checkpoint(eager=True), []
    half = 1 << ((named.agg(F.max(F.size("turns"))).first()[0] or 1) - 1).bit_length()
    while half := half // 2:
        pieces = cut(pieces, half).checkpoint(eager=True)
        path = F.transform("turns", lambda t: t["name"])
        upper = (F.size("turns") == half) & (F.col("depth") % (2 * half) == 0)
        grafts.append(pieces.filter(upper).select(F.element_at(path, -1).alias("cut"), path.alias("path")))

    node = F.struct("conv_id", "depth", "n_convs", F.get("turns", F.lit(0))["size"].alias("size"), F.get("cuts", F.size("cuts") - 1).alias("parent"), "cuts")
    nodes = pieces.select(F.get("turns", F.lit(0))["name"].alias("name"), node.alias("node"), F.lit(0).alias("child"))
    children = nodes.filter("node.parent is not null").select(F.col("node.parent").alias("name"), F.lit(1).alias("child"))
    counted = (
        nodes.unionByName(children, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.max("node").alias("node"), F.sum("child").alias("n_children"))
        .select(
            "name", "node", "n_children", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("node.n_convs") - 1) * F.col("node.size")).alias("saved_tokens"),
        )
        .checkpoint(eager=True)
    )
    totals = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    below = counted.select(F.explode("node.cuts").alias("cut"), "n_leaves", "saved_tokens").groupBy("cut").agg(*totals)
    rows = counted.unionByName(digest_ends(named.select(F.element_at("turns", -1)["name"].alias("name"), "conv_id")), allowMissingColumns=True)
    if grafts:
        grafted = reduce(DataFrame.unionByName, grafts).join(below, "cut").select(F.explode("path").alias("name"), "n_leaves", "saved_tokens")
        rows = rows.unionByName(grafted, allowMissingColumns=True)
    summed = rows.groupBy("name").agg(F.max("node").alias("node"), F.max("n_children").alias("n_children"), *totals, F.max("ends").alias("ends"))
    parents = checked_broadcast(counted.filter("n_children > 0").select(F.col("name").alias("parent"), F.col("node.conv_id").alias("parent_conv_id")))
    return (
        summed.withColumn("parent", F.col("node.parent"))
        .join(parents, "parent", "left")
        .select(
            "node.conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "node.n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
