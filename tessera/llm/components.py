"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _hang(links: DataFrame, smaller_too: bool) -> DataFrame:
    """One step: link the neighbours of each node to the smallest of them and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if not smaller_too else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if smaller_too:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a != b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    of ``links`` (longs ``a`` and ``b``).

    Alternately links the larger and the smaller neighbours of each node to
    the smallest, which halves the longest path or better, until every node
    hangs on its root. Each round is stored in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    mark = None
    links = links.filter("a != b").select("a", "b")
    while True:
        seen = Observation()
        links = (
            _hang(_hang(links, False), True)
            .observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark"))
            .checkpoint(eager=True)
        )
        before, mark = mark, (seen.get["n"], seen.get["mark"])
        if mark == before or not mark[0]:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
