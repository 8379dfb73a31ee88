"""Following "next" links through stored pages.

Each page has at most one next link, so the pages form a functional graph.
Reachability from the seeds is computed by pointer doubling: after round k
the table holds every page within ``2**k`` hops of each seed, and the jump
table maps each page to the page ``2**k`` hops ahead. Round k shifts every
reached page by ``2**k`` hops and keeps the smallest hop count per
(seed, page). A cycle only re-finds pages already reached, so the rounds stop
as soon as one adds nothing: about ``log2`` of the longest chain, instead of
one join per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def follow_links(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed_url, url, hops)`` for every page reachable from each seed.

    ``edges`` holds ``(url, next_url)`` with usable targets only; ``seeds``
    holds ``seed_url``. Each round's tables are checkpointed to the shared
    checkpoint folder, so lineage stays short and a lost executor recomputes
    one round only.
    """
    checkpoint_root(edges.sparkSession)
    jump = edges.select(F.col("url").alias("src"), F.col("next_url").alias("dst")).checkpoint()
    reached = seeds.select(
        "seed_url", F.col("seed_url").alias("url"), F.lit(0).alias("hops")
    ).distinct().checkpoint()
    size = reached.count()
    step = 1
    while True:
        shifted = reached.join(jump, reached["url"] == jump["src"]).select(
            "seed_url", F.col("dst").alias("url"), (F.col("hops") + F.lit(step)).alias("hops")
        )
        merged = (
            reached.unionByName(shifted)
            .groupBy("seed_url", "url")
            .agg(F.min("hops").cast("int").alias("hops"))
            .checkpoint()
        )
        new_size = merged.count()
        if new_size == size:
            return merged
        reached, size = merged, new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst")
        ).checkpoint()
        step *= 2
