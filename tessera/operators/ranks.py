"""Exact places in an order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def cut_values(values: DataFrame, parts: int) -> dict[str, list[float]]:
    """For each ``measure``, the values that cut its rows into ``parts`` equal
    parts: with n rows, those at the places k * n / ``parts``, rounded up, in
    ascending order of ``value`` (NaN last).

    Equal values are counted first. The rest is cut into ranges, and each range
    starts from the counts of those before it.
    """
    checkpoint_root(values.sparkSession)
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange("measure", "value").withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    of_measure = Window.partitionBy("measure")
    earlier = of_measure.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("measure", "_range").agg(F.sum("n").alias("size")).select(
        "measure", "_range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(of_measure).alias("total")
    )
    inside = Window.partitionBy("measure", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumn("_upto", F.sum("n").over(inside)).join(F.broadcast(sizes), ["measure", "_range"])
    upto = F.col("before") + F.col("_upto")
    places = F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: F.ceil(k * F.col("total") / parts))
    here = F.size(F.filter(places, lambda p: (p <= upto) & (p > upto - F.col("n"))))
    found = placed.select("measure", "value", here.alias("times")).filter("times > 0").orderBy("measure", "value").collect()
    cuts: dict[str, list[float]] = {}
    for row in found:  # fewer than ``parts`` for each measure
        cuts.setdefault(row["measure"], []).extend([row["value"]] * row["times"])
    return cuts
