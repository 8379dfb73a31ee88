"""Keyed updates and surrogate ids."""

import contextlib
import glob
import io

from tessera.operators.joins import checked_broadcast


def test_checked_broadcast_respects_row_and_byte_bounds(spark):
    small = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, v string")
    big = spark.range(1000).withColumnRenamed("id", "k")

    def broadcasts(side):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            big.join(side, "k").explain()
        return "BroadcastHashJoin" in out.getvalue() and "SortMergeJoin" not in out.getvalue()

    # Only the hint decides here: the planner's own size-based broadcast is off.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert broadcasts(checked_broadcast(small))
        assert not broadcasts(checked_broadcast(small, max_rows=49))
        assert not broadcasts(checked_broadcast(small, max_bytes=1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
