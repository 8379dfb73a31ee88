"""Expiry of stored tables with one folder per day.

Expired days are moved out of the table as they are, so an expiry costs the
number of days and not their rows. Only the day that the deadline cuts is
written anew. Nothing is deleted: what expired lies in a folder of its own,
for the store's own rules to remove.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import count

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.functions import timestamp_literal
from tessera.sources.tables import path_exists


def expire_days(
    spark: SparkSession, path: str, expired: str, day_col: str, deadline: dt.datetime, time_col: str | None = None
) -> list[str]:
    """Move the rows at or before ``deadline`` (UTC) from the table at ``path``,
    partitioned by ``day_col``, to the folder ``expired``. Returns the days
    moved as a whole.

    With a ``time_col``, the deadline's own day is cut: its later rows are
    stored again. Without one, a day expires if it starts at the deadline or
    before. An expiry that stopped goes on when it is called again with the same
    arguments, and one more changes nothing.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        fs.mkdirs(hadoop(target).getParent())
        if not fs.rename(hadoop(source), hadoop(target)):
            raise IOError(f"could not move {source} to {target}")

    def put_away(source: str, day: str) -> None:
        """Move a day's folder beside those of earlier expiries."""
        places = (f"{expired}/{day_col}={day}/{n}" for n in count())
        move(source, next(p for p in places if not path_exists(spark, p)))

    def cut(day: str) -> None:
        stored, work = f"{path}/{day_col}={day}", f"{expired}/cutting/{day}"
        kept, old = f"{work}/kept", f"{work}/old"
        if not path_exists(spark, old):  # else the last expiry stopped behind this step
            if not path_exists(spark, stored):
                return
            rows, later = spark.read.parquet(stored), F.col(time_col) > timestamp_literal(deadline)
            if rows.filter(~later).isEmpty():
                return
            rows.filter(later).sortWithinPartitions(time_col).write.mode("overwrite").parquet(kept)
            move(stored, old)
        for file in fs.listStatus(hadoop(kept)):
            if not file.getPath().getName().startswith(("_", ".")):
                move(file.getPath().toString(), f"{stored}/{file.getPath().getName()}")
        put_away(old, day)

    if time_col:
        cut(str(deadline.date()))
    names = [s.getPath().getName() for s in fs.listStatus(hadoop(path)) if s.isDirectory()]
    days = [n.split("=", 1)[1] for n in names if re.fullmatch(rf"{re.escape(day_col)}=\d{{4}}-\d\d-\d\d", n)]
    last = deadline.date() - dt.timedelta(days=1) if time_col else deadline.date()
    over = sorted(d for d in days if d <= str(last))
    for day in over:
        put_away(f"{path}/{day_col}={day}", day)
    return over
