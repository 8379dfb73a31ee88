"""What users do over time: visits, and how likely they are to stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import timestamp_literal

DAY = 86_400_000_000  # microseconds
PERIOD = 14  # days that the forecast looks ahead
PERIODS = 4  # that it looks back


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: runs of events without a break of more than ``gap_minutes``.

    Events in the same slot of that length belong to the same visit, so they
    are added up per slot first. What is then put in order grows with the time
    a user was active, not with their events, and a busy user fits in one task.
    Rows without a time are a visit of their own.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap_minutes * 60_000_000))
    slots = events.groupBy("user_id", slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("actions"), F.sum("point_spent").alias("spent"),
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = slots.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("actions").alias("actions"), F.sum("spent").alias("total_spent"),
    ).drop("visit")


def idle_rates(lessons: list[tuple[int, int, int, int]]) -> list[tuple[int, int, float]]:
    """The share of users who stayed away, for every pair of active days in the
    last period and in the one before, from the counts (last, before, users,
    idle users). Pairs seen rarely lean on the users with the same last period,
    and those on all users."""

    def share(chosen: list[tuple[int, int, int, int]], expected: float, weight: int) -> float:
        return (sum(c[3] for c in chosen) + weight * expected) / (sum(c[2] for c in chosen) + weight)

    overall = share(lessons, 0.5, 2)
    rates = []
    for last in range(PERIOD + 1):
        alike = [c for c in lessons if c[0] == last]
        of_last = share(alike, overall, 5)
        rates += [(last, before, share([c for c in alike if c[1] == before], of_last, 20)) for before in range(PERIOD + 1)]
    return rates


def dormancy_forecast(events: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """For each user with an event before ``as_of``: their latest one, and how
    likely they are to have none in the 14 days from then on.

    A user's active days of the last eight weeks are one number, a bit a day, so
    one pass over the events gives both what to learn from and what to judge.
    The rates are learned from how users went on after each of the last two
    periods, given their active days in the two periods before it.
    """
    now = timestamp_literal(as_of)
    age = F.unix_micros(now) - F.unix_micros("event_time") - 1
    day = F.floor(age / F.lit(DAY))
    known = events.filter((F.col("event_time") < now) & F.col("user_id").isNotNull())
    bit = F.when(day < PERIOD * PERIODS, F.call_function("shiftleft", F.lit(1).cast("long"), day.cast("int"))).otherwise(F.lit(0).cast("long"))
    users = known.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_time"), F.max(day).alias("oldest"), F.bit_or(bit).alias("days")
    )

    def active(period: int):
        """Active days in a period, counted back from ``as_of``."""
        mask = ((1 << PERIOD) - 1) << (PERIOD * period)
        return F.bit_count(F.col("days").bitwiseAND(F.lit(mask).cast("long"))).cast("int")

    past = [
        F.struct(active(p + 1).alias("last"), active(p + 2).alias("before"), (active(p) == 0).alias("idle"), (F.col("oldest") >= PERIOD * (p + 1)).alias("known"))
        for p in range(PERIODS - 2)
    ]
    lessons = users.select(F.inline(F.array(*past))).filter("known").groupBy("last", "before")
    counts = lessons.agg(F.count(F.lit(1)), F.count_if("idle")).collect()  # at most one row for each pair of numbers up to 14
    rates = events.sparkSession.createDataFrame(idle_rates([tuple(c) for c in counts]), "last int, before int, idle_probability double")
    judged = users.select("user_id", "last_event_time", active(0).alias("last"), active(1).alias("before"))
    return judged.join(F.broadcast(rates), ["last", "before"]).select("user_id", "last_event_time", "idle_probability")
