"""Visits and the dormancy forecast. The events are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.habits import dormancy_forecast, user_sessions
from tests.conftest import data_dir

SCHEMA = "user_id long, event_time timestamp, point_spent long"
NOW = dt.datetime(2024, 3, 16)


def test_sessions_break_after_more_than_the_gap(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    minutes = [0, 30, 60, 90, 120, 120, 60]  # never over half an hour to the next
    rows = [(1, start + dt.timedelta(minutes=m), 2**40) for m in minutes]
    rows += [(1, start + dt.timedelta(minutes=150, microseconds=1), 1), (2, start, None), (2, None, 5)]
    found = {(r["user_id"], r["session_start"]): tuple(r)[2:] for r in user_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        (1, start): (start + dt.timedelta(minutes=120), 7, 7 * 2**40),
        (1, rows[7][1]): (rows[7][1], 1, 1),
        (2, start): (start, 1, None),
        (2, None): (None, 1, 5),
    }


def test_visits_are_put_in_order_without_the_slot(spark):
    plan = user_sessions(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "AS first#" in plan and "AS slot#" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_one_guess_for_everyone(spark, scale):
    events = spark.read.parquet(f"{data_dir()}/{scale}/user_events.parquet")
    forecast = dormancy_forecast(events, NOW)
    ahead = (F.col("event_time") >= F.lit(NOW)) & (F.col("event_time") < F.lit(NOW + dt.timedelta(days=14)))
    back = events.filter(ahead).select("user_id").distinct().withColumn("outcome", F.lit(0))
    judged = forecast.join(back, "user_id", "left").select("idle_probability", F.coalesce("outcome", F.lit(1)).alias("outcome"))
    n, error, s = judged.agg(F.count("*"), F.avg((F.col("idle_probability") - F.col("outcome")) ** 2), F.avg("outcome")).first()
    assert n == events.filter(F.col("event_time") < F.lit(NOW)).select("user_id").distinct().count()
    assert error <= 0.75 * s * (1 - s)


def test_forecast_knows_nothing_of_later_events(spark):
    r = random.Random(3)
    rows = [(r.randrange(50), NOW - dt.timedelta(hours=r.randrange(-500, 2000)), 0) for _ in range(600)]
    rows += [(99, NOW, 0), (98, NOW - dt.timedelta(microseconds=1), 0), (98, NOW - dt.timedelta(days=4000), 0)]

    def forecast(chosen):
        return sorted(map(tuple, dormancy_forecast(spark.createDataFrame(chosen, SCHEMA), NOW).collect()))

    found = forecast(rows)
    assert found == forecast([x for x in rows if x[1] < NOW])
    assert {u for u, _, _ in found} == {u for u, t, _ in rows if t < NOW} and all(0 <= p <= 1 for _, _, p in found)
    assert forecast([(1, NOW - dt.timedelta(hours=1), 0)])[0][2] == 0.5
    assert dormancy_forecast(spark.createDataFrame([], SCHEMA), NOW).count() == 0
