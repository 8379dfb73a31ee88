"""Event metrics: retention boundaries, state merging and expiry."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from tessera.operators import metrics as M
from tessera.streaming.metrics import event_stream, maintain_daily_metrics, serve_daily_metrics, serve_retention
from tests.conftest import data_dir, duck

SCHEMA = "user_id long, event_type string, point_spent long, event_time timestamp"


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_retention_day_boundaries(spark):
    rows = [
        (1, "view", 0, ts("2024-01-01 09:00")), (1, "view", 0, ts("2024-01-01 18:00")),
        (2, "view", 0, ts("2024-01-01 23:59")), (2, "view", 0, ts("2024-01-02 00:01")),
        (3, "view", 0, ts("2024-01-01 00:00")), (3, "view", 0, ts("2024-01-08 23:59")),
        (4, "view", 0, ts("2024-01-01 12:00")), (4, "view", 0, ts("2024-01-09 00:00")),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert M.retention(df).collect()[0] == (4, 2, 50.0)
    cohorts = M.retention_by_cohort(df).collect()
    assert [(r[1], r[2]) for r in cohorts] == [(4, 2)]


def test_retention_of_empty_input_is_one_row(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert M.retention(df).collect()[0] == (0, 0, None)


def test_states_merge_across_batches_equals_one_pass(spark):
    ids = [0, 1, 32768, 32769, 4294967295, 1999999, 1]
    rows = [(u, "buy", 4294967295 if u == 1 else 3, ts("2024-01-05 10:00")) for u in ids]
    rows += [(7, "buy", 3, ts("2024-01-05 11:00")), (7, "buy", 4, ts("2024-01-05 12:00"))]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = M.daily_metrics(df).collect()
    parts = [df.filter(F.col("user_id") % 3 == k) for k in range(3)]
    states = M.daily_metric_states(parts[0])
    for p in parts[1:]:
        states = states.unionByName(M.daily_metric_states(p))
    # A replayed batch adds the same bits again; the distinct count is unchanged.
    merged = M.merge_daily_metrics(states).collect()
    assert merged == whole
    r = whole[0]
    assert r["unique_users"] == 7 and r["total_actions"] == 9
    assert r["total_spent"] == 2 * 4294967295 + 5 * 3 + (3 + 4)


def test_expiry_removes_rows_exactly_at_deadline(spark):
    rows = [(1, "v", 0, ts("2024-02-14 00:00")), (2, "v", 0, ts("2024-02-14 00:00:01"))]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = M.expire_rows(df, "event_time", 30, "2024-03-15 00:00:00").collect()
    assert [r["user_id"] for r in kept] == [2]


def test_duplicate_audit_counts_null_and_nan_rows_as_equal(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (2, "a", 1.0)], "a long, b string, c double")
    assert M.duplicate_audit(df).collect()[0] == (3, 2, 1)


def test_approx_daily_users_within_five_percent_of_exact(spark):
    root = f"{data_dir()}/sf0.01"
    events = spark.read.parquet(f"{root}/user_events.parquet")
    approx = {(r[0], r[1]): r[2] for r in M.approx_daily_users(events).collect()}
    exact = dict(
        ((d, t), n)
        for d, t, n in duck(root)
        .execute("SELECT CAST(event_time AS DATE), event_type, COUNT(DISTINCT user_id) FROM user_events GROUP BY 1, 2")
        .fetchall()
    )
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_states_of_sparse_ids_are_small_and_exact(spark, tmp_dir):
    r = random.Random(0)
    ids = [r.getrandbits(64) - (1 << 63) for _ in range(30_000)] + [-(1 << 63), (1 << 63) - 1, -1, 63, 64, None]
    events = spark.createDataFrame([(u, "view", 1, ts("2024-01-05 10:00")) for u in ids], SCHEMA)
    M.daily_metric_states(events).coalesce(1).write.parquet(f"{tmp_dir}/states")
    assert M.merge_daily_metrics(spark.read.parquet(f"{tmp_dir}/states")).collect()[0][2] == len(set(ids)) - 1
    size = sum(os.path.getsize(f"{tmp_dir}/states/{f}") for f in os.listdir(f"{tmp_dir}/states"))
    assert size < 14 * len(ids)


def test_funnel_is_the_same_with_users_dealt_out(spark, monkeypatch):
    events = spark.read.parquet(f"{data_dir()}/sf0.001/user_events.parquet")
    want = sorted(M.purchase_funnel(events).collect())
    monkeypatch.setattr(M, "measured", lambda users: (users, False))
    assert want and sorted(M.purchase_funnel(events).collect()) == want
