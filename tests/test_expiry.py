"""Expiry of stored tables: which rows stay, and that files of kept days aren't touched."""

import datetime as dt
import os

import pytest

from tessera.operators import metrics as M
from tessera.sources import expiry
from tessera.sources.files import append_sorted

SCHEMA = "user_id long, event_type string, point_spent long, event_time timestamp"


def stored(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def events(spark, hours):
    start = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(h, "view", 1, start + dt.timedelta(hours=h)) for h in hours], SCHEMA)


def test_expiry_leaves_the_files_of_kept_days(spark, tmp_dir):
    table, away, deadline = f"{tmp_dir}/t", f"{tmp_dir}/away", dt.datetime(2024, 3, 4, 12)
    append_sorted(events(spark, range(200)), table, "event_time")
    before = stored(table)
    assert expiry.expire_days(spark, table, away, "event_day", deadline, "event_time") == ["2024-03-01", "2024-03-02", "2024-03-03"]
    want = M.expire_rows(events(spark, range(200)), "event_time", 30, deadline + dt.timedelta(days=30)).collect()
    rows = lambda: sorted(map(tuple, spark.read.parquet(table).drop("event_day").collect()))
    assert rows() == sorted(map(tuple, want)) and len(want) == 115
    after = stored(table)
    kept = {f: t for f, t in before.items() if f.split("event_day=")[1][:10] > "2024-03-04"}
    assert kept and kept.items() <= after.items() and {f.split("event_day=")[1][:10] for f in after.keys() - kept.keys()} == {"2024-03-04"}
    assert expiry.expire_days(spark, table, away, "event_day", deadline, "event_time") == [] and stored(table) == after
    # Late rows of expired days go at the next expiry, and nothing that expired is lost.
    append_sorted(events(spark, range(90)), table, "event_time")
    expiry.expire_days(spark, table, away, "event_day", deadline, "event_time")
    assert rows() == sorted([*map(tuple, want), *[tuple(r) for r in events(spark, range(85, 90)).collect()]])


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stopped_expiry_goes_on(spark, tmp_dir, monkeypatch, stop_at):
    table, away, deadline = f"{tmp_dir}/t", f"{tmp_dir}/away", dt.datetime(2024, 3, 2, 5)
    append_sorted(events(spark, range(72)), table, "event_time")
    checks, seen = expiry.path_exists, []

    def stopping(session, path):
        seen.append(path)
        if len(seen) > stop_at:
            raise RuntimeError("stopped")
        return checks(session, path)

    with monkeypatch.context() as m:
        m.setattr(expiry, "path_exists", stopping)
        try:
            expiry.expire_days(spark, table, away, "event_day", deadline, "event_time")
        except RuntimeError:
            pass
    append_sorted(events(spark, [40]), table, "event_time")  # rows arrive before the next try
    expiry.expire_days(spark, table, away, "event_day", deadline, "event_time")
    assert sorted(r["user_id"] for r in spark.read.parquet(table).collect()) == sorted([*range(30, 72), 40])
