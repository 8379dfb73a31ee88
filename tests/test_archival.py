"""Dormant-user archival on hand-made documents (ids and emails are made up
for the tests)."""

import datetime as dt

from tessera.plans.archival import DOC_SCHEMA, read_archive, run_archive

AS_OF = "2024-04-01 00:00:00"


def _doc(i, user, when, reg, email="u@example.test"):
    info = None if reg is None and email is None else (email, reg)
    return (f"{i:024x}", user, "view", when, info)


def test_archive_rerun_changes_nothing_and_report_lists_ids(spark, tmp_dir):
    old, idle = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    docs = spark.createDataFrame(
        [
            _doc(1, 5, idle, old),
            _doc(2, 5, idle - dt.timedelta(days=1), old),
            _doc(3, 5, None, None, None),
            _doc(4, 6, dt.datetime(2024, 3, 18), old),
            _doc(5, 7, idle, dt.datetime(2024, 3, 2)),
            _doc(6, 8, idle, None),
            _doc(7, 9, idle - dt.timedelta(days=2), old),
            _doc(8, None, idle, old),
        ],
        DOC_SCHEMA,
    )
    report_path = run_archive(spark, docs, tmp_dir, AS_OF)
    first = sorted(r["_id"] for r in read_archive(spark, tmp_dir).collect())
    assert first == [f"{i:024x}" for i in (1, 2, 3, 7)]
    report = spark.read.json(report_path).collect()[0]
    assert (report["date"], report["archived_users_count"], report["archived_user_ids"]) == ("2024-04-01", 2, [5, 9])
    ids = sorted(r["user_id"] for r in spark.read.parquet(f"{report_path}-user-ids").collect())
    assert ids == [5, 9]

    assert run_archive(spark, docs, tmp_dir, AS_OF) == report_path
    assert sorted(r["_id"] for r in read_archive(spark, tmp_dir).collect()) == first
    assert spark.read.json(report_path).collect() == [report]


def test_report_is_written_when_nobody_qualifies(spark, tmp_dir):
    docs = spark.createDataFrame([_doc(1, 5, dt.datetime(2024, 3, 30), dt.datetime(2024, 1, 1))], DOC_SCHEMA)
    report_path = run_archive(spark, docs, tmp_dir, AS_OF)
    assert read_archive(spark, tmp_dir).count() == 0
    report = spark.read.json(report_path).collect()[0]
    assert (report["archived_users_count"], report["archived_user_ids"]) == (0, [])
