"""File sources and sinks: round trips, listings, day-partitioned appends and
dated reports. All values are made up for the tests."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.sources.files import (
    append_documents,
    append_sorted,
    prepare_table,
    read_csv,
    read_documents,
    write_csv,
    write_report,
)
from tessera.sources.listing import list_files, list_files_exact

DOCS = "_id string, user_id bigint, user_info struct<email:string,registration_date:timestamp>"


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_dir):
    rows = [(1, "zażółć, \"quoted\"", None), (2, "", 3.5), (3, "multi\nline", -1.25)]
    df = spark.createDataFrame(rows, "line_no int, opis string, kwota double")
    write_csv(df, f"{tmp_dir}/out")
    back = read_csv(spark, f"{tmp_dir}/out", "line_no int, opis string, kwota double", multiline=True)
    got = sorted(map(tuple, back.collect()))
    assert got[0][0] == 1 and got[0][1] == 'zażółć, "quoted"' and got[0][2] is None
    assert [r[0] for r in got] == [1, 2, 3] and got[2][2] == -1.25


def test_nested_documents_round_trip(spark, tmp_dir):
    docs = spark.createDataFrame(
        [("a" * 24, 5, ("u@example.test", dt.datetime(2024, 1, 2, 3, 4, 5))), ("b" * 24, None, None)], DOCS
    )
    docs.write.json(f"{tmp_dir}/docs")
    back = read_documents(spark, f"{tmp_dir}/docs", DOCS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)


def test_list_files_gives_keys_and_sizes_under_a_prefix(spark, tmp_dir):
    files = {"src1/a.csv": b"12345", "src10/b.csv": b"1", "src2/c.csv": b"xy", "top.txt": b"abc"}
    for key, body in files.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/{key}") or tmp_dir, exist_ok=True)
        with open(f"{tmp_dir}/{key}", "wb") as f:
            f.write(body)
    listed = {r["object_key"]: r["size_bytes"] for r in list_files(spark, tmp_dir).collect()}
    assert listed == {k: len(v) for k, v in files.items()}
    under = {r["object_key"] for r in list_files(spark, tmp_dir, "src1").collect()}
    assert under == {"src1/a.csv", "src10/b.csv"}


def test_append_sorted_partitions_by_day_and_sorts_files(spark, tmp_dir):
    t0 = dt.datetime(2024, 1, 1, 23, 0)
    rows = [(i % 3, t0 + dt.timedelta(minutes=37 * i)) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp").repartition(4)
    append_sorted(df, f"{tmp_dir}/t", "event_time")
    append_sorted(df.limit(5), f"{tmp_dir}/t", "event_time")
    back = spark.read.parquet(f"{tmp_dir}/t")
    assert back.count() == 45
    assert back.filter(F.to_date("event_time") != F.col("event_day")).count() == 0
    for folder, _, names in os.walk(f"{tmp_dir}/t"):
        for name in names:
            if name.endswith(".parquet"):
                times = pq.read_table(os.path.join(folder, name)).column("event_time").to_pylist()
                assert times == sorted(times)


def test_report_replaces_the_days_report(spark, tmp_dir):
    first = spark.createDataFrame([("2024-04-01", 2)], "date string, n long")
    second = spark.createDataFrame([("2024-04-01", 3)], "date string, n long")
    path = write_report(first, tmp_dir, dt.date(2024, 4, 1))
    assert write_report(second, tmp_dir, dt.date(2024, 4, 1)) == path
    assert [tuple(r) for r in spark.read.json(path).collect()] == [("2024-04-01", 3)]


def test_prepare_table_creates_keeps_replaces_and_empties(spark, tmp_dir):
    name = f"prepared_{os.path.basename(tmp_dir).replace('-', '_')}"
    schema = "id long, sent_to_kafka boolean"
    prepare_table(spark, name, schema, "create", f"{tmp_dir}/t")
    spark.createDataFrame([(1, True), (2, False)], schema).write.insertInto(name)
    prepare_table(spark, name, schema, "create", f"{tmp_dir}/t")
    assert spark.table(name).count() == 2
    prepare_table(spark, name, schema, "truncate")
    assert spark.table(name).count() == 0
    spark.createDataFrame([(3, True)], schema).write.insertInto(name)
    prepare_table(spark, name, "id long, sent_to_kafka boolean, note string", "replace", f"{tmp_dir}/t2")
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["id", "sent_to_kafka", "note"]
    try:
        prepare_table(spark, name, schema, "drop")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown mode accepted")
    spark.sql(f"DROP TABLE {name}")


def test_documents_append_and_read_with_options(spark, tmp_dir):
    docs = spark.createDataFrame([("a" * 24, 1, ("u@example.test", dt.datetime(2024, 1, 1)))], DOCS)
    append_documents(docs, f"{tmp_dir}/col", "json", {"compression": "gzip"})
    append_documents(docs, f"{tmp_dir}/col", "json", {"compression": "gzip"})
    back = read_documents(spark, f"{tmp_dir}/col", DOCS, "json", {"mode": "FAILFAST"})
    assert back.count() == 2 and back.first()["user_info"]["email"] == "u@example.test"


def test_exact_listing_counts_empty_and_hidden_files(spark, tmp_dir):
    files = {"src1/a.csv": b"12345", "src1/_tmp/x": b"", "src1/.hidden": b"ab", "src2/deep/er/c": b"c", "top.txt": b""}
    for key, body in files.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/{key}") or tmp_dir, exist_ok=True)
        with open(f"{tmp_dir}/{key}", "wb") as f:
            f.write(body)
    exact = {r["object_key"]: r["size_bytes"] for r in list_files_exact(spark, tmp_dir).collect()}
    assert exact == {k: len(v) for k, v in files.items()}
    assert {r["object_key"] for r in list_files_exact(spark, tmp_dir, "src1").collect()} == {
        "src1/a.csv", "src1/_tmp/x", "src1/.hidden"
    }
    skipped = {r["object_key"] for r in list_files(spark, tmp_dir).collect()}
    assert skipped < set(exact)
