"""Rows and characters that must not get lost on the way."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tessera.functions.columns import parse_tags
from tessera.operators import cleaning, replication, retail
from tessera.plans import events, replication as jobs
from tessera.sources.files import write_csv
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "job,table",
    [(events.maintain_daily_metrics, "user_events"), (jobs.ingest_logins, "topic_messages"), (jobs.ingest_user_events, "topic_messages")],
)
def test_streams_read_a_table_stored_as_a_folder(spark, tmp_dir, job, table):
    root = f"{data_dir()}/sf0.001"
    spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    want, got = job(spark, root), job(spark, tmp_dir)
    assert want.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_times_beyond_the_year_9999(spark):
    df = spark.createDataFrame([('{"user":"a","event":"b","timestamp":1700000000000}',)], "payload string")
    found = replication.decode_activity_messages(df).select("accepted", F.col("event_time").cast("string")).first()
    assert found["accepted"] and found["event_time"].startswith("+55840")


def test_login_payloads(spark):
    rows = [('{"login":"a","balance":1.00499999999999}',), ('{"login":"a"} junk',), ('{"login":"a"',)]
    df = spark.createDataFrame(rows, "payload string").withColumn("msg_key", F.lit("1"))
    found = replication.decode_login_messages(df).select("accepted", F.col("balance").cast("string")).collect()
    assert [tuple(r) for r in found] == [(True, "1.00"), (False, None), (False, None)]


def test_tags(spark):
    rows = [('["a", "b"]',), ('["a"] junk',), ("[]",), ("x",), (None,), ('["a"',)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(parse_tags("t")).collect()] == [["a", "b"], None, [], None, None, None]


def test_surplus_columns_are_an_error(spark):
    with pytest.raises(ValueError):
        cleaning.conform_schema(spark.createDataFrame([(1, 2)], "a int, b int"), StructType().add("a", "int"))


def test_csv_keeps_white_space(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame([(" a ",)], "t string"), path)
    assert spark.read.option("header", True).csv(path).first()["t"] == " a "


def test_null_required_field_fails_even_in_an_incomplete_row(spark):
    sales = spark.read.parquet(f"{data_dir()}/sf0.001/retail_txns.parquet").limit(5)
    for c in ("transaction_id", "quantity", "total_spent", "price_per_unit"):
        sales = sales.withColumn(c, F.lit(None).cast(sales.schema[c].dataType))
    with pytest.raises(PySparkException, match="transaction_id"):
        retail.clean_sales(sales).select("category").collect()
