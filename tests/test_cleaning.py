"""Generic cleaning steps on hand-made rows, including nulls, blanks and NaN."""

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.operators.cleaning import (
    blank_to_null,
    conform_schema,
    fill_blank,
    filter_above,
    filter_has_details,
    normalize_columns,
)


def test_normalize_columns_strips_spaces_and_lowercases(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Transaction ID` long, `Price Per Unit ` long, `customerId` long")
    assert normalize_columns(df).columns == ["transaction_id", "price_per_unit", "customerid"]


def test_conform_schema_casts_by_position_and_fails_on_missing_required(spark):
    schema = StructType([StructField("name", StringType()), StructField("price", DoubleType())])
    df = spark.createDataFrame([("a", "1.5"), ("b", None)], "x string, y string")
    assert [tuple(r) for r in conform_schema(df, schema).collect()] == [("a", 1.5), ("b", None)]
    with pytest.raises(Exception, match="price"):
        conform_schema(df, schema, required=["price"]).collect()


def test_blank_values(spark):
    df = spark.createDataFrame([("", "x"), (" ", ""), (None, None), ("t", "a")], "text string, author string")
    out = df.transform(lambda d: blank_to_null(d, ["text"])).transform(lambda d: fill_blank(d, "author"))
    assert [tuple(r) for r in out.collect()] == [(None, "x"), (" ", "Unknown"), (None, "Unknown"), ("t", "a")]


def test_filter_has_details_needs_a_key_and_one_detail(spark):
    df = spark.createDataFrame(
        [("k1", "", None, "bio"), ("k2", "", "", None), ("", "d", "p", "b"), (None, "d", None, None)],
        "key string, a string, b string, c string",
    )
    assert [r["key"] for r in filter_has_details(df, "key", ["a", "b", "c"]).collect()] == ["k1"]


def test_filter_above_drops_null_nan_and_the_threshold_itself(spark):
    df = spark.createDataFrame([(100.0,), (100.01,), (None,), (float("nan"),), (-5.0,), (1e9,)], "kwota double")
    assert sorted(r[0] for r in filter_above(df, "kwota", 100).collect()) == [100.01, 1e9]
