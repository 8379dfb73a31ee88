"""Object inventory on hand-made keys (made up for the tests), including an
empty inventory, hidden names and folder markers."""

import datetime as dt

from tessera.operators import inventory as I

SCHEMA = "object_key string, size_bytes long, last_modified timestamp, storage_class string, etag string"
T = dt.datetime(2024, 1, 1)


def _inv(spark, keys):
    return spark.createDataFrame([(k, n, T, "STANDARD", "e") for k, n in keys], SCHEMA)


def test_empty_inventory_sizes(spark):
    empty = _inv(spark, [])
    assert tuple(I.storage_size(empty).first()) == (0, 0, "0 bytes")
    assert I.storage_size_by_prefix(empty).count() == 0


def test_prefixes_hidden_names_and_markers(spark):
    inv = _inv(spark, [("src1/a.csv", 10), ("src10/.hidden", 0), ("src1/", 0), ("_tmp/x", 2048), ("top.txt", 5)])
    assert {r[0] for r in I.list_objects(inv, "src1").collect()} == {"src1/a.csv", "src10/.hidden", "src1/"}
    assert I.list_objects(inv, "").count() == 5
    by_prefix = {r[0]: tuple(r[1:]) for r in I.storage_size_by_prefix(inv).collect()}
    assert by_prefix == {
        "src1": (2, 10, "10 bytes"), "src10": (1, 0, "0 bytes"), "_tmp": (1, 2048, "2.00 KB"), "": (1, 5, "5 bytes"),
    }


def test_objects_exist_joins_prefix_and_name_with_one_slash(spark):
    inv = _inv(spark, [("raw/landing/archive/a b.csv", 1), ("raw/landing/archive/B.csv", 1)])
    names = spark.createDataFrame([("a b.csv",), ("b.csv",), ("a b.csv",)], "file_name string")
    for prefix in ("raw/landing/archive", "raw/landing/archive/"):
        got = {r[0]: (r[1], r[2]) for r in I.objects_exist(names, inv, prefix).collect()}
        assert got == {"a b.csv": ("raw/landing/archive/a b.csv", True), "b.csv": ("raw/landing/archive/b.csv", False)}
