"""Object-store inventory: listings by prefix, total and per-prefix sizes,
readable sizes and existence checks, all over an inventory table of
``(object_key, size_bytes, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import format_size, object_key


def list_objects(inventory: DataFrame, prefix: str = "") -> DataFrame:
    """Keys and sizes under a plain-text, case-sensitive prefix.

    ``startswith`` is pushed to the Parquet scan as a string-prefix filter.
    """
    out = inventory.select("object_key", "size_bytes")
    return out.filter(F.col("object_key").startswith(prefix)) if prefix else out


def storage_size(inventory: DataFrame) -> DataFrame:
    """One row: object count, total bytes (0 when empty) and readable size."""
    return inventory.agg(
        F.count(F.lit(1)).alias("object_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    ).withColumn("total_size", format_size("total_bytes"))


def top_prefix(key: str = "object_key") -> F.Column:
    """Text before the first ``/``; empty for keys without one."""
    k = F.col(key)
    return F.when(F.instr(k, "/") > 0, F.substring_index(k, "/", 1)).otherwise(F.lit(""))


def storage_size_by_prefix(inventory: DataFrame) -> DataFrame:
    """Object count, bytes and readable size per top-level prefix."""
    return (
        inventory.groupBy(top_prefix().alias("top_prefix"))
        .agg(
            F.count(F.lit(1)).alias("object_count"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
        )
        .withColumn("total_size", format_size("total_bytes"))
        .orderBy("top_prefix")
    )


def format_sizes(inventory: DataFrame) -> DataFrame:
    """Readable size of every object."""
    return inventory.select("object_key", format_size("size_bytes").alias("size_text"))


def objects_exist(names: DataFrame, inventory: DataFrame, prefix: str, name_col: str = "file_name") -> DataFrame:
    """For each distinct name, its key under ``prefix`` and whether that key exists.

    Only inventory keys under the prefix are read (pushed prefix filter), and
    they are semi-joined to the wanted keys before the flagging join, so the
    preserved side is the small set of names.
    """
    wanted = names.select(name_col).distinct().withColumn("archive_key", object_key(prefix, F.col(name_col)))
    head = prefix.rstrip("/") + "/" if prefix.rstrip("/") else ""
    keys = inventory.select(F.col("object_key").alias("archive_key"))
    if head:
        keys = keys.filter(F.col("archive_key").startswith(head))
    found = keys.join(wanted.select("archive_key"), "archive_key", "left_semi").distinct()
    return wanted.join(found.withColumn("exists", F.lit(True)), "archive_key", "left").select(
        name_col, "archive_key", F.coalesce("exists", F.lit(False)).alias("exists")
    )


def storage_by_class(inventory: DataFrame) -> DataFrame:
    """Object count, bytes and readable size per storage class and top-level
    prefix, to see what each class holds."""
    return (
        inventory.groupBy("storage_class", top_prefix().alias("top_prefix"))
        .agg(
            F.count(F.lit(1)).alias("object_count"),
            F.sum("size_bytes").cast("long").alias("total_bytes"),
        )
        .withColumn("total_size", format_size("total_bytes"))
        .orderBy("storage_class", "top_prefix")
    )
