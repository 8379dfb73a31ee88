"""Object inventory jobs over the bucket inventory table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import inventory as I
from tessera.session import use_utc
from tessera.sources.tables import read_table

LIST_PREFIX = "src1"
ARCHIVE_PREFIX = "raw/landing/archive"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bucket_objects")


def list_objects(spark: SparkSession, root: str, prefix: str = LIST_PREFIX) -> DataFrame:
    return I.list_objects(_objects(spark, root), prefix)


def storage_size(spark: SparkSession, root: str) -> DataFrame:
    return I.storage_size(_objects(spark, root))


def storage_size_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return I.storage_size_by_prefix(_objects(spark, root))


def bytes_by_storage_class(spark: SparkSession, root: str) -> DataFrame:
    return I.storage_by_class(_objects(spark, root))


def format_sizes(spark: SparkSession, root: str) -> DataFrame:
    return I.format_sizes(_objects(spark, root))


def objects_exist(spark: SparkSession, root: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    names = read_table(spark, root, "inbox_rows").select("file_name")
    return I.objects_exist(names, _objects(spark, root), prefix)


_SIZE_TEXT = """
CASE WHEN {n} < 1024 THEN CAST({n} AS VARCHAR) || ' bytes'
     WHEN {n} < 1048576 THEN printf('%.2f', round_even(CAST({n} AS DECIMAL(38,10)) / 1024, 2)) || ' KB'
     WHEN {n} < 1073741824 THEN printf('%.2f', round_even(CAST({n} AS DECIMAL(38,12)) / 1048576, 2)) || ' MB'
     ELSE printf('%.2f', round_even(CAST({n} AS DECIMAL(38,12)) / 1073741824, 2)) || ' GB' END
"""

LIST_OBJECTS_SQL = "SELECT object_key, size_bytes FROM bucket_objects WHERE starts_with(object_key, 'src1')"
FORMAT_SIZES_SQL = "SELECT object_key, " + _SIZE_TEXT.format(n="size_bytes") + " AS size_text FROM bucket_objects"
STORAGE_SIZE_SQL = (
    "SELECT object_count, total_bytes, " + _SIZE_TEXT.format(n="total_bytes") + " AS total_size FROM ("
    "SELECT COUNT(*) AS object_count, CAST(COALESCE(SUM(size_bytes), 0) AS BIGINT) AS total_bytes FROM bucket_objects)"
)
STORAGE_SIZE_BY_PREFIX_SQL = (
    "SELECT top_prefix, object_count, total_bytes, " + _SIZE_TEXT.format(n="total_bytes") + " AS total_size FROM ("
    "SELECT CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) ELSE '' END AS top_prefix, "
    "COUNT(*) AS object_count, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes FROM bucket_objects GROUP BY 1)"
)
OBJECTS_EXIST_SQL = """
SELECT n.file_name, 'raw/landing/archive/' || n.file_name AS archive_key,
       EXISTS (SELECT 1 FROM bucket_objects b WHERE b.object_key = 'raw/landing/archive/' || n.file_name) AS "exists"
FROM (SELECT DISTINCT file_name FROM inbox_rows) n
"""
BYTES_BY_STORAGE_CLASS_SQL = (
    "SELECT storage_class, top_prefix, object_count, total_bytes, " + _SIZE_TEXT.format(n="total_bytes")
    + " AS total_size FROM (SELECT storage_class, "
    "CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) ELSE '' END AS top_prefix, "
    "COUNT(*) AS object_count, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes FROM bucket_objects GROUP BY 1, 2) "
    "ORDER BY 1, 2"
)
