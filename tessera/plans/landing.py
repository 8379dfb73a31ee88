"""Landing-file jobs over the landed CSV rows (batch views of the inbox)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import landing as L
from tessera.session import use_utc
from tessera.sources.tables import read_table

THRESHOLD = 100


def _rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "inbox_rows")


def filter_amounts(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    rows = _rows(spark, root).select("file_name", "file_time", "line_no", "kwota")
    return L.filter_amounts(rows, threshold)


def landing_file_summary(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    return L.landing_file_summary(_rows(spark, root), threshold)


def landing_version_history(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every landed CSV version and whether its object currently holds it."""
    return L.version_history(_rows(spark, root), threshold)


def landing_rejected_rows(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Landed rows the landing job does not publish, with the reason."""
    return L.rejected_rows(_rows(spark, root), threshold)


_AMOUNT = "CASE WHEN regexp_full_match(trim(kwota), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(kwota) AS DOUBLE) END"
_OUTPUT_KEY = (
    "CASE WHEN regexp_matches(file_name, '^.+\\.[^./]+$') "
    "THEN 'new_csv_analise/' || regexp_replace(file_name, '^(.+)(\\.[^./]+)$', '\\1_with_filter\\2') "
    "ELSE 'new_csv_analise/' || file_name || '_with_filter' END"
)

FILTER_AMOUNTS_SQL = f"""
SELECT file_name, file_time, line_no, {_AMOUNT} AS kwota FROM inbox_rows WHERE {_AMOUNT} > 100
"""
LANDING_FILE_SUMMARY_SQL = f"""
SELECT file_name, file_time, {_OUTPUT_KEY} AS output_key, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE {_AMOUNT} > 100) AS rows_published
FROM inbox_rows WHERE lower(file_name) LIKE '%.csv'
GROUP BY file_name, file_time
"""
LANDING_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT file_name, file_time, line_no, kwota,
         CASE WHEN NOT lower(file_name) LIKE '%.csv' THEN 'not_csv'
              WHEN ({_AMOUNT}) IS NULL THEN 'no_amount'
              WHEN ({_AMOUNT}) <= 100 THEN 'not_above_threshold' END AS reason
  FROM inbox_rows)
WHERE reason IS NOT NULL
"""
LANDING_VERSION_HISTORY_SQL = "WITH summary AS (" + LANDING_FILE_SUMMARY_SQL + """)
SELECT file_name, file_time, output_key, rows_in, rows_published,
       file_time = MAX(file_time) OVER (PARTITION BY output_key) AS is_current
FROM summary
"""
