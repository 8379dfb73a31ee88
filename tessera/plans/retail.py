"""Retail jobs: the clean sales table and its spend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.operators import retail as R
from tessera.operators.cleaning import conform_schema, normalize_columns
from tessera.operators.metrics import duplicate_audit
from tessera.session import checkpoint_root, scratch_path, use_utc
from tessera.sources.files import read_csv
from tessera.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "retail_txns")


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return R.repair_numbers(_raw(spark, root))


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean sales table in a new folder and return its rows."""
    return write_clean_sales(spark, root, scratch_path(spark, "clean-sales"))


def write_clean_sales(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Build the clean sales table and store it as Parquet at ``target``
    (a null required field fails the job before anything is committed)."""
    R.clean_sales(_raw(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales from CSV files whose header names the sales columns in any
    letter case, with spaces for underscores. Any other header, an unreadable
    value or a null required field fails the job."""
    use_utc(spark)
    raw = normalize_columns(read_csv(spark, path, multiline=True))
    if raw.columns != R.SALES_COLUMNS:
        raise ValueError(f"the header names {raw.columns}, not {R.SALES_COLUMNS}")
    schema = StructType()
    for name, kind in zip(R.SALES_COLUMNS, R.SALES_TYPES):
        schema.add(name, kind)
    return conform_schema(raw, schema, R.REQUIRED)


def load_sales_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The whole retail job: CSV files to the clean sales table, stored at
    ``<target>/sales``, and from it the six reports under ``<target>/reports``.
    Returns the clean sales.

    The files are parsed once, and the reports take one pass over the sales.
    Nothing is written to ``target`` if a file can't be read.
    """
    checkpoint_root(spark)
    R.clean_sales(read_sales_csv(spark, path).checkpoint(eager=True)).write.parquet(f"{target}/sales")
    sales = spark.read.parquet(f"{target}/sales")
    totals = R.spend_totals(sales).checkpoint(eager=True)
    for name, report in R.sales_reports(totals).items():
        report.coalesce(1).write.parquet(f"{target}/reports/{name}")
    return sales


def avg_spend_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_spend_by_payment(_repaired(spark, root))


def avg_spend_by_location(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_spend_by_location(_repaired(spark, root))


def avg_spend_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_spend_by_weekday(_repaired(spark, root))


def avg_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_spend_by_month(_repaired(spark, root))


def avg_spend_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_spend_by_month(R.repair_numbers(_raw(spark, root), month_part="dayofmonth"))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.top_categories(_repaired(spark, root), 5)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_lifetime_value(_repaired(spark, root), 10)


def customer_category_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_category_spend(_repaired(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_rfm_scores(_repaired(spark, root))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return R.product_catalog(_raw(spark, root))


def restore_item_names(spark: SparkSession, root: str) -> DataFrame:
    return R.restore_item_names(_raw(spark, root).select(*R.SALES_COLUMNS))


def sales_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_audit(_raw(spark, root))


def sales_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many raw lines had each number or name repaired, dropped or kept."""
    return R.repair_summary(_raw(spark, root))


_CATALOG_SQL = """
catalog AS (
  SELECT category, item, MIN(price_per_unit) AS price_per_unit FROM retail_txns
  WHERE item IS NOT NULL AND price_per_unit IS NOT NULL AND NOT isnan(price_per_unit)
  GROUP BY 1, 2),
lookup AS (
  SELECT category, price_per_unit, MIN(item) AS catalog_item FROM catalog GROUP BY 1, 2)
"""

PRODUCT_CATALOG_SQL = "WITH " + _CATALOG_SQL + "SELECT * FROM catalog"

RESTORED_ITEM_NAMES_SQL = "WITH " + _CATALOG_SQL + """
SELECT r.transaction_id, r.customer_id, r.category, COALESCE(r.item, l.catalog_item) AS item,
       r.price_per_unit, r.quantity, r.total_spent, r.payment_method, r.location,
       r.transaction_date, r.discount_applied
FROM retail_txns r LEFT JOIN lookup l
  ON r.category = l.category AND r.price_per_unit = l.price_per_unit
"""

CLEAN_SALES_SQL = "WITH " + _CATALOG_SQL + """,
restored AS (
  SELECT r.* EXCLUDE (item), COALESCE(r.item, l.catalog_item) AS item
  FROM retail_txns r LEFT JOIN lookup l
    ON r.category = l.category AND r.price_per_unit = l.price_per_unit),
t AS (SELECT * EXCLUDE (total_spent), COALESCE(total_spent, price_per_unit * quantity) AS total_spent FROM restored),
q AS (SELECT * EXCLUDE (quantity),
        COALESCE(quantity, CASE WHEN price_per_unit <> 0 THEN round(total_spent / price_per_unit, 0) END) AS quantity
      FROM t),
p AS (SELECT * EXCLUDE (price_per_unit),
        COALESCE(price_per_unit, CASE WHEN quantity <> 0 THEN round(total_spent / quantity, 2) END) AS price_per_unit
      FROM q)
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, transaction_date, discount_applied,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month
FROM p
WHERE category IS NOT NULL AND quantity IS NOT NULL AND total_spent IS NOT NULL AND price_per_unit IS NOT NULL
"""


def _report_sql(select: str) -> str:
    return "WITH clean AS (" + CLEAN_SALES_SQL + ")\n" + select


AVG_SPEND_BY_PAYMENT_SQL = _report_sql(
    "SELECT payment_method, round(AVG(total_spent), 2) AS avg_total_spend FROM clean GROUP BY 1"
)
AVG_SPEND_BY_LOCATION_SQL = _report_sql(
    "SELECT location, round(AVG(total_spent), 2) AS avg_total_spent FROM clean GROUP BY 1"
)
AVG_SPEND_BY_WEEKDAY_SQL = _report_sql(
    "SELECT day_of_week, round(AVG(total_spent), 2) AS avg_total_spent FROM clean GROUP BY 1 ORDER BY 1"
)
AVG_SPEND_BY_MONTH_SQL = _report_sql(
    "SELECT transaction_month, round(AVG(total_spent), 2) AS avg_total_spent FROM clean GROUP BY 1 ORDER BY 1"
)
AVG_SPEND_BY_DAY_OF_MONTH_SQL = _report_sql(
    "SELECT CAST(dayofmonth(transaction_date) AS INTEGER) AS transaction_month, "
    "round(AVG(total_spent), 2) AS avg_total_spent FROM clean GROUP BY 1 ORDER BY 1"
)
TOP_CATEGORIES_SQL = _report_sql(
    "SELECT category, SUM(quantity) AS sum_quantity FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
)
CUSTOMER_LIFETIME_VALUE_SQL = _report_sql(
    "SELECT customer_id, round(SUM(total_spent), 2) AS customer_lifetime_value FROM clean "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)
SALES_DUPLICATE_AUDIT_SQL = """
SELECT COUNT(*) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_txns)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_txns)) AS repeated_rows
FROM retail_txns
"""

SALES_REPAIR_SUMMARY_SQL = "WITH " + _CATALOG_SQL + """,
restored AS (
  SELECT r.* EXCLUDE (item), r.item IS NULL AS null_item, r.total_spent IS NULL AS null_total,
         r.quantity IS NULL AS null_quantity, r.price_per_unit IS NULL AS null_price,
         COALESCE(r.item, l.catalog_item) AS item
  FROM retail_txns r LEFT JOIN lookup l
    ON r.category = l.category AND r.price_per_unit = l.price_per_unit),
t AS (SELECT * EXCLUDE (total_spent), COALESCE(total_spent, price_per_unit * quantity) AS total_spent FROM restored),
q AS (SELECT * EXCLUDE (quantity),
        COALESCE(quantity, CASE WHEN price_per_unit <> 0 THEN round(total_spent / price_per_unit, 0) END) AS quantity
      FROM t),
p AS (SELECT * EXCLUDE (price_per_unit),
        COALESCE(price_per_unit, CASE WHEN quantity <> 0 THEN round(total_spent / quantity, 2) END) AS price_per_unit
      FROM q)
SELECT COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE null_item AND item IS NOT NULL) AS items_restored,
       COUNT(*) FILTER (WHERE null_total AND total_spent IS NOT NULL) AS totals_imputed,
       COUNT(*) FILTER (WHERE null_quantity AND quantity IS NOT NULL) AS quantities_imputed,
       COUNT(*) FILTER (WHERE null_price AND price_per_unit IS NOT NULL) AS prices_imputed,
       COUNT(*) FILTER (WHERE quantity IS NULL OR total_spent IS NULL OR price_per_unit IS NULL) AS dropped_rows,
       COUNT(*) FILTER (WHERE quantity IS NOT NULL AND total_spent IS NOT NULL AND price_per_unit IS NOT NULL)
         AS clean_rows
FROM p
"""
CUSTOMER_CATEGORY_SPEND_SQL = _report_sql(
    "SELECT customer_id, category, COUNT(*) AS rows, SUM(quantity) AS quantity, "
    "round(SUM(total_spent), 2) AS spend FROM clean GROUP BY 1, 2"
)

CUSTOMER_RFM_SCORES_SQL = "WITH clean AS (" + CLEAN_SALES_SQL + """),
customers AS (
  SELECT customer_id, CAST((SELECT MAX(transaction_date) FROM clean) - MAX(transaction_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT transaction_id) AS frequency, ROUND(SUM(total_spent), 2) AS monetary
  FROM clean GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY monetary) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""
