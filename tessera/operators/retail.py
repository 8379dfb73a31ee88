"""Retail sales: repair raw transaction lines and report spend.

The repair chain restores missing item names from a price catalogue, imputes
one missing number out of price, quantity and total, and drops what cannot be
repaired. Reports are plain grouped aggregates and top-k sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import calendar_parts
from tessera.operators.cleaning import keep_complete, require_columns
from tessera.operators.joins import checked_broadcast
from tessera.operators.ranks import cut_values
from tessera.session import checkpoint_root

SALES_COLUMNS = [
    "transaction_id", "customer_id", "category", "item", "price_per_unit", "quantity",
    "total_spent", "payment_method", "location", "transaction_date", "discount_applied",
]
SALES_TYPES = ["string"] * 4 + ["double"] * 3 + ["string"] * 2 + ["date", "boolean"]
REQUIRED = ["transaction_id", "customer_id", "category", "transaction_date"]
COMPLETE = ["category", "quantity", "total_spent", "price_per_unit"]


def product_catalog(sales: DataFrame) -> DataFrame:
    """Lowest usable price per (category, item), from rows that name the item."""
    price = F.col("price_per_unit")
    return (
        sales.filter(F.col("item").isNotNull() & price.isNotNull() & ~F.isnan(price))
        .groupBy("category", "item")
        .agg(F.min(price).alias("price_per_unit"))
    )


def item_lookup(catalog: DataFrame) -> DataFrame:
    """One item per (category, price): the smallest name, so a join on it
    never multiplies sales rows."""
    return catalog.groupBy("category", "price_per_unit").agg(F.min("item").alias("catalog_item"))


def restore_item_names(sales: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Fill null items from the catalogue item at the same category and price.

    The lookup has one row per (category, price), bounded by the product
    catalogue rather than by sales. It is broadcast after a size check, since
    a shuffle join on so few keys would send each hot (category, price) pair
    of the sales to a single task.
    """
    lookup = checked_broadcast(item_lookup(catalog if catalog is not None else product_catalog(sales)))
    joined = sales.join(lookup, ["category", "price_per_unit"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("item"), F.col("catalog_item")).alias("item") if c == "item" else F.col(c)
            for c in sales.columns
        ]
    )


def impute_total(df: DataFrame) -> DataFrame:
    """Null total becomes price x quantity when both exist; no rounding."""
    return df.withColumn(
        "total_spent", F.coalesce("total_spent", F.col("price_per_unit") * F.col("quantity"))
    )


def impute_quantity(df: DataFrame) -> DataFrame:
    """Null quantity becomes total / price rounded half-up to a whole number."""
    price = F.col("price_per_unit")
    q = F.when(price != 0, F.round(F.try_divide(F.col("total_spent"), price), 0))
    return df.withColumn("quantity", F.coalesce("quantity", q))


def impute_price(df: DataFrame) -> DataFrame:
    """Null price becomes total / quantity rounded half-up to 2 places."""
    qty = F.col("quantity")
    p = F.when(qty != 0, F.round(F.try_divide(F.col("total_spent"), qty), 2))
    return df.withColumn("price_per_unit", F.coalesce("price_per_unit", p))


def repair_numbers(raw: DataFrame, month_part: str = "month") -> DataFrame:
    """The rows of :func:`clean_sales` with item names left as they are: all
    that the spend reports need, in one pass over the sales."""
    return (
        raw.select(*SALES_COLUMNS)
        .transform(impute_total)
        .transform(impute_quantity)
        .transform(impute_price)
        .transform(lambda d: keep_complete(d, COMPLETE, REQUIRED))
        .transform(lambda d: calendar_parts(d, "transaction_date", month_part))
        .select(*SALES_COLUMNS, "day_of_week", "transaction_month")
    )


def clean_sales(raw: DataFrame, month_part: str = "month") -> DataFrame:
    """Raw sales to the clean sales table.

    Required fields fail the job when null; then item names are restored from
    raw prices, totals, quantities and prices imputed in that order, and rows
    still missing a number dropped. Present values never change.
    """
    return repair_numbers(restore_item_names(raw.select(*SALES_COLUMNS)), month_part)


# Repaired column and the name of its repair count.
REPAIR_COUNTS = {
    "item": "items_restored",
    "total_spent": "totals_imputed",
    "quantity": "quantities_imputed",
    "price_per_unit": "prices_imputed",
}


def repair_summary(raw: DataFrame) -> DataFrame:
    """One row counting what :func:`clean_sales` does to the raw lines.

    ``raw_rows``; per repaired column, the rows where it was null and the
    repair filled it (also when the row is dropped later for another missing
    number); ``dropped_rows`` still incomplete after repair; ``clean_rows``
    kept. Computed in the same single pass as the cleaning itself.
    """
    typed = require_columns(raw.select(*SALES_COLUMNS), REQUIRED)
    flagged = typed.withColumns({f"_null_{c}": F.col(c).isNull() for c in REPAIR_COUNTS})
    catalog = product_catalog(typed)
    repaired = (
        flagged.transform(lambda d: restore_item_names(d, catalog))
        .transform(impute_total)
        .transform(impute_quantity)
        .transform(impute_price)
    )
    complete = F.lit(True)
    for c in COMPLETE:
        complete = complete & F.col(c).isNotNull()
    return repaired.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(f"_null_{c}") & F.col(c).isNotNull()).alias(n) for c, n in REPAIR_COUNTS.items()],
        F.count_if(~complete).alias("dropped_rows"),
        F.count_if(complete).alias("clean_rows"),
    )


def avg_spend(sales: DataFrame, key: str, name: str = "avg_total_spent", ordered: bool = False) -> DataFrame:
    """Mean ``total_spent`` per ``key`` rounded half-up to 2 places."""
    out = sales.groupBy(key).agg(F.round(F.avg("total_spent"), 2).alias(name))
    return out.orderBy(key) if ordered else out


def avg_spend_by_payment(sales: DataFrame) -> DataFrame:
    return avg_spend(sales, "payment_method", "avg_total_spend")


def avg_spend_by_location(sales: DataFrame) -> DataFrame:
    return avg_spend(sales, "location")


def avg_spend_by_weekday(sales: DataFrame) -> DataFrame:
    return avg_spend(sales, "day_of_week", ordered=True)


def avg_spend_by_month(sales: DataFrame) -> DataFrame:
    return avg_spend(sales, "transaction_month", ordered=True)


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the largest total quantity; ties by name."""
    return (
        sales.groupBy("category")
        .agg(F.sum("quantity").alias("sum_quantity"))
        .orderBy(F.desc("sum_quantity"), F.asc("category"))
        .limit(k)
    )


def customer_lifetime_value(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest spend, rounded before ranking."""
    return (
        sales.groupBy("customer_id")
        .agg(F.round(F.sum("total_spent"), 2).alias("customer_lifetime_value"))
        .orderBy(F.desc("customer_lifetime_value"), F.asc("customer_id"))
        .limit(k)
    )


def customer_category_spend(sales: DataFrame) -> DataFrame:
    """Per customer and category: rows, quantity and spend (rounded half-up
    to 2 places), the breakdown behind the lifetime-value ranking. Partial
    aggregation reduces a heavy customer before the shuffle."""
    return sales.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("quantity"),
        F.round(F.sum("total_spent"), 2).alias("spend"),
    )


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase (counted from the latest sale of
    all), purchases and spend, each with a score from 1 to 5.

    A score is 1 more than the number of whole fifths of all customers who do
    strictly worse, so equal values share it and 5 is best.
    """
    checkpoint_root(sales.sparkSession)
    customers = (
        sales.groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("latest"),
            F.count_distinct("transaction_id").alias("frequency"),
            F.round(F.sum("total_spent"), 2).alias("monetary"),
        )
        .checkpoint(eager=True)
    )
    last = customers.agg(F.max("latest")).first()[0]
    scored = customers.withColumn("recency_days", F.datediff(F.lit(last), "latest"))
    better = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in better.items()])
    cuts = cut_values(scored.select(F.inline(measures)), 5)
    scores = [
        sum([F.when(v.cast("double") > F.lit(cut), 1).otherwise(0) for cut in cuts.get(m, [])], F.lit(1)).alias(f"{m}_score")
        for m, v in better.items()
    ]
    return scored.select("customer_id", "recency_days", "frequency", "monetary", *scores)


# Key of each spend report.
REPORT_KEYS = ["category", "payment_method", "location", "day_of_week", "transaction_month", "customer_id"]


def spend_totals(sales: DataFrame) -> DataFrame:
    """Rows, quantity and spend per value of every report key, in one pass over
    the sales: ``report`` names the key that a row is about."""
    report = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in REPORT_KEYS])
    return sales.groupingSets([[k] for k in REPORT_KEYS], *REPORT_KEYS).agg(
        report.alias("report"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_spent").alias("spend"),
    )


def sales_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """The six reports from the totals of :func:`spend_totals`, by name, with the
    rows that the functions above compute from the sales themselves."""

    def about(key: str) -> DataFrame:
        return totals.filter(F.col("report") == key)

    def average(key: str, name: str = "avg_total_spent") -> DataFrame:
        return about(key).select(key, F.round(F.col("spend") / F.col("rows"), 2).alias(name))

    categories = about("category").select("category", F.col("quantity").alias("sum_quantity"))
    customers = about("customer_id").select("customer_id", F.round("spend", 2).alias("customer_lifetime_value"))
    return {
        "top_categories": categories.orderBy(F.desc("sum_quantity"), "category").limit(5),
        "avg_spend_by_payment": average("payment_method", "avg_total_spend"),
        "avg_spend_by_location": average("location"),
        "avg_spend_by_weekday": average("day_of_week").orderBy("day_of_week"),
        "avg_spend_by_month": average("transaction_month").orderBy("transaction_month"),
        "customer_lifetime_value": customers.orderBy(F.desc("customer_lifetime_value"), "customer_id").limit(10),
    }
