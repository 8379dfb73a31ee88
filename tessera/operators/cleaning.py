"""Generic cleaning steps: column names, schema conformance, required and
blank values, and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip each name, turn every space into ``_`` and lower-case it."""
    return df.toDF(*[c.strip().replace(" ", "_").lower() for c in df.columns])


def conform_schema(df: DataFrame, schema: StructType, required: list[str] = ()) -> DataFrame:
    """Apply ``schema`` by position (cast and rename). Another number of columns
    is an error. A value that can't be read as its type and a null in a
    required field fail the job rather than passing silently."""
    cols = []
    for src, field in zip(df.columns, schema.fields, strict=True):
        value = F.col(f"`{src}`")
        unreadable = F.concat(F.lit(f"{field.name} can't be {field.dataType.simpleString()}: "), value.cast("string"))
        c = F.coalesce(value.try_cast(field.dataType), F.when(value.isNotNull(), F.raise_error(unreadable)).cast(field.dataType))
        if field.name in required:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"required field {field.name} is null"))
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail the job when any listed column holds a null; other columns pass."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"required field {c} is null")))
        .otherwise(F.col(c))
        .alias(c)
        for c in required
    }
    return df.select(*[checked.get(c, F.col(c)) for c in df.columns])


def keep_complete(df: DataFrame, complete: list[str], required: list[str]) -> DataFrame:
    """Drop rows with a null in ``complete``, and fail the job on any row, dropped
    or not, with a null in ``required``.

    Both are one condition of the filter, so the check neither follows the
    drop nor goes away when later steps read other columns only.
    """
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    fail = F.raise_error(F.concat(F.lit("null in required field: "), missing)).cast("boolean")
    whole: Column = F.lit(True)
    for c in complete:
        whole = whole & F.col(c).isNotNull()
    return df.filter(F.when(missing != "", fail).otherwise(whole))


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a null in any listed column; NaN is not null."""
    cond: Column = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def blank_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty strings become null; white space is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def fill_blank(df: DataFrame, column: str, default: str = "Unknown") -> DataFrame:
    """Null or empty strings become ``default``."""
    return df.withColumn(column, F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(default)))


def filter_has_details(df: DataFrame, key: str, details: list[str]) -> DataFrame:
    """Rows with a non-empty ``key`` and at least one non-empty detail."""
    any_detail = F.exists(F.array(*[F.col(d) for d in details]), lambda x: F.length(x) > 0)
    return df.filter((F.length(F.col(key)) > 0) & F.coalesce(any_detail, F.lit(False)))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows strictly above ``threshold``; null and NaN never pass."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~F.isnan(c) & (c > F.lit(threshold)))
