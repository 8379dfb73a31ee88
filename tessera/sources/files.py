"""File sources and sinks: CSV, JSON documents, dated reports and
time-ordered append tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """CSV with a header.

    Without a schema, every column is text under its name in the header. Then
    a file whose header differs from the first one's, or a line with another
    number of values, fails the job. An empty field is null, a quoted one empty
    text.

    ``multiline=True`` reads quoted values that span lines, at the price of
    reading each file in one task; leave it off for large files without
    such values, so Spark can split them.
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("multiLine", multiline).option("escape", '"')
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    # Unread columns are parsed all the same, as missing ones would go unnoticed.
    strict = reader.option("enforceSchema", False).option("mode", "FAILFAST").option("columnPruning", False)
    # The reader gives empty fields this value and then makes them null; by default, quoted ones would go with them.
    strict = strict.option("nullValue", "\0")
    return strict.schema(reader.csv(path).schema).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header row and no index column, plain UTF-8; quotes inside
    values are doubled, as standard CSV readers expect. An existing ``path``
    is an error unless ``mode`` says otherwise."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_documents(
    spark: SparkSession,
    path: str | None,
    schema: StructType | str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A collection of nested documents, read with a declared schema.

    ``fmt`` and ``options`` select the store: JSON or Parquet files by path,
    or a document-store connector configured through its options (then
    ``path`` may be None).
    """
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def append_documents(
    df: DataFrame, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Append documents to files at ``path`` or to a connector's collection."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def write_report(df: DataFrame, root: str, as_of: dt.date | dt.datetime | str) -> str:
    """Write a small JSON report under ``<root>/reports/<yyyy-MM-dd>``,
    replacing that day's report. Returns the report folder."""
    day = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d")
    path = f"{root.rstrip('/')}/reports/{day[:10]}"
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def append_sorted(df: DataFrame, path: str, time_col: str, order_by: list[str] = ()) -> None:
    """Append to a date-partitioned table, sorted by time (and keys) within
    each file; duplicates are kept.

    Rows are range-partitioned on ``(day, time)``, so a busy day is spread
    over several tasks (each writing its own sorted file) instead of landing
    in one, and each task writes few day folders.
    """
    (
        df.withColumn("event_day", F.to_date(time_col))
        .repartitionByRange("event_day", time_col)
        .sortWithinPartitions("event_day", time_col, *order_by)
        .write.mode("append")
        .partitionBy("event_day")
        .parquet(path)
    )


def prepare_table(
    spark: SparkSession, name: str, schema: StructType | str, mode: str = "create", path: str | None = None
) -> None:
    """Create a catalog table if absent, replace it, or empty it
    (``mode`` = ``create``, ``replace`` or ``truncate``).

    With ``path`` the table's files live there (a table over a shared
    folder); emptying overwrites it with no rows, which works for such tables
    too.
    """
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    if mode == "create":
        if not spark.catalog.tableExists(name):
            writer.saveAsTable(name)
    elif mode == "replace":
        writer.mode("overwrite").saveAsTable(name)
    elif mode == "truncate":
        empty.write.insertInto(name, overwrite=True)
    else:
        raise ValueError(f"unknown mode {mode}")
