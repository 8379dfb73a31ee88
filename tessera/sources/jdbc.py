"""Relational tables over JDBC, read in parallel by a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitioning: tuple[str, int, int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table or ``(query) alias``.

    ``partitioning = (column, lower, upper, num_partitions)`` splits the read
    into parallel range queries; without it the whole table is one task.
    """
    props = dict(properties or {})
    if partitioning is None:
        return spark.read.jdbc(url, table, properties=props)
    column, lower, upper, n = partitioning
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=n, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows, one batched insert stream per partition."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
