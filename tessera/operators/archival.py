"""Dormant-user archival over nested event documents.

A user's registration date comes from their earliest document and their
activity from the latest event; users registered long enough ago and idle
recently are copied, whole, into an archive collection keyed by ``_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import cutoff, format_time, timestamp_literal
from tessera.operators.joins import checked_broadcast

# Ids per bucket when the report's id list is sorted bucket by bucket.
REPORT_ID_BUCKET = 1 << 20


def user_activity(docs: DataFrame) -> DataFrame:
    """Per user: ``registration_date`` of the earliest document and the latest
    ``event_time``.

    The earliest document is the smallest ``(event_time nulls last, _id)``; its
    registration date is taken even when null. ``min_by`` aggregates partially
    on the map side, so a user with many documents is reduced before the shuffle.
    """
    order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("_id"))
    return (
        docs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min_by(F.col("user_info.registration_date"), order).alias("registration_date"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def dormant_users(
    activity: DataFrame,
    as_of: str | dt.datetime,
    registered_days: int = 30,
    idle_days: int = 14,
) -> DataFrame:
    """Users registered before ``as_of - registered_days`` and last active
    before ``as_of - idle_days``; both strict, nulls never qualify."""
    now = timestamp_literal(as_of)
    return activity.filter(
        (F.col("registration_date") < cutoff(now, registered_days))
        & (F.col("last_event_time") < cutoff(now, idle_days))
    )


def events_of_users(docs: DataFrame, users: DataFrame) -> DataFrame:
    """Every document of the selected users, as a semi-join (ids never leave
    the cluster). The id list is broadcast after a size check, so the
    documents are never shuffled and a user holding a large share of them
    does not land in one task."""
    ids = checked_broadcast(users.select("user_id").distinct())
    return docs.join(ids, "user_id", "left_semi").select(*docs.columns)


def archive_report(users: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row: ``date, archived_users_count, archived_user_ids`` (ascending).

    Ids are sorted in parallel, one range bucket per task, and only the
    sorted buckets are concatenated into the single report row. An empty
    input still gives one row with count 0 and an empty list.
    """
    ids = users.select(F.col("user_id").cast("long").alias("user_id")).distinct()
    buckets = ids.groupBy(F.floor(F.col("user_id") / REPORT_ID_BUCKET).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("user_id")).alias("ids")
    )
    ordered = F.sort_array(F.collect_list(F.struct("bucket", "ids")))
    return buckets.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("archived_users_count"),
        F.flatten(F.transform(ordered, lambda b: b["ids"])).alias("archived_user_ids"),
    ).select(
        format_time(timestamp_literal(as_of), "yyyy-MM-dd").alias("date"),
        "archived_users_count",
        F.coalesce("archived_user_ids", F.array().cast("array<bigint>")).alias("archived_user_ids"),
    )


def archived_user_ids(users: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The report's id list as a table, one row per archived user:
    ``date, user_id``. Unlike the one-row report it has no size limit, so it
    is the form to read when millions of users qualify."""
    return users.select(
        format_time(timestamp_literal(as_of), "yyyy-MM-dd").alias("date"),
        F.col("user_id").cast("long").alias("user_id"),
    ).distinct()


def reconcile_archive(users: DataFrame, source_docs: DataFrame, archive: DataFrame) -> DataFrame:
    """One row after an archival run: ``dormant_users``, their documents in
    the source (``source_documents``), the documents in the archive
    (``archived_documents``) and whether the two document counts agree.
    All three counts come from one tagged scan, with no join."""
    tagged = (
        users.select(F.lit(0).alias("_t"))
        .unionByName(source_docs.select(F.lit(1).alias("_t")))
        .unionByName(archive.select(F.lit(2).alias("_t")))
    )
    return tagged.agg(
        F.count_if(F.col("_t") == 0).alias("dormant_users"),
        F.count_if(F.col("_t") == 1).alias("source_documents"),
        F.count_if(F.col("_t") == 2).alias("archived_documents"),
    ).withColumn("counts_match", F.col("source_documents") == F.col("archived_documents"))


def registration_conflicts(docs: DataFrame) -> DataFrame:
    """Users whose documents disagree on the registration date: the number
    of distinct non-null dates, the earliest and latest of them and the
    user's document count. The dormancy rule reads the date of the earliest
    document only, so these users' status depends on which document is
    first."""
    reg = F.col("user_info.registration_date")
    return (
        docs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct(reg).alias("registration_dates"),
            F.min(reg).alias("earliest_registration"),
            F.max(reg).alias("latest_registration"),
            F.count(F.lit(1)).alias("documents"),
        )
        .filter(F.col("registration_dates") > 1)
    )


def dormant_users_by_month(users: DataFrame) -> DataFrame:
    """Dormant users counted per registration month and month of last
    activity, to size an archival run before it starts."""
    return users.groupBy(
        F.trunc(F.to_date("registration_date"), "month").alias("registration_month"),
        F.trunc(F.to_date("last_event_time"), "month").alias("last_active_month"),
    ).agg(F.count(F.lit(1)).alias("users"))
