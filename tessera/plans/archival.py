"""Archival jobs over nested event documents: activity, dormant users, their
documents, the archive upsert and the dated report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import archival as A
from tessera.operators.upserts import read_upserted, upsert_rows
from tessera.session import scratch_path, use_utc
from tessera.sources.files import write_report
from tessera.sources.tables import read_table

AS_OF = "2024-04-01 00:00:00"
REGISTERED_DAYS = 30
IDLE_DAYS = 14
DOC_SCHEMA = (
    "_id string, user_id bigint, event_type string, event_time timestamp, "
    "user_info struct<email:string,registration_date:timestamp>"
)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_docs")


def _dormant(docs: DataFrame, as_of: str) -> DataFrame:
    return A.dormant_users(A.user_activity(docs), as_of, REGISTERED_DAYS, IDLE_DAYS)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.user_activity(_docs(spark, root))


def dormant_users(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return _dormant(_docs(spark, root), as_of)


def dormant_user_events(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    docs = _docs(spark, root)
    return A.events_of_users(docs, _dormant(docs, as_of))


def archive_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return A.archive_report(_dormant(_docs(spark, root), as_of), as_of)


def archived_user_ids(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The archived users of a run as a table of ``date, user_id``."""
    return A.archived_user_ids(_dormant(_docs(spark, root), as_of), as_of)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The documents archived under ``out`` so far."""
    return read_upserted(spark, f"{out}/archive", DOC_SCHEMA)


def run_archive(spark: SparkSession, docs: DataFrame, out: str, as_of: str = AS_OF) -> str:
    """One archival run: upsert every document of a dormant user into the
    archive by ``_id`` and write the dated report (also when nobody
    qualifies). The source is only read. The archive under ``out``
    (``read_archive``) gains the documents that are new or changed. The report
    goes to ``<out>/reports/<date>``, whose path is returned, and its ids, as a
    table, to ``<out>/reports/<date>-user-ids``. Running again with the same
    ``as_of`` leaves the archive as it is and replaces that day's report."""
    dormant = _dormant(docs, as_of).cache()
    changes = A.events_of_users(docs, dormant)
    upsert_rows(changes, f"{out}/archive", DOC_SCHEMA)
    report = A.archive_report(dormant, as_of)
    report_path = write_report(report, out, dt.datetime.fromisoformat(as_of))
    A.archived_user_ids(dormant, as_of).write.mode("overwrite").parquet(f"{report_path}-user-ids")
    dormant.unpersist()
    return report_path


def archive_dormant(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Run the archive job into an empty archive and return its contents."""
    out = scratch_path(spark, "archive")
    run_archive(spark, _docs(spark, root), out, as_of)
    return read_archive(spark, out)


def dormant_users_by_registration_month(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return A.dormant_users_by_month(_dormant(_docs(spark, root), as_of))


def registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.registration_conflicts(_docs(spark, root))


def archive_reconcile(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Run the archive job into an empty archive, then compare the dormant
    users' documents in the source with the archive's contents."""
    docs = _docs(spark, root)
    out = scratch_path(spark, "archive-check")
    run_archive(spark, docs, out, as_of)
    dormant = _dormant(docs, as_of)
    return A.reconcile_archive(dormant, A.events_of_users(docs, dormant), read_archive(spark, out))


_ACTIVITY_SQL = """
WITH ranked AS (
  SELECT user_id, user_info.registration_date AS reg,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS LAST, _id) AS rn
  FROM event_docs WHERE user_id IS NOT NULL),
activity AS (
  SELECT r.user_id, r.reg AS registration_date, l.last_event_time
  FROM ranked r JOIN (SELECT user_id, MAX(event_time) AS last_event_time FROM event_docs
                      WHERE user_id IS NOT NULL GROUP BY 1) l USING (user_id)
  WHERE r.rn = 1),
dormant AS (
  SELECT * FROM activity
  WHERE registration_date < TIMESTAMPTZ '2024-03-02 00:00:00+00'
    AND last_event_time < TIMESTAMPTZ '2024-03-18 00:00:00+00')
"""

USER_ACTIVITY_SQL = _ACTIVITY_SQL + "SELECT * FROM activity"
DORMANT_USERS_SQL = _ACTIVITY_SQL + "SELECT * FROM dormant"
DORMANT_USER_EVENTS_SQL = _ACTIVITY_SQL + """
SELECT * FROM event_docs WHERE user_id IN (SELECT user_id FROM dormant)
"""
ARCHIVE_DORMANT_SQL = DORMANT_USER_EVENTS_SQL
ARCHIVE_REPORT_SQL = _ACTIVITY_SQL + """
SELECT '2024-04-01' AS date, COUNT(*) AS archived_users_count,
       COALESCE(list_sort(list(user_id)), []::BIGINT[]) AS archived_user_ids
FROM dormant
"""
ARCHIVED_USER_IDS_SQL = _ACTIVITY_SQL + """
SELECT DISTINCT '2024-04-01' AS date, user_id FROM dormant
"""
ARCHIVE_RECONCILE_SQL = _ACTIVITY_SQL + """
SELECT (SELECT COUNT(*) FROM dormant) AS dormant_users,
       n AS source_documents, n AS archived_documents, true AS counts_match
FROM (SELECT COUNT(*) AS n FROM event_docs WHERE user_id IN (SELECT user_id FROM dormant))
"""
REGISTRATION_CONFLICTS_SQL = """
SELECT user_id, COUNT(DISTINCT user_info.registration_date) AS registration_dates,
       MIN(user_info.registration_date) AS earliest_registration,
       MAX(user_info.registration_date) AS latest_registration, COUNT(*) AS documents
FROM event_docs WHERE user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(DISTINCT user_info.registration_date) > 1
"""
DORMANT_USERS_BY_REGISTRATION_MONTH_SQL = _ACTIVITY_SQL + """
SELECT CAST(date_trunc('month', timezone('UTC', registration_date)) AS DATE) AS registration_month,
       CAST(date_trunc('month', timezone('UTC', last_event_time)) AS DATE) AS last_active_month,
       COUNT(*) AS users
FROM dormant GROUP BY 1, 2
"""
