"""Event-log jobs: daily metrics, their stored states, retention and expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import habits as H
from tessera.operators import metrics as M
from tessera.session import scratch_path, use_utc
from tessera.sources.expiry import expire_days
from tessera.sources.files import append_sorted
from tessera.sources.tables import read_table, stream_path
from tessera.streaming import metrics as S

RAW_TTL_AS_OF = "2024-03-15 00:00:00"
STORE_EXPIRED_AT = dt.datetime(2024, 4, 15)
RAW_TTL_DAYS = 30
FORECAST_AS_OF = "2024-03-16 00:00:00"
METRICS_TTL_AS_OF = dt.date(2024, 7, 1)
METRICS_TTL_DAYS = 180


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_events")


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_metrics(_events(spark, root))


def daily_metric_states(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_metric_states(_events(spark, root))


def expire_events(spark: SparkSession, root: str, as_of: str = RAW_TTL_AS_OF, days: int = RAW_TTL_DAYS) -> DataFrame:
    return M.expire_rows(_events(spark, root), "event_time", days, as_of)


def expire_daily_metrics(
    spark: SparkSession, root: str, as_of: dt.date = METRICS_TTL_AS_OF, days: int = METRICS_TTL_DAYS
) -> DataFrame:
    return M.expire_daily_metrics_from_events(_events(spark, root), as_of, days)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return H.user_sessions(_events(spark, root))


def dormancy_forecast(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Who is likely to stay idle for two weeks, to win them back before they are archived."""
    return H.dormancy_forecast(_events(spark, root), as_of)


def first_active_day(spark: SparkSession, root: str) -> DataFrame:
    return M.first_active_day(_events(spark, root))


def retention_7d(spark: SparkSession, root: str) -> DataFrame:
    return M.retention(_events(spark, root), 7)


def retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return M.retention_by_cohort(_events(spark, root), 7)


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_daily_users(_events(spark, root))


def events_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return M.duplicate_audit(_events(spark, root))


def event_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return M.event_type_variants(_events(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    return M.purchase_funnel(_events(spark, root))


def late_event_days(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return M.late_event_days(read_table(spark, root, "event_arrivals"))


DAILY_METRICS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, event_type,
       COUNT(DISTINCT user_id) AS unique_users,
       CAST(SUM(point_spent) AS BIGINT) AS total_spent,
       COUNT(*) AS total_actions
FROM user_events
GROUP BY 1, 2
ORDER BY 1, 2
"""

EXPIRED_EVENTS_SQL = """
SELECT user_id, event_type, point_spent, event_time
FROM user_events
WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""

EXPIRED_DAILY_METRICS_SQL = """
SELECT * FROM (
  SELECT CAST(event_time AS DATE) AS event_date, event_type,
         COUNT(DISTINCT user_id) AS unique_users,
         CAST(SUM(point_spent) AS BIGINT) AS total_spent,
         COUNT(*) AS total_actions
  FROM user_events GROUP BY 1, 2)
WHERE event_date + INTERVAL 180 DAY > DATE '2024-07-01'
ORDER BY 1, 2
"""

FIRST_ACTIVE_DAY_SQL = """
SELECT user_id, MIN(CAST(event_time AS DATE)) AS first_user_day
FROM user_events GROUP BY user_id
"""

_RETURN_FLAGS_SQL = """
WITH firsts AS (
  SELECT user_id, MIN(CAST(event_time AS DATE)) AS first_user_day FROM user_events GROUP BY user_id),
returned AS (
  SELECT DISTINCT e.user_id FROM user_events e JOIN firsts f USING (user_id)
  WHERE CAST(e.event_time AS DATE) > f.first_user_day
    AND CAST(e.event_time AS DATE) <= f.first_user_day + INTERVAL 7 DAY),
flags AS (
  SELECT f.user_id, f.first_user_day, r.user_id IS NOT NULL AS returned
  FROM firsts f LEFT JOIN returned r USING (user_id))
"""

RETENTION_7D_SQL = _RETURN_FLAGS_SQL + """
SELECT COUNT(*) AS total_users_day_0,
       COUNT(*) FILTER (WHERE returned) AS returned_in_7_days,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE round_even((COUNT(*) FILTER (WHERE returned))::DOUBLE / COUNT(*) * 100, 2) END
         AS retention_7d_percent
FROM flags
"""

RETENTION_BY_COHORT_SQL = _RETURN_FLAGS_SQL + """
SELECT first_user_day, COUNT(*) AS cohort_users,
       COUNT(*) FILTER (WHERE returned) AS returned_in_7_days,
       round_even((COUNT(*) FILTER (WHERE returned))::DOUBLE / COUNT(*) * 100, 2) AS retention_7d_percent
FROM flags GROUP BY 1 ORDER BY 1
"""

EVENT_TYPE_VARIANTS_SQL = """
SELECT event_type, lower(trim(event_type)) AS normalized_type, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users
FROM user_events GROUP BY event_type ORDER BY 2, 1
"""

EVENTS_DUPLICATE_AUDIT_SQL = """
SELECT COUNT(*) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_events)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_events)) AS repeated_rows
FROM user_events
"""


def maintain_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event table into a fresh states table and serve the merged
    metrics from it."""
    use_utc(spark)
    out = scratch_path(spark, "daily-metrics")
    S.maintain_daily_metrics(S.event_stream(spark, stream_path(root, "user_events")), f"{out}/states", f"{out}/checkpoint")
    return S.serve_daily_metrics(spark, f"{out}/states")


def maintain_retention(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event table into a fresh table of active days per user and
    serve the retention from it."""
    use_utc(spark)
    out = scratch_path(spark, "retention")
    S.maintain_retention(S.event_stream(spark, stream_path(root, "user_events")), f"{out}/states", f"{out}/checkpoint")
    return S.serve_retention(spark, f"{out}/states")


def load_event_store(spark: SparkSession, events: DataFrame, store: str) -> None:
    """Append events to the store's event table, and their states to those of its daily metrics."""
    append_sorted(events, f"{store}/events", "event_time", ["user_id"])
    M.daily_metric_states(events).write.mode("append").partitionBy("event_date").parquet(f"{store}/metrics")


def expire_event_store(
    spark: SparkSession, store: str, as_of: dt.datetime, raw_days: int = RAW_TTL_DAYS, metric_days: int = METRICS_TTL_DAYS
) -> None:
    """Take expired events and metrics out of the store's tables, each by its own
    age. What expired is moved to ``<store>/expired``."""
    expire_days(spark, f"{store}/events", f"{store}/expired/events", "event_day", as_of - dt.timedelta(days=raw_days), "event_time")
    midnight = dt.datetime.combine(as_of.date(), dt.time())
    expire_days(spark, f"{store}/metrics", f"{store}/expired/metrics", "event_date", midnight - dt.timedelta(days=metric_days))


def event_store_summary(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily metrics, and how many of each group's events are still stored."""
    events = spark.read.schema(f"{S.EVENT_SCHEMA}, event_day date").parquet(f"{store}/events")
    states = spark.read.schema(S.STATES_TABLE_SCHEMA.replace(", batch_id bigint", "")).parquet(f"{store}/metrics")
    stored = events.groupBy(F.col("event_day").alias("_day"), F.col("event_type").alias("_type")).agg(F.count(F.lit(1)).alias("stored_events"))
    metrics = M.merge_daily_metrics(states)
    same = metrics["event_date"].eqNullSafe(stored["_day"]) & metrics["event_type"].eqNullSafe(stored["_type"])
    return metrics.join(stored, same, "left").select(*M.METRIC_COLUMNS, F.coalesce("stored_events", F.lit(0)).cast("long").alias("stored_events"))


def run_event_store(spark: SparkSession, root: str, as_of: dt.datetime = STORE_EXPIRED_AT) -> DataFrame:
    """The event store's whole cycle over a new store: load the event log, keep
    its metrics, and expire both tables at ``as_of``."""
    store = scratch_path(spark, "event-store")
    load_event_store(spark, _events(spark, root), store)
    expire_event_store(spark, store, as_of)
    return event_store_summary(spark, store)


RUN_EVENT_STORE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, event_type, COUNT(DISTINCT user_id) AS unique_users,
       CAST(SUM(point_spent) AS BIGINT) AS total_spent, COUNT(*) AS total_actions,
       COUNT(*) FILTER (WHERE event_time > TIMESTAMPTZ '2024-03-16 00:00:00+00') AS stored_events
FROM user_events GROUP BY 1, 2 HAVING CAST(event_time AS DATE) > DATE '2023-10-18'
"""

PURCHASE_FUNNEL_SQL = """
WITH viewed AS (
  SELECT user_id, MIN(event_time) AS viewed_at FROM user_events
  WHERE event_type = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1),
added AS (
  SELECT user_id, MIN(event_time) AS added_at FROM user_events JOIN viewed USING (user_id)
  WHERE event_type = 'add_to_cart' AND event_time >= viewed_at GROUP BY 1),
bought AS (
  SELECT DISTINCT user_id, true AS bought FROM user_events JOIN added USING (user_id)
  WHERE event_type = 'purchase' AND event_time >= added_at)
SELECT CAST(viewed_at AS DATE) AS first_view_date, COUNT(*) AS viewers,
       COUNT(added_at) AS added_to_cart, COUNT(bought) AS purchased
FROM viewed LEFT JOIN added USING (user_id) LEFT JOIN bought USING (user_id)
GROUP BY 1
"""

LATE_EVENT_DAYS_SQL = """
WITH judged AS (
  SELECT event_time, MAX(event_time) OVER (
           ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM event_arrivals)
SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE event_time < newest - INTERVAL 24 HOUR) AS late_rows
FROM judged GROUP BY 1
"""

USER_SESSIONS_SQL = """
WITH breaks AS (
  SELECT *, COALESCE(event_time > LAG(event_time) OVER w + INTERVAL 30 MINUTES, TRUE)::INT AS starts
  FROM user_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
visits AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM breaks)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS actions, CAST(SUM(point_spent) AS BIGINT) AS total_spent
FROM visits GROUP BY user_id, visit
"""
