"""Daily event metrics with exact distinct users, retention and expiry.

Sets of users and of days are kept as mergeable states. A state holds which of
64 neighbouring user ids, or of 32 neighbouring days, were seen, as the bits of
one number. Union is idempotent, points and actions are sums, so states from any
split of the input merge to the same numbers as one pass over all of it. Dense
ids share their states, and a sparse id takes one of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import event_day, timestamp_literal
from tessera.operators.joins import measured
from tessera.session import checkpoint_root

SALTS = 16  # tasks that share the events of one user where users are too many to broadcast
METRIC_COLUMNS = ["event_date", "event_type", "unique_users", "total_spent", "total_actions"]
STATE_COLUMNS = ["event_date", "event_type", "user_word", "user_bits", "points", "actions"]
ACTIVE_DAY_COLUMNS = ["user_id", "day_word", "day_bits"]


def daily_metric_states(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Partial states per (event_date, event_type, user_word): ``user_bits`` has a
    bit for each of the 64 ids from ``64 * user_word`` on.

    Map-side partial aggregation folds a hot user into one bit before any
    shuffle, so skewed ids cost nothing extra.
    """
    return (
        events.groupBy(event_day(time_col).alias("event_date"), "event_type", F.shiftright("user_id", 6).alias("user_word"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(user_id & 63 AS INT))")).alias("user_bits"),
            F.sum(F.col("point_spent").cast("long")).alias("points"),
            F.count(F.lit(1)).alias("actions"),
        )
        .select(*STATE_COLUMNS)
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state for each (event_date, event_type, user_word), from any number of them."""
    return (
        states.groupBy("event_date", "event_type", "user_word")
        .agg(F.bit_or("user_bits").alias("user_bits"), F.sum("points").alias("points"), F.sum("actions").alias("actions"))
        .select(*STATE_COLUMNS)
    )


def merge_daily_metrics(states: DataFrame) -> DataFrame:
    """Merge states into ``unique_users, total_spent, total_actions`` per day and type."""
    return (
        merge_states(states)
        .groupBy("event_date", "event_type")
        .agg(
            F.coalesce(F.sum(F.bit_count("user_bits")), F.lit(0)).cast("long").alias("unique_users"),
            F.sum("points").cast("long").alias("total_spent"),
            F.sum("actions").cast("long").alias("total_actions"),
        )
        .orderBy("event_date", "event_type")
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Daily metrics straight from raw events, through one set of states."""
    return merge_daily_metrics(daily_metric_states(events))


def expire_rows(
    df: DataFrame, time_col: str, days: int, as_of: str | dt.datetime | dt.date
) -> DataFrame:
    """Keep rows with ``time_col + days > as_of``; a row exactly at its deadline goes.

    Written as ``time_col > as_of - days`` with a folded literal so the
    predicate reaches the Parquet scan.
    """
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime) and _is_date(df, time_col):
        return df.filter(F.col(time_col) > F.lit(as_of - dt.timedelta(days=days)))
    limit = timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))
    if _is_date(df, time_col):
        return df.filter(F.col(time_col) > F.to_date(limit))
    return df.filter(F.col(time_col) > limit)


def _is_date(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() == "date"


def expire_daily_metrics_from_events(
    events: DataFrame, as_of: dt.date, days: int = 180
) -> DataFrame:
    """Daily metrics that survive a ``days`` TTL at ``as_of``.

    A day survives when ``event_date + days > as_of``; the equivalent bound on
    ``event_time`` (from the first surviving midnight) is pushed to the scan so
    expired days are never read.
    """
    first_kept = as_of - dt.timedelta(days=days) + dt.timedelta(days=1)
    kept = events.filter(F.col("event_time") >= timestamp_literal(first_kept))
    return expire_rows(daily_metrics(kept), "event_date", days, as_of)


def first_active_day(events: DataFrame) -> DataFrame:
    """Earliest UTC date per user, ``first_user_day``."""
    return events.groupBy("user_id").agg(F.to_date(F.min("event_time")).alias("first_user_day"))


def active_day_states(events: DataFrame) -> DataFrame:
    """Partial states per (user_id, day_word): ``day_bits`` has a bit for each of
    the 32 days from day ``32 * day_word`` after 1970-01-01 on."""
    day = F.unix_date(event_day("event_time"))
    own = events.select("user_id", F.shiftright(day, 5).alias("day_word"), day.alias("day"))
    return own.groupBy("user_id", "day_word").agg(F.bit_or(F.expr("shiftleft(1L, day & 31)")).alias("day_bits"))


def return_flags(states: DataFrame, days: int = 7) -> DataFrame:
    """Per user: ``first_user_day`` and whether any event falls on a day in
    ``(first, first + days]``, for up to 32 ``days``, from active-day states.

    Those days lie in the user's first state or in the next. A user has one
    merged state for each 32 days that the log spans.
    """
    if days > 32:
        raise ValueError("at most 32 days")
    merged = states.groupBy("user_id", "day_word").agg(F.bit_or("day_bits").alias("day_bits"))
    state = F.when(F.col("day_word").isNotNull(), F.struct("day_word", "day_bits"))
    per_user = merged.groupBy("user_id").agg(F.sort_array(F.collect_list(state)).alias("all"))
    first, second = F.get("all", F.lit(0)), F.get("all", F.lit(1))
    following = F.when(second["day_word"] == first["day_word"] + 1, F.shiftleft(second["day_bits"], 32)).otherwise(0)
    seen = per_user.select("user_id", first["day_word"].alias("word"), first["day_bits"].bitwiseOR(following).alias("bits"), first["day_bits"].alias("own"))
    seen = seen.withColumn("place", F.bit_count(F.expr("(own & -own) - 1")))
    later = F.expr(f"shiftrightunsigned(shiftrightunsigned(bits, place), 1) & {(1 << days) - 1}L")
    return seen.select("user_id", F.date_from_unix_date(F.col("word") * 32 + F.col("place")).alias("first_user_day"), (later != 0).alias("returned"))


def _percent(part: str, whole: str) -> F.Column:
    return F.bround(F.try_divide(F.col(part), F.col(whole)) * 100, 2).cast("double")


def retention(events: DataFrame, days: int = 7) -> DataFrame:
    """:func:`merge_retention` straight from raw events."""
    return merge_retention(active_day_states(events), days)


def merge_retention(states: DataFrame, days: int = 7) -> DataFrame:
    """One row: ``total_users_day_0, returned_in_7_days, retention_7d_percent``.

    A global aggregate, so empty input still gives ``(0, 0, null)``.
    """
    return return_flags(states, days).agg(
        F.count(F.lit(1)).alias("total_users_day_0"),
        F.count_if(F.col("returned")).alias("returned_in_7_days"),
    ).select(
        "total_users_day_0",
        "returned_in_7_days",
        _percent("returned_in_7_days", "total_users_day_0").alias("retention_7d_percent"),
    )


def retention_by_cohort(events: DataFrame, days: int = 7) -> DataFrame:
    """Retention per first-day cohort; sums over cohorts give :func:`retention`."""
    flags = return_flags(active_day_states(events), days)
    return (
        flags.groupBy("first_user_day")
        .agg(
            F.count(F.lit(1)).alias("cohort_users"),
            F.count_if(F.col("returned")).alias("returned_in_7_days"),
        )
        .select(
            "first_user_day",
            "cohort_users",
            "returned_in_7_days",
            _percent("returned_in_7_days", "cohort_users").alias("retention_7d_percent"),
        )
        .orderBy("first_user_day")
    )


def approx_daily_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per day and type, for cheap dashboards.

    Uses HLL sketches (``hll_sketch_agg``): small groups are kept as exact
    lists of hashed ids, so a group of a few users is counted exactly, and
    large groups have a relative standard error of about ``1.04 / 2**(k/2)``
    (0.8% at the default ``k = 14``). Sketches aggregate partially on the map
    side and merge across batches with ``hll_union_agg``.
    """
    return (
        events.groupBy(event_day("event_time").alias("event_date"), "event_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_unique_users"))
        .orderBy("event_date", "event_type")
    )


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: ``total_rows, distinct_rows, repeated_rows`` over whole rows.

    Grouping treats nulls as equal and normalizes NaN, and partial aggregation
    collapses repeats before the shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def event_type_variants(events: DataFrame) -> DataFrame:
    """Per event type spelling as stored: its trimmed lower-case form, rows
    and distinct users, to show how much of the log the exact-match daily
    metrics split into variant groups."""
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
        .select("event_type", F.lower(F.trim("event_type")).alias("normalized_type"), "rows", "users")
        .orderBy("normalized_type", "event_type")
    )


def first_since(events: DataFrame, since: DataFrame, name: str) -> DataFrame:
    """Each user's earliest ``event_time`` at or after their time in ``since``
    (``user_id``, ``since``), as ``name``.

    Few users are broadcast, so events are reduced before they are shuffled.
    Otherwise each user's events are dealt out over ``SALTS`` tasks.
    """
    known, few = measured(since)
    salt = F.pmod(F.xxhash64("event_time"), F.lit(SALTS)).cast("int")
    if few:
        found = events.withColumn("salt", F.lit(0)).join(F.broadcast(known), "user_id")
    else:
        everywhere = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        found = events.withColumn("salt", salt).join(everywhere, ["user_id", "salt"])
    earliest = found.filter("event_time >= since").groupBy("user_id", "salt").agg(F.min("event_time").alias("at"))
    return earliest.groupBy("user_id").agg(F.min("at").alias(name))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day of a user's first ``view``: how many users viewed, then added to
    the cart, then purchased, each at or after the step before.

    No step gathers a busy user's events in one task (:func:`first_since`).
    """

    def step(kind: str) -> DataFrame:
        own = events.filter((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        return own.select("user_id", "event_time")

    viewed = step("view").groupBy("user_id").agg(F.min("event_time").alias("viewed_at"))
    added = first_since(step("add_to_cart"), viewed.withColumnRenamed("viewed_at", "since"), "added_at")
    bought = first_since(step("purchase"), added.withColumnRenamed("added_at", "since"), "bought_at")
    users = viewed.join(added, "user_id", "left").join(bought, "user_id", "left")
    return users.groupBy(event_day("viewed_at").alias("first_view_date")).agg(
        F.count(F.lit(1)).alias("viewers"), F.count("added_at").alias("added_to_cart"), F.count("bought_at").alias("purchased")
    )


def late_event_days(arrivals: DataFrame, hours: int = 24) -> DataFrame:
    """Per event day: rows, and rows that arrived more than ``hours`` behind the
    newest event before them (in order of ``arrived_at``, then ``arrival_id``).

    The running maximum covers the whole log without putting it in one task:
    the log is cut into ranges of the arrival order, each range is judged on
    its own, and starts from the newest event of the ranges before it (a table
    with one row per range). The ranges are checkpointed, so a retry can't
    move a row to another one.
    """
    checkpoint_root(arrivals.sparkSession)
    order = ["arrived_at", "arrival_id"]
    ranges = arrivals.select(*order, "event_time").repartitionByRange(*order)
    ranges = ranges.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    tops = ranges.groupBy("_range").agg(F.max("event_time").alias("_top"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.broadcast(tops.select("_range", F.max("_top").over(earlier).alias("_before")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("event_time").over(inside), F.col("_before"))
    judged = ranges.join(before, "_range").select("event_time", newest.alias("newest"))
    late = F.col("event_time") < F.col("newest") - F.make_dt_interval(hours=F.lit(hours))
    return judged.groupBy(event_day("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(late).alias("late_rows")
    )
