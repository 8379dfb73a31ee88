"""Maintaining daily metrics and retention from a stream of events.

Each micro-batch appends its partial states as its own ``batch_id`` partition of
a states table; a replayed batch overwrites that partition, so neither replays
nor restarts count twice. Late rows simply add states to their own day; no day
is ever closed. Serving merges the stored states and never reads an event again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.metrics import active_day_states, daily_metric_states, merge_daily_metrics, merge_retention
from tessera.sources.tables import read_or_empty
from tessera.streaming.common import run_available, write_batch_partition

EVENT_SCHEMA = "user_id bigint, event_type string, point_spent bigint, event_time timestamp"
STATES_TABLE_SCHEMA = (
    "event_date date, event_type string, user_word bigint, user_bits bigint, points bigint, actions bigint, batch_id bigint"
)
ACTIVE_DAYS_TABLE_SCHEMA = "user_id bigint, day_word int, day_bits bigint, batch_id bigint"


def event_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def maintain_states(stream: DataFrame, to_states: Callable[[DataFrame], DataFrame], states_path: str, checkpoint: str) -> None:
    """Append the states of each batch until all available input is processed."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(to_states(batch), states_path, batch_id)

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def maintain_daily_metrics(stream: DataFrame, states_path: str, checkpoint: str) -> None:
    """Add new events to the daily metric states."""
    maintain_states(stream, daily_metric_states, states_path, checkpoint)


def serve_daily_metrics(spark: SparkSession, states_path: str) -> DataFrame:
    """Merged daily metrics from the stored states."""
    return merge_daily_metrics(read_or_empty(spark, states_path, STATES_TABLE_SCHEMA))


def maintain_retention(stream: DataFrame, states_path: str, checkpoint: str) -> None:
    """Add new events to each user's set of active days."""
    maintain_states(stream, active_day_states, states_path, checkpoint)


def serve_retention(spark: SparkSession, states_path: str, days: int = 7) -> DataFrame:
    """Retention over all users, from the stored states."""
    return merge_retention(read_or_empty(spark, states_path, ACTIVE_DAYS_TABLE_SCHEMA), days)
