"""Topic consumers: logins into a keyed analytic table, activity events into
an append table. Bad messages go to a rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.replication import (
    LOGIN_COLUMNS,
    ORDER_COLUMNS,
    decode_activity_messages,
    decode_login_messages,
    earliest_messages,
)
from tessera.operators.upserts import dedupe
from tessera.session import checkpoint_root
from tessera.sources.tables import read_or_empty
from tessera.streaming.common import run_available, write_batch_partition

# Keeps states on the executors' disks and in the checkpoint, not in memory alone.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOGIN_TABLE_SCHEMA = (
    "id bigint, login string, balance decimal(9,2), registration_time timestamp, "
    "purchase_date timestamp, store_key string, published_at timestamp, msg_partition int, msg_offset bigint, "
    "batch_id bigint"
)
REJECT_COLUMNS = ["msg_partition", "msg_offset", "payload"]
REJECTS_TABLE_SCHEMA = "msg_partition int, msg_offset bigint, payload string, batch_id bigint"
EVENTS_TABLE_SCHEMA = "username string, event_type string, event_time timestamp, batch_id bigint"


def ingest_logins(stream: DataFrame, target: str, rejects: str, checkpoint: str) -> None:
    """Consume login messages: quarantine rejects and store each key once.

    The earliest accepted message of a key wins, however the topic is cut into
    batches. Spark's state store holds it for each key, so a batch reads its own
    messages and the states of their keys, and never what earlier batches
    stored. It stores the keys that it met, and ``login_table`` serves the
    earliest message of each. A rejected message is a key of its own.
    """
    spark = stream.sparkSession
    checkpoint_root(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        met = batch.select("store_key", "row.*").persist()  # feeds two outputs; bounded by the trigger size
        write_batch_partition(met.filter(~F.col("accepted")).select(*REJECT_COLUMNS), rejects, batch_id)
        write_batch_partition(met.filter("accepted").select(*LOGIN_COLUMNS, "store_key", *ORDER_COLUMNS), target, batch_id)
        met.unpersist()

    earliest = earliest_messages(decode_login_messages(stream))
    run_available(earliest.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


def login_table(spark: SparkSession, target: str) -> DataFrame:
    """The consumed logins: each key's earliest message."""
    stored = read_or_empty(spark, target, LOGIN_TABLE_SCHEMA).drop("batch_id")
    return dedupe(stored, ["store_key"], [F.col(c) for c in ORDER_COLUMNS]).select(*LOGIN_COLUMNS)


def rejects_table(spark: SparkSession, rejects: str) -> DataFrame:
    """The quarantined messages (empty when none was rejected)."""
    return read_or_empty(spark, rejects, REJECTS_TABLE_SCHEMA).select(*REJECT_COLUMNS)


def events_table(spark: SparkSession, target: str) -> DataFrame:
    """The consumed activity events (empty when none was accepted)."""
    return read_or_empty(spark, target, EVENTS_TABLE_SCHEMA).select("username", "event_type", "event_time")


def ingest_user_events(stream: DataFrame, target: str, rejects: str, checkpoint: str) -> None:
    """Consume activity messages into ``username, event_type, event_time``
    rows; unkeyed replays are stored again, each batch once."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_activity_messages(batch).persist()
        write_batch_partition(decoded.filter(~F.col("accepted")).select(*REJECT_COLUMNS), rejects, batch_id)
        write_batch_partition(
            decoded.filter("accepted").select("username", "event_type", "event_time"), target, batch_id
        )
        decoded.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)
