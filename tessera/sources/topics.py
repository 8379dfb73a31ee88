"""Message topics: folders of Parquet files, or Kafka through the same shape.

A topic folder holds messages as ``(topic, msg_partition, msg_offset,
msg_key, payload, published_at)`` rows, the shape of a broker's records. It
can be read as a batch or as a file stream from the earliest message.
:func:`read_kafka_stream` and :func:`write_kafka` map a Kafka topic to and
from the same message shape, so the consumers and the relay run unchanged on
a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.upserts import number_within

DEFAULT_PARTITIONS = 4
MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_key string, payload string, published_at timestamp"
)


def read_topic(spark: SparkSession, path: str, topic: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path).filter(F.col("topic") == topic)


def read_topic_stream(
    spark: SparkSession, path: str, topic: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream from its earliest message, in file order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).filter(F.col("topic") == topic)


def last_offsets(messages: DataFrame) -> DataFrame:
    """``msg_partition`` and ``last_offset``: one row for each partition of a topic."""
    return messages.groupBy("msg_partition").agg(F.max("msg_offset").alias("last_offset"))


def publish(
    messages: DataFrame,
    path: str,
    topic: str,
    published_at: Column,
    existing: DataFrame | None = None,
    partitions: int | None = None,
) -> None:
    """Append ``(msg_key, payload)`` rows to a topic folder.

    Keyed messages go to the partition of their key's hash, unkeyed ones by
    payload hash; offsets continue after the partition's current last offset
    in ``existing``, whose partition count is kept unless ``partitions`` is
    given (a new topic gets ``DEFAULT_PARTITIONS``). Offsets are dense per
    partition of the topic, the unit a broker orders by, and are numbered
    across many tasks, so a topic with few partitions does not funnel the
    publish through few tasks. The table of last offsets has one row per
    topic partition, so broadcasting it is bounded.
    """
    if partitions is None:
        last_partition = None
        if existing is not None:
            last_partition = existing.filter(F.col("topic") == topic).agg(F.max("msg_partition")).first()[0]
        partitions = DEFAULT_PARTITIONS if last_partition is None else int(last_partition) + 1
    part = F.pmod(F.hash(F.coalesce("msg_key", "payload")), F.lit(partitions)).cast("int")
    staged = number_within(messages.withColumn("msg_partition", part), "msg_partition", "_pos")
    if existing is not None:
        staged = staged.join(F.broadcast(last_offsets(existing.filter(F.col("topic") == topic))), "msg_partition", "left")
    else:
        staged = staged.withColumn("last_offset", F.lit(None).cast("bigint"))
    written = staged.select(
        F.lit(topic).alias("topic"),
        "msg_partition",
        (F.coalesce("last_offset", F.lit(-1)) + 1 + F.col("_pos")).cast("bigint").alias("msg_offset"),
        "msg_key",
        "payload",
        published_at.cast("timestamp").alias("published_at"),
    )
    written.write.mode("append").parquet(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (``topic, partition, offset, key, value, timestamp``)
    as messages of :data:`MESSAGE_SCHEMA`; key and value are UTF-8 text."""
    return records.select(
        "topic",
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("published_at"),
    )


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """``(msg_key, payload)`` messages as Kafka sink rows: UTF-8 key and
    value bytes and the target topic; the broker assigns partitions and
    offsets."""
    return messages.select(
        F.lit(topic).alias("topic"),
        F.col("msg_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream of messages from its earliest offset; needs
    the Spark Kafka connector on the classpath."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return from_kafka_records(records)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``(msg_key, payload)`` messages to a Kafka topic (batch write);
    needs the Spark Kafka connector on the classpath."""
    to_kafka_records(messages, topic).write.format("kafka").option("kafka.bootstrap.servers", servers).save()
