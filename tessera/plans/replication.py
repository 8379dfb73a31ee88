"""Replication jobs: outbox registration, relay of unsent logins to the
topic, the topic consumers and the count reconciliation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import replication as P
from tessera.functions import event_day
from tessera.operators.metrics import duplicate_audit
from tessera.session import scratch_path, use_utc
from tessera.sources.tables import path_exists, read_table, stream_path
from tessera.sources.topics import MESSAGE_SCHEMA, last_offsets, publish, read_topic, read_topic_stream
from tessera.streaming import replication as S

LOGINS_TOPIC = "logins_replica"
ACTIVITY_TOPIC = "activity"
# Topic files that a consumer takes in one batch.
BATCH_FILES = 256
PUBLISHED_SCHEMA = "login string, balance double, registration_time double, purchase_date double"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def register_outbox(spark: SparkSession, root: str) -> DataFrame:
    logins, status = _tables(spark, root, "user_logins", "login_status")
    return P.register_outbox(logins, status)


def purge_orphan_status(spark: SparkSession, root: str) -> DataFrame:
    logins, status = _tables(spark, root, "user_logins", "login_status")
    return P.purge_orphan_status(status, logins)


def pending_logins(spark: SparkSession, root: str) -> DataFrame:
    logins, status = _tables(spark, root, "user_logins", "login_status")
    return P.pending_logins(logins, status).orderBy("id")


def mark_sent(spark: SparkSession, root: str) -> DataFrame:
    logins, status = _tables(spark, root, "user_logins", "login_status")
    return P.mark_sent(status, P.pending_logins(logins, status))


def relay_backlog(spark: SparkSession, root: str) -> DataFrame:
    logins, status = _tables(spark, root, "user_logins", "login_status")
    return P.relay_backlog(logins, status)


def relay_to(
    spark: SparkSession,
    logins: DataFrame,
    status: DataFrame,
    out: str,
    send: Callable[[DataFrame], None],
    sent: Callable[[], DataFrame | None],
) -> dict[str, str]:
    """One relay run over any transport, each step stored under ``out``:

    1. save the logins that are unsent or have no status row yet as a fixed
       table (the batch to send);
    2. save a mark, the topic's last offset in each partition;
    3. ``send`` one JSON message per saved row (``msg_key``, ``payload``);
    4. register new logins and mark exactly the saved ids sent, as a new status
       version.

    A run that stopped goes on when it is called again with the same ``out``:
    finished steps are kept, and of the saved batch only those messages are
    sent that the topic lacks behind the mark. A login that was sent before and
    queued again is therefore sent again, once. ``sent`` returns the topic's
    messages so far, or None. A new run takes a new ``out``. Returns the
    written paths.
    """
    paths = {k: f"{out}/{k}" for k in ("batch", "mark", "status")}

    def finished(step: str) -> bool:
        return path_exists(spark, f"{paths[step]}/_SUCCESS")

    def stored(step: str, rows: DataFrame) -> DataFrame:
        if not finished(step):
            rows.write.mode("overwrite").parquet(paths[step])  # replaces what this run left there when it stopped
        return spark.read.parquet(paths[step])

    registered = P.register_outbox(logins, status)
    batch = stored("batch", P.pending_logins(logins, registered))
    resumed = finished("mark")
    so_far = sent()
    if so_far is None:
        so_far = spark.createDataFrame([], MESSAGE_SCHEMA)
    mark = stored("mark", last_offsets(so_far))
    if not finished("status"):
        messages = P.login_messages(batch)
        if resumed:
            own = so_far.join(F.broadcast(mark), "msg_partition", "left").filter("last_offset is null or msg_offset > last_offset")
            messages = messages.join(own.select("msg_key", "payload"), ["msg_key", "payload"], "left_anti")
        send(messages)
        stored("status", P.mark_sent(registered, batch))
    return paths


def relay(
    spark: SparkSession, logins: DataFrame, status: DataFrame, topic_path: str, out: str, published_at: Column | None = None
) -> dict[str, str]:
    """One relay run (``relay_to``) into a topic folder, which may exist."""

    def sent() -> DataFrame | None:
        return read_topic(spark, topic_path, LOGINS_TOPIC) if path_exists(spark, topic_path) else None

    def send(messages: DataFrame) -> None:
        when = published_at if published_at is not None else F.current_timestamp()
        publish(messages, topic_path, LOGINS_TOPIC, when, existing=sent())

    return relay_to(spark, logins, status, out, send, sent)


def published_messages(messages: DataFrame) -> DataFrame:
    """Messages of the login topic, decoded from their JSON payloads."""
    body = F.from_json("payload", PUBLISHED_SCHEMA)
    return messages.select(
        F.col("msg_key").cast("bigint").alias("id"),
        body["login"].alias("login"),
        body["balance"].alias("balance"),
        body["registration_time"].alias("registration_time"),
        body["purchase_date"].alias("purchase_date"),
    )


def relay_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Relay unsent logins into a new topic folder; return the topic's
    messages, decoded."""
    logins, status = _tables(spark, root, "user_logins", "login_status")
    out = scratch_path(spark, "relay")
    relay(spark, logins, status, f"{out}/topic", out)
    return published_messages(read_topic(spark, f"{out}/topic", LOGINS_TOPIC))


def consume_logins(
    spark: SparkSession, topic_path: str, out: str, glob: str | None = None, max_files: int = BATCH_FILES
) -> dict[str, str]:
    """Run the login consumer over a topic folder, at most ``max_files`` of its
    files in a batch; returns table paths."""
    paths = {k: f"{out}/{k}" for k in ("logins", "rejects", "checkpoint")}
    stream = read_topic_stream(spark, topic_path, LOGINS_TOPIC, glob, max_files)
    S.ingest_logins(stream, paths["logins"], paths["rejects"], paths["checkpoint"])
    return paths


def ingest_logins(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored login topic into the analytic login table."""
    use_utc(spark)
    paths = consume_logins(spark, stream_path(root, "topic_messages"), scratch_path(spark, "ingest-logins"))
    return S.login_table(spark, paths["logins"])


def ingest_login_rejects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    paths = consume_logins(spark, stream_path(root, "topic_messages"), scratch_path(spark, "ingest-logins"))
    return S.rejects_table(spark, paths["rejects"])


def ingest_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored activity topic into the events table."""
    use_utc(spark)
    out = scratch_path(spark, "ingest-events")
    stream = read_topic_stream(spark, stream_path(root, "topic_messages"), ACTIVITY_TOPIC, max_files_per_trigger=BATCH_FILES)
    S.ingest_user_events(stream, f"{out}/events", f"{out}/rejects", f"{out}/checkpoint")
    return S.events_table(spark, f"{out}/events")


def replica_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats in the replicated login table: keys are stored once,
    but differently written payloads of one unkeyed login can still repeat."""
    return duplicate_audit(ingest_logins(spark, root))


def write_compacted_logins(logins: DataFrame, target: str) -> DataFrame:
    """Store a login table without whole-row repeats at ``target``, in order of
    registration time, and return it in that order. Equal times are cut by the
    other columns, so many of them don't land in one file."""
    order = ["registration_time", "id", "login", "balance", "purchase_date"]
    logins.distinct().orderBy(*order).write.parquet(target)
    return logins.sparkSession.read.parquet(target).orderBy(*order)


def compact_login_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge what the login consumer has appended into one ordered table."""
    return write_compacted_logins(ingest_logins(spark, root), scratch_path(spark, "compact-logins"))


def requeue_lost_logins(spark: SparkSession, root: str) -> DataFrame:
    """Store the status table with lost logins set back to unsent."""
    logins, status = _tables(spark, root, "user_logins", "login_status")
    target = scratch_path(spark, "repaired-status")
    P.requeue_lost(status, logins, ingest_logins(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def activity_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct users and actions per type over the consumed activity
    events (the consumer's accepted rows, replays included)."""
    (msgs,) = _tables(spark, root, "topic_messages")
    events = P.decode_activity_messages(msgs.filter(F.col("topic") == ACTIVITY_TOPIC)).filter("accepted")
    return (
        events.groupBy(event_day("event_time").alias("event_date"), "event_type")
        .agg(F.count_distinct("username").alias("unique_users"), F.count(F.lit(1)).alias("total_actions"))
        .orderBy("event_date", "event_type")
    )


def reconcile_replication(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the source logins and of the consumer's target table."""
    logins, msgs = _tables(spark, root, "user_logins", "topic_messages")
    target = P.store_once(P.decode_login_messages(msgs.filter(F.col("topic") == LOGINS_TOPIC)))
    return P.reconcile_counts(logins, target)


def replicate(spark: SparkSession, logins: DataFrame, status: DataFrame, topic_path: str, out: str) -> DataFrame:
    """Relay unsent logins into the topic folder, then consume the whole
    topic into the target table; returns the target table."""
    relay(spark, logins, status, topic_path, f"{out}/relay")
    paths = consume_logins(spark, topic_path, f"{out}/consumer")
    return S.login_table(spark, paths["logins"])


REGISTER_OUTBOX_SQL = """
SELECT id, sent_to_kafka FROM login_status
UNION ALL
SELECT DISTINCT id, false FROM user_logins WHERE id NOT IN (SELECT id FROM login_status)
"""
PURGE_ORPHAN_STATUS_SQL = "SELECT * FROM login_status WHERE id IN (SELECT id FROM user_logins)"
PENDING_LOGINS_SQL = """
SELECT * FROM user_logins WHERE id IN (SELECT id FROM login_status WHERE NOT sent_to_kafka) ORDER BY id
"""
MARK_SENT_SQL = """
SELECT id, sent_to_kafka OR (NOT sent_to_kafka AND id IN (SELECT id FROM user_logins)) AS sent_to_kafka
FROM login_status
"""

_JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _field_is(field: str, types: str) -> str:
    return f"coalesce(json_type(payload, '$.{field}'), 'NULL') IN {types}"


LOGIN_CONSUMER_CTES_SQL = f"""
logins AS (
  SELECT *,
         CASE WHEN json_valid(payload) THEN
           json_type(payload) = 'OBJECT'
           AND {_field_is('login', "('VARCHAR', 'NULL')")}
           AND {_field_is('balance', "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")}
           AND {_field_is('registration_time', "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")}
           AND {_field_is('purchase_date', "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')")}
         ELSE false END AS well_formed
  FROM topic_messages WHERE topic = 'logins_replica'),
decoded AS (
  SELECT *,
         CASE WHEN well_formed THEN json_extract_string(payload, '$.login') END AS login,
         CASE WHEN well_formed THEN TRY_CAST(round(TRY_CAST(json_extract_string(payload, '$.balance')
              AS DECIMAL(38, 10)), 2) AS DECIMAL(9, 2)) END AS balance,
         CASE WHEN well_formed THEN to_timestamp(floor(CAST(json_extract_string(payload, '$.registration_time')
              AS DOUBLE))) END AS registration_time,
         CASE WHEN well_formed THEN to_timestamp(floor(CAST(json_extract_string(payload, '$.purchase_date')
              AS DOUBLE))) END AS purchase_date,
         CASE WHEN well_formed THEN NOT (json_type(payload, '$.balance') IN {_JSON_NUMBER}
           AND TRY_CAST(round(TRY_CAST(json_extract_string(payload, '$.balance') AS DECIMAL(38, 10)), 2)
                        AS DECIMAL(9, 2)) IS NULL) ELSE false END AS accepted
  FROM logins),
stored AS (
  SELECT TRY_CAST(msg_key AS BIGINT) AS id, login, balance, registration_time, purchase_date
  FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY CASE WHEN msg_key IS NOT NULL THEN 'k' || msg_key ELSE 'p' || payload END
          ORDER BY published_at, msg_partition, msg_offset) AS rn
        FROM decoded WHERE accepted)
  WHERE rn = 1)
"""

INGEST_LOGINS_SQL = "WITH " + LOGIN_CONSUMER_CTES_SQL + "SELECT * FROM stored"
COMPACT_LOGIN_TABLE_SQL = "WITH " + LOGIN_CONSUMER_CTES_SQL + "SELECT DISTINCT * FROM stored"

REQUEUE_LOST_LOGINS_SQL = "WITH " + LOGIN_CONSUMER_CTES_SQL + """,
replicated AS (
  SELECT id FROM stored WHERE id IS NOT NULL
  UNION
  SELECT l.id FROM user_logins l JOIN stored s
    ON s.id IS NULL AND l.login IS NOT DISTINCT FROM s.login AND l.balance IS NOT DISTINCT FROM s.balance
   AND date_trunc('second', l.registration_time) IS NOT DISTINCT FROM s.registration_time
   AND date_trunc('second', l.purchase_date) IS NOT DISTINCT FROM s.purchase_date),
lost AS (SELECT id FROM user_logins EXCEPT SELECT id FROM replicated)
SELECT s.id, s.sent_to_kafka AND l.id IS NULL AS sent_to_kafka FROM login_status s LEFT JOIN lost l ON s.id = l.id
"""

INGEST_LOGIN_REJECTS_SQL = (
    "WITH " + LOGIN_CONSUMER_CTES_SQL + "SELECT msg_partition, msg_offset, payload FROM decoded WHERE NOT accepted"
)
RECONCILE_REPLICATION_SQL = "WITH " + LOGIN_CONSUMER_CTES_SQL + """
SELECT s.n AS source_rows, t.n AS target_rows, s.n = t.n AS counts_match
FROM (SELECT COUNT(*) AS n FROM user_logins) s, (SELECT COUNT(*) AS n FROM stored) t
"""

_ACTIVITY_SQL = f"""
activity AS (
  SELECT json_extract_string(payload, '$.user') AS username,
         json_extract_string(payload, '$.event') AS event_type,
         to_timestamp(floor(CAST(json_extract_string(payload, '$.timestamp') AS DOUBLE))) AS event_time
  FROM topic_messages
  WHERE topic = 'activity'
    AND CASE WHEN json_valid(payload) THEN
          json_type(payload) = 'OBJECT'
          AND json_type(payload, '$.user') = 'VARCHAR'
          AND json_type(payload, '$.event') = 'VARCHAR'
          AND json_type(payload, '$.timestamp') IN {_JSON_NUMBER}
        ELSE false END)
"""

INGEST_USER_EVENTS_SQL = "WITH " + _ACTIVITY_SQL + "SELECT * FROM activity"
ACTIVITY_DAILY_METRICS_SQL = "WITH " + _ACTIVITY_SQL + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
       COUNT(DISTINCT username) AS unique_users, COUNT(*) AS total_actions
FROM activity GROUP BY 1, 2 ORDER BY 1, 2
"""

RELAY_OUTBOX_SQL = """
SELECT id, login, CAST(balance AS DOUBLE) AS balance,
       epoch_us(registration_time) / 1e6 AS registration_time,
       epoch_us(purchase_date) / 1e6 AS purchase_date
FROM user_logins
WHERE id NOT IN (SELECT id FROM login_status WHERE sent_to_kafka)
"""

RELAY_BACKLOG_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', l.registration_time)) AS DATE) AS registration_month,
       COUNT(*) FILTER (WHERE s.sent_to_kafka) AS sent,
       COUNT(*) FILTER (WHERE NOT s.sent_to_kafka) AS pending,
       COUNT(*) FILTER (WHERE s.id IS NULL) AS unregistered
FROM user_logins l LEFT JOIN login_status s USING (id)
GROUP BY 1
"""
