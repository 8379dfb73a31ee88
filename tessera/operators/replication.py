"""Outbox replication of source logins through a JSON message topic.

The source side keeps a status row per login; pending rows are published as
one JSON message each, keyed by id, and then marked sent. The consumer side
validates each message, quarantines what cannot be stored, and keeps one row
per message key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import encode_json, from_epoch, to_epoch, to_money

LOGIN_COLUMNS = ["id", "login", "balance", "registration_time", "purchase_date"]
# Messages of one key are ordered by these.
ORDER_COLUMNS = ["published_at", "msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_key", "payload", "published_at"]

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Epoch seconds that a timestamp, a 64-bit count of microseconds, can hold.
_EPOCH_MIN, _EPOCH_MAX = -9223372036854, 9223372036853


def register_outbox(logins: DataFrame, status: DataFrame) -> DataFrame:
    """Status table after registration: existing rows unchanged, every login
    without a status row added once as unsent. Idempotent."""
    new = logins.select("id").distinct().join(status.select("id"), "id", "left_anti")
    return status.select("id", "sent_to_kafka").unionByName(
        new.withColumn("sent_to_kafka", F.lit(False))
    )


def purge_orphan_status(status: DataFrame, logins: DataFrame) -> DataFrame:
    """Drop status rows whose login no longer exists."""
    return status.join(logins.select("id"), "id", "left_semi")


def pending_logins(logins: DataFrame, status: DataFrame) -> DataFrame:
    """Logins whose status row says unsent; logins without a row are not pending."""
    unsent = status.filter(~F.col("sent_to_kafka")).select("id")
    return logins.join(unsent, "id", "left_semi").select(*LOGIN_COLUMNS)


def mark_sent(status: DataFrame, sent_ids: DataFrame) -> DataFrame:
    """Set ``sent_to_kafka`` for the sent ids; no row is added or removed."""
    sent = sent_ids.select("id").distinct().withColumn("_sent", F.lit(True))
    return status.join(sent, "id", "left").select(
        "id", (F.col("sent_to_kafka") | F.coalesce("_sent", F.lit(False))).alias("sent_to_kafka")
    )


def requeue_lost(status: DataFrame, logins: DataFrame, replica: DataFrame) -> DataFrame:
    """Set back to unsent the existing logins that are marked sent but missing
    from the replica. No row is added or removed.

    A login is replicated if a replica row has its id, or one without an id
    has its values, with times cut to whole seconds as the consumer stores them.
    """
    keyed = replica.filter("id is not null").select("id")
    by_value = logins.select(
        "id", "login", "balance", *[F.date_trunc("second", c).alias(c) for c in ("registration_time", "purchase_date")]
    )
    unkeyed = replica.filter("id is null").select(*[F.col(c).alias(f"_{c}") for c in LOGIN_COLUMNS[1:]]).distinct()
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LOGIN_COLUMNS[1:]]
    found = keyed.unionByName(by_value.join(unkeyed, equal, "left_semi").select("id"))
    lost = logins.select("id").distinct().join(found, "id", "left_anti").withColumn("_lost", F.lit(True))
    return status.join(lost, "id", "left").select(
        "id", (F.col("sent_to_kafka") & F.col("_lost").isNull()).alias("sent_to_kafka")
    )


def login_messages(pending: DataFrame) -> DataFrame:
    """One message per login: key is the id as text; the payload holds login,
    balance and both times as epoch seconds with the microsecond fraction.
    Nulls are sent as JSON null."""
    body = pending.select(
        F.col("id").cast("string").alias("msg_key"),
        "login",
        F.col("balance"),
        to_epoch("registration_time").alias("registration_time"),
        to_epoch("purchase_date").alias("purchase_date"),
    )
    return body.select(
        "msg_key", encode_json(["login", "balance", "registration_time", "purchase_date"]).alias("payload")
    )


def _payload(messages: DataFrame) -> Column:
    """The parsed payload; null if it is malformed or anything follows its first
    value. Objects may repeat a name; its last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    wrapped = F.try_parse_json(F.concat(F.lit('{"value":'), F.col("payload"), F.lit(',"end":1}')))
    return F.when(F.try_variant_get(wrapped, "$.end", "int") == 1, F.try_variant_get(wrapped, "$.value", "variant"))


def _field_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level JSON field; null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _number_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID") | _is_number(t)


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != "VOID")


def _epoch_time(v: Column, name: str) -> Column:
    x = F.try_variant_get(v, f"$.{name}", "double")
    return F.when(x.between(_EPOCH_MIN, _EPOCH_MAX), from_epoch(x))


def decode_login_messages(messages: DataFrame) -> DataFrame:
    """Decode login payloads and flag whether each can be stored.

    Accepted: a JSON object whose ``login`` is text or null/absent and whose
    ``balance`` and two times are numbers or null/absent, with the balance
    rounded half-up to 2 places fitting ``decimal(9,2)``. Extra fields are
    ignored; times are truncated to whole seconds. Types are read from the
    parsed variant, so a number in a text field (or the reverse) is caught.
    """
    v = _payload(messages)
    t_login, t_bal = _field_type(v, "login"), _field_type(v, "balance")
    t_reg, t_pur = _field_type(v, "registration_time"), _field_type(v, "purchase_date")
    raw_balance = F.try_variant_get(v, "$.balance", "decimal(38,28)")
    balance = to_money(raw_balance)
    reg, pur = _epoch_time(v, "registration_time"), _epoch_time(v, "purchase_date")
    ok = (
        F.schema_of_variant(v).startswith("OBJECT")
        & (t_login.isNull() | t_login.isin("STRING", "VOID"))
        & _number_or_null(t_bal)
        & _number_or_null(t_reg)
        & _number_or_null(t_pur)
        & ~(_present(t_bal) & balance.isNull())
        & ~(_present(t_reg) & reg.isNull())
        & ~(_present(t_pur) & pur.isNull())
    )
    return messages.select(
        *[c for c in MESSAGE_COLUMNS if c in messages.columns],
        F.coalesce(ok, F.lit(False)).alias("accepted"),
        F.col("msg_key").try_cast("bigint").alias("id"),
        F.try_variant_get(v, "$.login", "string").alias("login"),
        balance.alias("balance"),
        reg.alias("registration_time"),
        pur.alias("purchase_date"),
    )


def earliest_messages(decoded: DataFrame) -> DataFrame:
    """Each key's earliest accepted message (published_at, msg_partition,
    msg_offset), as ``row`` beside its ``store_key``. An unkeyed message is its
    payload's, and a rejected one stands for itself. Works on streams, too."""
    place = F.concat_ws(":", "msg_partition", "msg_offset")
    key = (
        F.when(~F.col("accepted"), F.concat(F.lit("r"), place))
        .when(F.col("msg_key").isNotNull(), F.concat(F.lit("k"), "msg_key"))
        .otherwise(F.concat(F.lit("p"), "payload"))
    )
    payload = F.when(~F.col("accepted"), F.col("payload")).alias("payload")  # of use for rejects only
    row = F.struct("accepted", *LOGIN_COLUMNS, *ORDER_COLUMNS, payload)
    return decoded.groupBy(key.alias("store_key")).agg(F.min_by(row, F.struct(*ORDER_COLUMNS)).alias("row"))


def store_once(decoded: DataFrame) -> DataFrame:
    """One row per message key from its earliest accepted message; unkeyed
    messages once per distinct payload with a null id."""
    return earliest_messages(decoded.filter("accepted")).select(*[f"row.{c}" for c in LOGIN_COLUMNS])


def decode_activity_messages(messages: DataFrame) -> DataFrame:
    """Decode activity payloads into ``username, event_type, event_time`` and
    flag them: ``user`` and ``event`` must be text and ``timestamp`` a number."""
    v = _payload(messages)
    t_user, t_event, t_ts = _field_type(v, "user"), _field_type(v, "event"), _field_type(v, "timestamp")
    ts = _epoch_time(v, "timestamp")
    ok = (
        F.schema_of_variant(v).startswith("OBJECT")
        & (t_user == "STRING")
        & (t_event == "STRING")
        & _is_number(t_ts)
        & ts.isNotNull()
    )
    return messages.select(
        *[c for c in MESSAGE_COLUMNS if c in messages.columns],
        F.coalesce(ok, F.lit(False)).alias("accepted"),
        F.try_variant_get(v, "$.user", "string").alias("username"),
        F.try_variant_get(v, "$.event", "string").alias("event_type"),
        ts.alias("event_time"),
    )


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows, target_rows, counts_match``; both counts come
    from one tagged scan, with no join."""
    tagged = source.select(F.lit(True).alias("_src")).unionByName(
        target.select(F.lit(False).alias("_src"))
    )
    return tagged.agg(
        F.count_if(F.col("_src")).alias("source_rows"),
        F.count_if(~F.col("_src")).alias("target_rows"),
    ).withColumn("counts_match", F.col("source_rows") == F.col("target_rows"))


def relay_backlog(logins: DataFrame, status: DataFrame) -> DataFrame:
    """Per registration month of the source logins (null when the time is
    missing): logins sent, pending and without a status row, to watch the
    outbox drain."""
    state = logins.select("id", F.trunc(F.to_date("registration_time"), "month").alias("registration_month")).join(
        status.select("id", "sent_to_kafka"), "id", "left"
    )
    return state.groupBy("registration_month").agg(
        F.count_if(F.col("sent_to_kafka")).alias("sent"),
        F.count_if(~F.col("sent_to_kafka")).alias("pending"),
        F.count_if(F.col("sent_to_kafka").isNull()).alias("unregistered"),
    )
