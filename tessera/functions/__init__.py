"""Column expressions used across the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tessera.functions.columns import (
    calendar_parts,
    cutoff,
    encode_json,
    event_day,
    format_size,
    format_time,
    from_epoch,
    join_text,
    object_key,
    pad_array,
    parse_amount,
    parse_tags,
    parse_timestamp,
    timestamp_literal,
    to_epoch,
    to_money,
)
