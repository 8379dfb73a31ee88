"""Scalar column functions: dates, epochs, money, JSON, sizes, keys and text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or space, time with optional seconds and
# fraction, optional 'Z' or numeric offset.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)

# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A UTC timestamp literal that Catalyst folds and pushes into scans."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp")


def calendar_parts(
    df: DataFrame, date_col: str = "transaction_date", month_part: str = "month"
) -> DataFrame:
    """Add ``day_of_week`` (1 = Sunday .. 7) and ``transaction_month``.

    ``month_part="month"`` gives the calendar month; ``"dayofmonth"`` gives the
    day of the month under the same column name, which is what the
    day-of-month spend report groups by.
    """
    part = {"month": F.month, "dayofmonth": F.dayofmonth}[month_part]
    return df.withColumn("day_of_week", F.dayofweek(date_col)).withColumn(
        "transaction_month", part(date_col)
    )


def event_day(ts: str | Column, plus_days: int = 0) -> Column:
    """UTC calendar date of a timestamp, shifted by ``plus_days``."""
    day = F.to_date(_col(ts))
    return F.date_add(day, plus_days) if plus_days else day


def cutoff(ts: Column, days: int) -> Column:
    """``ts`` minus whole days, keeping the time of day."""
    return ts - F.make_dt_interval(F.lit(days))


def to_epoch(ts: str | Column) -> Column:
    """Epoch seconds with the microsecond fraction, as an exact decimal."""
    return (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast(
        "decimal(20,6)"
    )


def from_epoch(c: str | Column, whole_seconds: bool = True) -> Column:
    """Epoch seconds to a timestamp; whole seconds truncate the fraction."""
    c = _col(c)
    if whole_seconds:
        return F.timestamp_seconds(F.floor(c))
    return F.timestamp_micros(F.floor(c * F.lit(1_000_000)))


def parse_timestamp(c: str | Column) -> Column:
    """ISO-8601 date-time text to a timestamp; anything else becomes null.

    Text without an offset is read in the session time zone (UTC).
    """
    c = F.trim(_col(c))
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(c)).otherwise(
        F.lit(None).cast("timestamp")
    )


def format_time(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(_col(c), pattern)


def to_money(c: str | Column, precision: int = 9, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places; null when it does not fit."""
    return F.round(_col(c), scale).try_cast(f"decimal({precision},{scale})")


def encode_json(columns: list[str]) -> Column:
    """One JSON object per row; a null value is written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def parse_tags(c: str | Column) -> Column:
    """JSON text of an array of strings; malformed or null text gives null.

    The array is read as a field with another behind it, since JSON readers
    ignore what follows the first value.
    """
    wrapped = F.concat(F.lit('{"tags":'), _col(c), F.lit(',"end":1}'))
    read = F.from_json(wrapped, "tags array<string>, end int")
    return F.when(read["end"] == 1, read["tags"])


def parse_amount(c: str | Column) -> Column:
    """Trimmed decimal text to a double; empty, NaN and other text give null."""
    c = F.trim(_col(c))
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def format_size(c: str | Column) -> Column:
    """Human-readable size: ``N bytes`` below 1024, else KB, MB or GB.

    The quotient by the unit is exact and rounds half-to-even to 2 places;
    integer arithmetic keeps it exact for any 64-bit size.
    """
    n = _col(c).cast("long")
    kib, mib, gib = 1024, 1024**2, 1024**3
    unit = F.when(n < mib, F.lit(kib)).when(n < gib, F.lit(mib)).otherwise(F.lit(gib))
    suffix = F.when(n < mib, F.lit(" KB")).when(n < gib, F.lit(" MB")).otherwise(F.lit(" GB"))
    scaled = n.cast("decimal(38,0)") * F.lit(100)
    rest = F.pmod(scaled, unit)
    whole = ((scaled - rest) / unit).cast("long")
    up = (rest * 2 > unit) | ((rest * 2 == unit) & (F.pmod(whole, F.lit(2)) == 1))
    hundredths = (whole + F.when(up, 1).otherwise(0)).cast("long")
    text = F.format_string(
        "%d.%02d%s", F.floor(hundredths / 100).cast("long"), F.pmod(hundredths, F.lit(100)), suffix
    )
    return F.when(n < kib, F.concat(n.cast("string"), F.lit(" bytes"))).otherwise(text)


def object_key(prefix: str, name: str | Column, suffix: str = "") -> Column:
    """Join a key prefix and a name with exactly one ``/``.

    A non-empty ``suffix`` goes before the name's extension, so ``a.Csv`` with
    ``_with_filter`` gives ``a_with_filter.Csv``. As with file paths, the
    extension is the text from the last dot, and a name whose only dot leads
    it (``.csv``) has none: it gives ``.csv_with_filter``.
    """
    name = _col(name)
    if suffix:
        name = F.when(
            name.rlike(r"^.+\.[^./]+$"),
            F.regexp_replace(name, r"^(.+)(\.[^./]+)$", "$1" + suffix + "$2"),
        ).otherwise(F.concat(name, F.lit(suffix)))
    head = prefix.rstrip("/")
    return F.concat(F.lit(head + "/"), name) if head else name


def join_text(parts: str | Column) -> Column:
    """Join text pieces with one space and strip Unicode white space at both ends."""
    return F.regexp_replace(F.array_join(_col(parts), " "), r"(?U)^\s+|\s+$", "")


def pad_array(c: str | Column, n: int = 4, fill: str = "0") -> Column:
    """Right-pad an array to ``n`` entries with ``fill``; never truncates."""
    c = _col(c)
    return F.concat(c, F.array_repeat(F.lit(fill), F.greatest(F.lit(n) - F.size(c), F.lit(0))))
