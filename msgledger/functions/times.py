"""Timestamp and date helpers. Time zones are explicit; the session time zone is never used."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    month,
    regexp_replace,
    timestamp_millis,
    to_utc_timestamp,
    translate,
    trunc,
    unix_date,
    unix_millis,
    when,
    year,
)

from msgledger.functions.columns import ColumnOrName, as_column, bind_once

UTC = "UTC"
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Inclusive epoch millisecond bounds for years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Spark's cast accepts many other formats, so validate the format before casting.
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def from_epoch_ms(ms: Column) -> Column:
    """Convert untrusted epoch milliseconds to a timestamp, or null outside years 1 to 9999."""
    return bind_once(
        ms, lambda n: when(n.between(MIN_EPOCH_MS, MAX_EPOCH_MS), timestamp_millis(n))
    )


def truncate_to_ms(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(ts))


def parse_local_timestamp(text: ColumnOrName, zone: str = UTC) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` in ``zone``, returning null for invalid input."""
    parsed_as_utc = concat(text, lit("Z")).try_cast("timestamp")
    return when(
        as_column(text).rlike(_LOCAL_TIMESTAMP_PATTERN),
        to_utc_timestamp(parsed_as_utc, zone),
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO 8601 with ``Z`` or an offset to millisecond precision; return null if invalid."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    ms = unix_millis(with_seconds.try_cast("timestamp"))
    return when(as_column(text).rlike(_ISO_TIMESTAMP_PATTERN), from_epoch_ms(ms))


def to_local_date(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    local_ts = ts if zone == UTC else from_utc_timestamp(ts, zone)
    return date_from_unix_date(floor(unix_millis(local_ts) / DAY_MS).cast("int"))


def utc_month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(to_local_date(ts), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a month index that increases by 1 with each calendar month."""
    return year(day) * 12 + month(day)


def start_of_day(day: ColumnOrName, zone: str = UTC) -> Column:
    """Return the timestamp at which a calendar date begins in ``zone``."""
    return to_utc_timestamp(
        timestamp_millis(unix_date(day).cast("long") * DAY_MS), zone
    )
