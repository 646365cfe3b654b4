"""Parse, shift and format timestamps independently of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.numbers import parse_number
from sluiceway.functions.regex import full_match

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)

_HOUR_AND_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339 = (
    rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt]{_HOUR_AND_MINUTE}:[0-5][0-9](?:\.[0-9]+)?"
    rf"(?:[Zz]|[+-]{_HOUR_AND_MINUTE})"
)


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def seconds(num_seconds: float | None) -> timedelta | None:
    """Convert seconds to a timedelta, passing None through."""
    return None if num_seconds is None else num_seconds * SECOND


def shift_time(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Add ``span`` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(span))


def to_local_time(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in the given time zone, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def start_of_day(day: Column, zone: str = "UTC") -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    zero = F.lit(0)
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), zero, zero, zero, F.lit(zone)
    )


def format_time(timestamp: ColumnOrName, pattern: str, zone: str = "UTC") -> Column:
    """Format a timestamp in the given time zone.

    Uses ``to_csv``, which accepts a time zone option, because ``date_format`` always uses the session time zone.
    """
    options = {"timestampFormat": pattern, "timeZone": zone, "sep": "\x1f"}
    return F.when(
        as_column(timestamp).isNotNull(),
        F.to_csv(F.struct(as_column(timestamp).alias("time")), options),
    )


def parse_time(text: ColumnOrName, pattern: str, zone: str = "UTC") -> Column:
    """Parse a local time in the given time zone using ``pattern``; return null if malformed or invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit(f" {zone}")), F.lit(f"{pattern} VV"))


def parse_message_time(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds (up to 13 digits) or RFC 3339 truncated to milliseconds; otherwise return null."""
    epoch_millis = parse_number(text, "[0-9]{1,13}", "long")
    return F.timestamp_millis(
        F.coalesce(epoch_millis, _rfc_3339_millis(as_column(text)))
    )


def _rfc_3339_millis(text: Column) -> Column:
    """Parse RFC 3339 to epoch milliseconds by position, because Spark's parser rejects offsets beyond 18 hours."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("long")

    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    sign = F.substring(text, -6, 1)
    abs_offset = parse_two_digits(-5) * 60 + parse_two_digits(-2)
    offset = F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    minutes = (days * 24 + parse_two_digits(12)) * 60 + parse_two_digits(15) - offset
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]{1,3})", 1), 3, "0").try_cast(
        "long"
    )
    return F.when(
        full_match(text, _RFC_3339),
        (minutes * 60 + parse_two_digits(18)) * 1000 + fraction,
    )
