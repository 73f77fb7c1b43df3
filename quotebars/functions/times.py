"""UTC timestamp arithmetic and ISO 8601 parsing and formatting.

All calculations are epoch-based, so window and day boundaries do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotebars.functions.text import matches

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def instant(now: datetime | None) -> Column:
    """Return `now` as a timestamp literal, or the processing time if None. A fixed value makes runs reproducible."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone")
    return F.timestamp_micros(
        F.lit((now - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1))
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`; negative before 1970."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of `date` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def format_instant(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601, e.g. `2024-01-02T10:00:05Z`, with fractional seconds only if nonzero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_NTZ_EPOCH)
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and `Z` or an offset, truncated to microseconds; null if invalid."""
    return F.when(matches(text, _ISO_INSTANT), text.try_cast("timestamp"))


def parse_utc(date: Column, time: Column) -> Column:
    """Parse `YYYY-MM-DD` and `HH:MM[:SS[.fffffffff]]` as a UTC timestamp; null if either is invalid."""
    iso_text = F.concat(
        date, F.lit("T"), time, F.when(F.octet_length(time) == 5, ":00Z").otherwise("Z")
    )
    return parse_instant(iso_text)
