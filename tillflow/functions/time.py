"""Column expressions for epoch-aligned windows, UTC dates and ISO-8601 strings.

The arithmetic uses microseconds since the Unix epoch, so it floors correctly before 1970 and does
not depend on the session time zone.
"""

from datetime import timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for ISO-8601 timestamps in extended format.
_DATE = r"\d{4}-\d\d-\d\d"
_TO_MINUTE = _DATE + r"[T ]\d\d:\d\d"
_TO_SECOND = _TO_MINUTE + r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(length: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return length // timedelta(microseconds=1)


def format_interval(length: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and windows."""
    return f"{to_micros(length)} microseconds"


def _floor_micros(time: Column | str, length: timedelta) -> Column:
    if length <= timedelta(0):
        raise ValueError(f"a window needs a positive length, not {length}")
    epoch_micros = F.unix_micros(time)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(length)))


def floor_time(time: Column | str, length: timedelta) -> Column:
    """Return the inclusive start of the tumbling window containing ``time``."""
    return F.timestamp_micros(_floor_micros(time, length))


def window_number(time: Column | str, length: timedelta) -> Column:
    """Return the index of the window containing ``time``; window 0 starts at the epoch."""
    return F.call_function("div", _floor_micros(time, length), F.lit(to_micros(length)))


def shift_time(time: Column | str, delta: timedelta) -> Column:
    """Add an exact duration to ``time``, regardless of DST or other clock changes."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1_000_000


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(window_number(time, HOUR), F.lit(24)).cast("int")


def local_day(time: Column | str, zone: Column) -> Column:
    """Return the local date in ``zone``."""
    return utc_day(F.from_utc_timestamp(time, zone))


def local_hour(time: Column | str, zone: Column) -> Column:
    """Return the local hour of the day in ``zone``."""
    return utc_hour(F.from_utc_timestamp(time, zone))


@cache
def _iana_zone_names() -> str:
    return ",".join(sorted(available_timezones()))


def valid_time_zone(zone: Column) -> Column:
    """Return ``zone`` if it is an IANA time zone supported by the JVM, otherwise null."""
    is_iana_name = F.array_contains(F.split(F.lit(_iana_zone_names()), ","), zone)
    probe_parts = [F.lit(part) for part in (2000, 1, 1, 12, 0, 0)]
    return F.when(
        is_iana_name, F.when(F.try_make_timestamp(*probe_parts, zone).isNotNull(), zone)
    )


def iso_text(time: Column | str) -> Column:
    """An instant as UTC text without a zone, such as ``2026-03-02T09:05:00``."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(time)
    utc_ntz = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no zone; null if invalid.

    The format is validated first, because a plain cast also accepts a bare year or time of day.
    """
    normalized = (
        F.when(text.rlike(rf"^{_TO_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_TO_SECOND}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_TO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"^{_TO_MINUTE}{_ZONE}\z"),
            F.regexp_replace(text, _TO_MINUTE, "$0:00"),
        )
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
