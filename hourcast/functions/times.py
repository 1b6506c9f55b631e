"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_DAY = DAY // HOUR

# Time zone used for forecast requests and backups.
DEFAULT_TIMEZONE = "Europe/London"

_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d(?::\d\d)?{_UTC_OFFSET_PATTERN}?\z"
)
_MINUTE_PREFIX_LENGTH = len("YYYY-MM-DDThh:mm")
_SECOND_PREFIX_LENGTH = len("YYYY-MM-DDThh:mm:ss")


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta.resolution


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from `period_number`."""
    return F.timestamp_micros(period_index.cast("long") * to_micros(period))


def micros_since_period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the microseconds elapsed since the start of the period containing `timestamp`."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(period)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def lead_days() -> Column:
    """Return the lead time from `fetched_at` to `time` in whole days, negative for past hours."""
    return F.floor(micros_between("fetched_at", "time") / to_micros(DAY)).cast("int")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC (0-23)."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(HOURS_PER_DAY)).cast("int")


def calendar_day(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the local date of `timestamp` in `zone`."""
    local_time = timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    return F.date_from_unix_date(period_number(local_time, DAY).cast("int"))


def calendar_month(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the first day of the month containing `timestamp` in `zone`."""
    return F.trunc(calendar_day(timestamp, zone), "month")


def calendar_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return F.trunc(calendar_day(timestamp), "week")


def start_of_day(day: Column | str, zone: str = "UTC") -> Column:
    """Return the timestamp at which `day` starts in `zone`."""
    local_time = period_start(F.unix_date(day), DAY)
    return local_time if zone == "UTC" else F.to_utc_timestamp(local_time, zone)


def epoch_ntz() -> Column:
    """Return the Unix epoch as a `timestamp_ntz`, the origin for local time arithmetic."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def parse_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a `YYYY-MM-DDThh:mm[:ss][Z|+hh:mm|-hh:mm]` timestamp, returning null if invalid.

    Values without an offset are interpreted as local time in `zone`. Times in a DST gap use the
    offset from before the transition, and ambiguous times resolve to the earlier instant.
    """

    def to_epoch_seconds(local_time: Column) -> Column:
        return (local_time.try_cast("timestamp_ntz") - epoch_ntz()).cast("long")

    parsed_as_utc = F.timestamp_seconds(to_epoch_seconds(text))
    parsed_in_zone = (
        parsed_as_utc if zone == "UTC" else F.to_utc_timestamp(parsed_as_utc, zone)
    )
    offset = F.when(text.endswith("Z"), "+00:00").otherwise(
        F.right(text, F.lit(len("+hh:mm")))
    )
    offset_seconds = offset.try_cast("interval hour to minute").cast("long") * 60
    parsed_with_offset = F.timestamp_seconds(
        to_epoch_seconds(F.regexp_replace(text, rf"{_UTC_OFFSET_PATTERN}\z", ""))
        - offset_seconds
    )
    lacks_offset = F.octet_length(text).isin(
        _MINUTE_PREFIX_LENGTH, _SECOND_PREFIX_LENGTH
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.when(lacks_offset, parsed_in_zone).otherwise(parsed_with_offset),
    )
