"""Timestamp, time slot and date part expressions. Date parts use the session time zone (UTC)."""

from __future__ import annotations

from kerbflow.functions.scalars import literal, is_between

MICROS_PER_SECOND = 1_000_000

# Supported timestamp range: the start of year 1 to the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*+(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)\s*+\z"
)


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = is_between(seconds, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return f"timestamp_seconds(IF({in_range}, {seconds}, NULL))"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = is_between(
        millis, MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999
    )
    return f"timestamp_millis(IF({in_range}, {millis}, NULL))"


def from_iso_text(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with ``Z`` or an offset, at millisecond precision.

    Return null for any other format, a missing time zone or an invalid date.
    """
    timestamp = f"try_cast(IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {text}, NULL) AS TIMESTAMP)"
    return f"timestamp_millis(unix_millis({timestamp}))"


def time_slot_index(time: str, seconds: int) -> str:
    """Return the index of the slot containing the timestamp. Slot 0 starts at the epoch."""
    return f"floor(unix_seconds({time}) / {seconds})"


def slot_start(time: str, seconds: int) -> str:
    """Truncate the timestamp to the start of its epoch-aligned slot."""
    return f"timestamp_seconds({time_slot_index(time, seconds)} * {seconds})"


def add_seconds(time: str, seconds: str | int) -> str:
    """Add an integer number of seconds to the timestamp."""
    return f"timestamp_micros(unix_micros({time}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND})"


def week_start(time: str, sunday_looks_ahead: bool = False) -> str:
    """Return the Monday on or before the date.

    With ``sunday_looks_ahead``, Sunday maps to the following Monday, as in legacy reports.
    """
    offset_days = f"dayofweek({time}) - 2" if sunday_looks_ahead else f"weekday({time})"
    return f"date_sub(to_date({time}), {offset_days})"


def year_month(time: str) -> str:
    """Format the timestamp as ``yyyy-MM``."""
    return f"date_format({time}, 'yyyy-MM')"


def to_local_time(time: str, time_zone: str) -> str:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving."""
    return f"from_utc_timestamp({time}, {literal(time_zone)})"


def calendar_features(time: str) -> dict[str, str]:
    """Return the demand model's calendar features by name. ``day_of_week`` starts at Sunday = 1."""
    return {
        "hour_of_day": f"hour({time})",
        "day_of_week": f"dayofweek({time})",
        "is_weekend": f"dayofweek({time}) IN (1, 7)",
        "is_friday": f"dayofweek({time}) = 6",
    }
