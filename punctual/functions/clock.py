"""Conversions between timestamps, local dates and timetable times.

Durations stay in integer microseconds until they are reported, so threshold comparisons are
exact. No function depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

DEFAULT_ZONE = "America/Los_Angeles"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Longer than any DST shift, and much shorter than the interval between DST transitions.
_DST_MARGIN_MICROS = 3 * MICROS_PER_HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide a 62-bit integer. Unlike `div`, this also rounds negative values down."""
    bias = 2**62 // divisor
    return call_function("div", value + bias * divisor, lit(divisor)) - bias


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _to_local_micros(instant: Column | str, zone: Column | str) -> Column:
    return unix_micros(from_utc_timestamp(instant, zone))


def local_date(instant: Column | str, zone: Column | str) -> Column:
    """Return the calendar date of `instant` in `zone`."""
    return date_from_unix_date(
        floor_div(_to_local_micros(instant, zone), MICROS_PER_DAY).cast("int")
    )


def local_hour(instant: Column | str, zone: Column | str) -> Column:
    """Return the hour (0 to 23) of `instant` in `zone`."""
    return (
        pmod(_to_local_micros(instant, zone), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR
    ).cast("int")


def service_date(zone: Column | str) -> Column:
    """Return a ping's service date: the feed's start date, or else the local date received."""
    return coalesce("start_date", local_date("received_at", zone))


def to_timetable_micros(
    instant: Column | str, day: Column | str, zone: Column | str
) -> Column:
    """Convert `instant` to wall-clock microseconds since midnight at the start of `day`."""
    return _to_local_micros(instant, zone) - unix_date(day) * MICROS_PER_DAY


def scheduled_micros(
    day: Column | str, offset_micros: Column, zone: Column | str
) -> Column:
    """Convert a wall-clock offset from midnight on `day` in `zone` to epoch microseconds.

    Ambiguous or nonexistent times at a DST transition are treated as standard time. Spark resolves
    an ambiguous time to its first occurrence, so the UTC offset in effect a few hours later is
    preferred whenever it gives the same wall-clock time.
    """
    wall_micros = unix_date(day) * MICROS_PER_DAY + offset_micros

    def to_utc_micros(local_micros: Column) -> Column:
        return unix_micros(to_utc_timestamp(timestamp_micros(local_micros), zone))

    second_occurrence = (
        to_utc_micros(wall_micros + _DST_MARGIN_MICROS) - _DST_MARGIN_MICROS
    )
    matches_wall_time = (
        _to_local_micros(timestamp_micros(second_occurrence), zone) == wall_micros
    )
    return when(matches_wall_time, second_occurrence).otherwise(
        to_utc_micros(wall_micros)
    )


def scheduled_micros_sql(wall_micros: str, zone: str) -> str:
    """Return the `scheduled_micros` logic as a SQL string, as required for a SQL function body."""

    def to_utc_micros_sql(shift_micros: int) -> str:
        local_timestamp = f"timestamp_micros({wall_micros} + {shift_micros})"
        return (
            f"unix_micros(to_utc_timestamp({local_timestamp}, {zone})) - {shift_micros}"
        )

    second_occurrence = to_utc_micros_sql(_DST_MARGIN_MICROS)
    local_micros = f"unix_micros(from_utc_timestamp(timestamp_micros({second_occurrence}), {zone}))"
    return f"if({local_micros} = {wall_micros}, {second_occurrence}, {to_utc_micros_sql(0)})"
