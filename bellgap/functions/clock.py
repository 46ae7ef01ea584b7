"""Exchange time.

Every time is a `timestamp_ntz` and is never converted to an instant on the way, so neither the
session's time zone nor daylight saving can move a bar.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc, window

from bellgap.settings import BAR_MINUTES, SESSION_CLOSE, SESSION_OPEN, UTC_OFFSET

BAR_DURATION = timedelta(minutes=BAR_MINUTES)


def time_to_timedelta(clock: time) -> timedelta:
    """The length of time from midnight to `clock`."""
    return datetime.combine(date.min, clock) - datetime.min


def timestamp_ntz_literal(value: datetime) -> Column:
    """A literal time without a zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_to_local(utc: Column, offset: timedelta = UTC_OFFSET) -> Column:
    """The exchange's wall clock at a UTC time."""
    return utc + lit(offset)


def is_in_local_date_range(utc: Column, start: date, end: date) -> Column:
    """Whether a UTC time falls on a local date from `start` up to but excluding `end`.

    The bounds are shifted instead of the column, so the test reaches the file scan.
    """
    low, high = (
        combine_date_time(lit(str(day)), time.min) - lit(UTC_OFFSET)
        for day in (start, end)
    )
    return (utc >= low) & (utc < high)


def combine_date_time(day: Column, clock: time) -> Column:
    """The time `clock` on the date `day`."""
    return day.cast("timestamp_ntz") + lit(time_to_timedelta(clock))


def time_of_day(local: Column) -> Column:
    """The interval since midnight, exact to the microsecond."""
    return local - local.cast("date").cast("timestamp_ntz")


def is_before_time(local: Column, clock: time) -> Column:
    """Whether a time lies strictly before `clock` on its own date."""
    return time_of_day(local) < lit(time_to_timedelta(clock))


def is_in_time_range(local: Column, clocks: tuple[time, time]) -> Column:
    """Whether a time lies in a clock range, both ends included."""
    return time_of_day(local).between(
        *(lit(time_to_timedelta(clock)) for clock in clocks)
    )


def is_in_session(local: Column) -> Column:
    """Whether a time lies from the open up to but excluding the close."""
    return ~is_before_time(local, SESSION_OPEN) & is_before_time(local, SESSION_CLOSE)


def minutes_since_open(local: Column) -> Column:
    """Minutes from that day's open, with fractions; negative before it."""
    elapsed = time_of_day(local) - lit(time_to_timedelta(SESSION_OPEN))
    # An interval casts to its whole seconds, so scale it first to keep the microseconds.
    return (elapsed * 1_000_000).cast("bigint") / 60_000_000


def get_slot_index(local: Column, minutes: int | Column = BAR_MINUTES) -> Column:
    """The number of the period that holds a time, counted from 0 at the open."""
    return floor(minutes_since_open(local) / minutes).cast("int")


def get_slot_start(
    day: Column, slot: Column, minutes: int | Column = BAR_MINUTES
) -> Column:
    """The time at which a numbered period of `day` begins."""
    return combine_date_time(day, SESSION_OPEN) + lit(timedelta(minutes=1)) * (
        slot * minutes
    )


def count_slots_before(clock: time) -> int:
    """How many five-minute slots begin from the open up to but excluding `clock`."""
    return max(
        0,
        -((time_to_timedelta(SESSION_OPEN) - time_to_timedelta(clock)) // BAR_DURATION),
    )


def floor_timestamp(value: Column, length: timedelta = BAR_DURATION) -> Column:
    """A time rounded down to a multiple of `length`."""
    return window(value, f"{int(length.total_seconds())} seconds")["start"]


def week_start(day: Column) -> Column:
    """The Monday of a date's week."""
    return trunc(day, "week")


def epoch_seconds(utc: Column) -> Column:
    """Whole seconds from the start of 1970 to a UTC time."""
    return (utc - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint")
