"""Parse time-of-day strings such as ``2:15`` and derive weekdays from ordinal days."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, sin, substring_index, when

from panelcast.settings import DAYS_PER_WEEK

HOURS_PER_DAY = 24
SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = HOURS_PER_DAY * SLOTS_PER_HOUR

_VALID_CLOCK_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_LEADING_ZERO_PATTERN = r"(?:\A|:)0[0-9]"


def is_valid(clock: Column) -> Column:
    """Return whether the string is exactly ``hour:minute``, each with one or two ASCII digits."""
    return clock.rlike(_VALID_CLOCK_PATTERN)


def is_padded(clock: Column) -> Column:
    """Return whether the time string is valid and zero-padded, as in ``02:15``."""
    return is_valid(clock) & clock.rlike(_LEADING_ZERO_PATTERN)


def minute_of_day(clock: Column) -> Column:
    """Return the minutes since midnight, or null for an invalid time."""
    hours = substring_index(clock, ":", 1).try_cast("int")
    minutes = substring_index(clock, ":", -1).try_cast("int")
    return when(is_valid(clock), hours * 60 + minutes)


def minute(clock: Column) -> Column:
    """Return the minute of the hour, or null for an invalid time."""
    return minute_of_day(clock) % 60


def time_slot(clock: Column, slot_minutes: int = SLOT_MINUTES) -> Column:
    """Return the zero-based time slot of the day, or null for an invalid time."""
    return (minute_of_day(clock) / slot_minutes).cast("int")


def hour_of_slot(slot: Column) -> Column:
    """Return the hour that contains a 15-minute slot."""
    return (slot / SLOTS_PER_HOUR).cast("int")


def period(hour: Column, hours: int = 6) -> Column:
    """Bucket the hour into zero-based periods of ``hours`` hours each."""
    return (hour / hours).cast("int")


def in_hour_range(hour: Column, start: int, end: int) -> Column:
    """Return 1 if the hour is in ``[start, end]``, else 0. The range may wrap past midnight."""
    in_range = (
        hour.between(start, end) if start <= end else (hour >= start) | (hour <= end)
    )
    return in_range.cast("int")


def cyclic_encode(position: Column, cycle_length: int) -> tuple[Column, Column]:
    """Encode a cyclical value as sine and cosine, so the cycle's end is adjacent to its start."""
    angle = position * (2 * math.pi) / cycle_length
    return sin(angle), cos(angle)


def weekday(day: Column) -> Column:
    """Return the weekday of an ordinal day (day 1 is weekday 0), or null before day 1."""
    return when(day >= 1, (day.cast("bigint") - 1) % DAYS_PER_WEEK)
