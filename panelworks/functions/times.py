"""Helpers for dates, timezone-naive timestamps and time steps. Results are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    dayofmonth,
    expr,
    floor,
    last_day,
    least,
    lit,
    month,
    sequence,
    timestamp_add,
    transform,
    weekday,
    when,
    year,
)

HOURS_PER_DAY = 24
EPOCH = dt.datetime(1970, 1, 1)

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YMD = r"\A(?!0000)[0-9]{8}\z"
_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_ymd(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` as a date. Return null unless the input is exactly eight digits forming a valid date."""
    text = _to_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_YMD), iso_date.try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp. Return null for other formats and invalid timestamps."""
    text = _to_column(text)
    return when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def compose_time(date: Column | str, hour: Column | str) -> Column:
    """Combine a date and an hour into a timestamp."""
    return timestamp_add("HOUR", hour, _to_column(date).cast("timestamp_ntz"))


def epoch_seconds(time: Column | str) -> Column:
    """Convert a date or timestamp to seconds since the epoch, without time zone conversion."""
    return (_to_column(time).cast("timestamp_ntz") - expr(_EPOCH_SQL)).cast("bigint")


def hour_step(time: Column | str) -> Column:
    """Convert a timestamp to its hourly step: hours since the epoch, rounded down."""
    return floor(epoch_seconds(time) / 3600)


def step_time(step: Column | str, unit: str = "hour") -> Column:
    """Return the start timestamp of a time step."""
    return timestamp_add(unit.upper(), step, expr(_EPOCH_SQL))


def step_of(time: dt.datetime, unit: str = "hour") -> int:
    """Return the time step that contains a Python datetime."""
    if unit == "month":
        return (time.year - EPOCH.year) * 12 + time.month - 1
    return (time - EPOCH) // dt.timedelta(hours=1)


def day_steps(start_date: dt.date, end_date: dt.date) -> tuple[int, int]:
    """Return the first and last hourly steps of an inclusive date range."""
    return step_of(dt.datetime.combine(start_date, dt.time.min)), step_of(
        dt.datetime.combine(end_date, dt.time.max)
    )


def elapsed_features(time: Column | str, origin_step: int) -> list[Column]:
    """Return ``hours_from_start`` (truncated) and ``days_from_start`` (floored) since the hourly ``origin_step``."""
    seconds = epoch_seconds(time) - origin_step * 3600
    return [
        (seconds / 3600).cast("bigint").alias("hours_from_start"),
        floor(seconds / 86400).alias("days_from_start"),
    ]


def calendar_features(time: Column | str) -> list[Column]:
    """Return ``hour``, ``day`` (of the month), ``day_of_week`` (Monday is 0) and ``month`` columns."""
    return [
        F.hour(time).alias("hour"),
        dayofmonth(time).alias("day"),
        weekday(time).alias("day_of_week"),
        month(time).alias("month"),
    ]


def month_index(date: Column | str, base_year: int) -> Column:
    """Return a running month index where January of ``base_year`` is 1."""
    return ((year(date) - base_year) * 12 + month(date)).cast("bigint")


def calendar_days(date: Column | str) -> Column:
    """Return an array of all dates in the month containing ``date``."""
    return last_n_days(date, 31)


def last_n_days(date: Column | str, n: int = 14) -> Column:
    """Return an array of the last ``n`` dates in the calendar month containing ``date``."""
    month_end = last_day(date)
    num_days = least(dayofmonth(month_end), lit(n))
    return transform(
        sequence(num_days - 1, lit(0)), lambda offset: date_sub(month_end, offset)
    )
