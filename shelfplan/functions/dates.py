"""Date and time helpers shared by every operator.

Weekdays are ISO numbers, Monday = 1.  Plan weeks run Thursday to Wednesday,
calendar weeks Monday to Sunday.  Calendar dates of timestamps are taken in UTC
from the stored instant, so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

THURSDAY = 3  # Spark's weekday(): Monday = 0 ... Sunday = 6


def parse_date(value: object) -> _dt.date | None:
    """Accept a date, a datetime, 'YYYY-MM-DD' or 'YYYYMMDD'; None stays None."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a date: {value!r}")


def parse_instant(value: object) -> _dt.datetime | None:
    """Accept an aware or naive datetime or an ISO string; naive means UTC."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        moment = value
    elif isinstance(value, _dt.date):
        moment = _dt.datetime(value.year, value.month, value.day)
    else:
        moment = _dt.datetime.fromisoformat(str(value).strip().replace(" UTC", "").replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def instant_lit(value: object) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    moment = parse_instant(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (moment - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def iso_weekday(day: Column) -> Column:
    """ISO weekday number, Monday = 1 ... Sunday = 7."""
    return (F.weekday(day) + 1).cast("int")


def monday_on_or_before(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def thursday_on_or_before(day: Column) -> Column:
    """Start of the Thursday-to-Wednesday plan week holding ``day``."""
    return F.date_sub(day, (F.weekday(day) + (7 - THURSDAY)) % 7)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")


def plan_days(first_day: object, day_count: int) -> tuple[_dt.date, _dt.date]:
    """First and last day of a horizon of ``day_count`` days; rejects fewer than one."""
    if day_count is None or int(day_count) < 1:
        raise ValueError(f"day_count must be at least 1, got {day_count!r}")
    first = parse_date(first_day)
    return first, first + _dt.timedelta(days=int(day_count) - 1)


def weekly_starts(first: object, last: object) -> list[_dt.date]:
    """Week starts every 7 days from ``first`` through ``last``."""
    start, end = parse_date(first), parse_date(last)
    out = []
    day = start
    while day <= end:
        out.append(day)
        day += _dt.timedelta(days=7)
    return out
