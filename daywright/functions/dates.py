"""Date attributes that do not depend on a holiday schedule. All return null for a null date."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from daywright.functions.columns import ColumnOrName, as_column, div

DateLike = date | str

# Inclusive bounds of the standard date dimension.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# English names are hardcoded so they do not depend on the locale or time zone.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(1, 8)


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO 8601 string to a ``date``."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    return value.date() if isinstance(value, datetime) else value


def as_date_range(start: DateLike, end: DateLike) -> tuple[date, date]:
    """Convert both bounds to dates, raising ``ValueError`` if ``start`` is after ``end``."""
    start_date = as_date(start)
    end_date = as_date(end)
    if start_date > end_date:
        raise ValueError(f"the range is reversed: {start_date} is after {end_date}")
    return start_date, end_date


def date_literal(value: DateLike) -> Column:
    """Build a date literal that is independent of the system time zone."""
    return F.expr(f"DATE '{as_date(value).isoformat()}'")


def to_calendar_date(column: ColumnOrName) -> Column:
    """Cast a date or timestamp to a date. Only zoned timestamps depend on the session time zone."""
    return as_column(column).cast("date")


def in_range(
    day: Column, start: DateLike = FIRST_DAY, end: DateLike = LAST_DAY
) -> Column:
    """Return whether ``day`` is in the inclusive range, by default the standard dimension's."""
    return day.between(date_literal(start), date_literal(end))


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def iso_year(day: Column) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return F.date_part(F.lit("YEAROFWEEK"), day)


def week_of_year(day: Column) -> Column:
    """Return the Sunday-based week number. Week 1 contains January 1; leap years can reach 54."""
    return div(F.dayofyear(day) - F.dayofweek(day) + 13, 7)


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or Sunday."""
    return iso_weekday(day) >= SATURDAY


def is_leap_year(day: Column) -> Column:
    """Return whether ``day`` falls in a leap year."""
    return F.dayofyear(last_day_of_year(day)) == 366


def month_key(day: Column) -> Column:
    """Return the month as a YYYYMM integer key."""
    return F.year(day) * 100 + F.month(day)


def day_key(day: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def day_from_key(key: Column) -> Column:
    """Convert an eight-digit YYYYMMDD integer key to a date, or null if it is invalid."""
    key = key.try_cast("int")
    year = div(key, 10_000)
    month = div(key, 100) % 100
    dom = key % 100
    # make_date fails the job on invalid dates. Date arithmetic rolls over to another month instead.
    month_offset = ((year - FIRST_DAY.year) * 12 + month - 1).cast("int")
    day = F.date_add(F.add_months(date_literal(FIRST_DAY), month_offset), dom - 1)
    return F.when(year.between(1000, 9999) & (F.month(day) == month), day)


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return F.elt(F.month(day), *map(F.lit, MONTH_NAMES))


def day_name(day: Column) -> Column:
    """Return the full English weekday name."""
    return F.elt(iso_weekday(day), *map(F.lit, DAY_NAMES))


def last_day_of_quarter(day: Column) -> Column:
    """Return the last day of the calendar quarter containing ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def last_day_of_year(day: Column) -> Column:
    """Return December 31 of the year containing ``day``."""
    return F.make_date(F.year(day), F.lit(12), F.lit(31))


def weekday_on_or_after(day: Column, weekday: Column | int) -> Column:
    """Return the first date on or after ``day`` that falls on the ISO ``weekday``."""
    return F.date_add(day, F.pmod(weekday - iso_weekday(day), 7))


def month_index(day: Column) -> Column:
    """Return the months since January of year 0. Unlike YYYYMM, the index has no gaps."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(div(index, 12).cast("int"), index % 12 + 1, F.lit(1))
