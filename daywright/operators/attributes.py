"""Add date attributes to batch or streaming DataFrames.

Each operator is a plain projection: it preserves every row, needs no calendar join, and also works
for dates outside 1900 to 2099. A null date produces nulls. Use ``prefix`` to add attributes for
several date columns to the same DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.dimension.schema import date_attributes
from daywright.functions import dates
from daywright.functions.columns import ColumnOrName, require_new_columns


def _add_prefixed_columns(
    df: DataFrame, columns: Mapping[str, Column], prefix: str
) -> DataFrame:
    prefixed_cols = {prefix + name: expr for name, expr in columns.items()}
    require_new_columns(df, prefixed_cols)
    return df.withColumns(prefixed_cols)


def with_date_attributes(
    df: DataFrame, date_col: ColumnOrName, names: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add any of the calendar columns that do not depend on holidays."""
    return _add_prefixed_columns(
        df, date_attributes(dates.to_calendar_date(date_col), *names), prefix
    )


def with_date_parts(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add year ``Y``, quarter ``Q``, month ``M`` and day of the month ``D``."""
    return with_date_attributes(df, date_col, ["Y", "Q", "M", "D"], prefix)


def with_week_parts(
    df: DataFrame, date_col: ColumnOrName, week: str = "us", prefix: str = ""
) -> DataFrame:
    """Add the week of the year and the day of the week.

    ``week="us"`` adds the dimension's ``W`` and ``DW``: weeks start on Sunday, which is day 1, and
    week 1 contains January 1. ``week="iso"`` adds ``iso_year``, ``iso_week`` and ``iso_dw``.
    """
    if week == "us":
        return with_date_attributes(df, date_col, ["W", "DW"], prefix)
    if week != "iso":
        raise ValueError(f"week must be 'us' or 'iso', not {week!r}")
    day = dates.to_calendar_date(date_col)
    iso_cols = {
        "iso_year": dates.iso_year(day),
        "iso_week": F.weekofyear(day).cast("smallint"),
        "iso_dw": dates.iso_weekday(day).cast("smallint"),
    }
    return _add_prefixed_columns(df, iso_cols, prefix)


def with_weekend_flag(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``IsWeekend``, true on Saturdays and Sundays."""
    return with_date_attributes(df, date_col, ["IsWeekend"], prefix)


def with_leap_year_flag(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``IsLeapYear``, true on every day of a leap year."""
    return with_date_attributes(df, date_col, ["IsLeapYear"], prefix)


def with_date_keys(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add the integer keys ``YYYYMM`` and ``YYYYMMDD``."""
    return with_date_attributes(df, date_col, ["YYYYMM", "YYYYMMDD"], prefix)


def with_date_names(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``MonthName`` and ``DayName`` in English."""
    return with_date_attributes(df, date_col, ["MonthName", "DayName"], prefix)


def with_month_bounds(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``FirstDayOfMonth`` and ``LastDayOfMonth``."""
    return with_date_attributes(
        df, date_col, ["FirstDayOfMonth", "LastDayOfMonth"], prefix
    )


def with_quarter_bounds(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``FirstDayOfQuarter`` and ``LastDayOfQuarter``."""
    return with_date_attributes(
        df, date_col, ["FirstDayOfQuarter", "LastDayOfQuarter"], prefix
    )


def with_year_bounds(
    df: DataFrame, date_col: ColumnOrName, prefix: str = ""
) -> DataFrame:
    """Add ``FirstDayOfYear`` and ``LastDayOfYear``."""
    return with_date_attributes(
        df, date_col, ["FirstDayOfYear", "LastDayOfYear"], prefix
    )
