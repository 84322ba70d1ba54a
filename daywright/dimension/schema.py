"""Schema of the date dimension: 29 columns with their types, descriptions and constraints."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from daywright.functions import dates, text

_DATE = DateType()
_FLAG = BooleanType()
_SMALL = ShortType()
_INT, _TEXT = IntegerType(), StringType()


def _make_field(
    name: str,
    data_type: DataType,
    comment: str,
    required: bool = True,
    unique: bool = False,
    max_length: int | None = None,
) -> StructField:
    # Parquet does not enforce constraints, so store them as metadata and validate on publish.
    metadata = {"comment": comment, "required": required, "unique": unique}
    if max_length is not None:
        metadata["max_length"] = max_length
    return StructField(name, data_type, metadata=metadata)


CALENDAR_SCHEMA = StructType(
    [
        _make_field(
            "CalendarDate", _DATE, "The day that this row describes", unique=True
        ),
        _make_field(
            "IsWeekend", _FLAG, "True on Saturdays and Sundays, whatever the schedule"
        ),
        _make_field(
            "IsHoliday",
            _FLAG,
            "True if a holiday rule matches the day, on weekends too",
        ),
        _make_field("IsLeapYear", _FLAG, "True on every day of a year with 366 days"),
        _make_field("Y", _SMALL, "The year"),
        _make_field("Q", _SMALL, "The quarter, from 1 to 4"),
        _make_field("M", _SMALL, "The month, from 1 to 12"),
        _make_field(
            "W", _SMALL, "The week, from 1 to 54; January 1 and each Sunday start one"
        ),
        _make_field("D", _SMALL, "The day of the month, from 1 to 31"),
        _make_field("DW", _SMALL, "The weekday, from Sunday 1 to Saturday 7"),
        _make_field(
            "BD",
            _SMALL,
            "Place among the month's business days, if any",
            required=False,
        ),
        _make_field("BDM", _SMALL, "How many business days the whole month has"),
        _make_field("YYYYMM", _INT, "Integer key of the month"),
        _make_field("YYYYMMDD", _INT, "Integer key of the day", unique=True),
        _make_field("MonthName", _TEXT, "The month's full English name", max_length=15),
        _make_field("DayName", _TEXT, "The weekday's full English name", max_length=15),
        _make_field("FirstDayOfMonth", _DATE, "The day on which the month starts"),
        _make_field("LastDayOfMonth", _DATE, "The day on which the month ends"),
        _make_field(
            "FirstBusinessDayOfMonth", _DATE, "The month's earliest business day"
        ),
        _make_field("LastBusinessDayOfMonth", _DATE, "The month's latest business day"),
        _make_field("FirstDayOfQuarter", _DATE, "The day on which the quarter starts"),
        _make_field("LastDayOfQuarter", _DATE, "The day on which the quarter ends"),
        _make_field(
            "FirstBusinessDayOfQuarter", _DATE, "The quarter's earliest business day"
        ),
        _make_field(
            "LastBusinessDayOfQuarter", _DATE, "The quarter's latest business day"
        ),
        _make_field("FirstDayOfYear", _DATE, "January 1 of the year"),
        _make_field("LastDayOfYear", _DATE, "December 31 of the year"),
        _make_field(
            "FirstBusinessDayOfYear", _DATE, "The year's earliest business day"
        ),
        _make_field("LastBusinessDayOfYear", _DATE, "The year's latest business day"),
        _make_field(
            "HolidayName",
            _TEXT,
            "The first matching holiday",
            required=False,
            max_length=100,
        ),
    ]
)

CALENDAR_COLUMNS = tuple(CALENDAR_SCHEMA.names)
REQUIRED_COLUMNS = tuple(f.name for f in CALENDAR_SCHEMA if f.metadata["required"])
UNIQUE_COLUMNS = tuple(f.name for f in CALENDAR_SCHEMA if f.metadata["unique"])
MAX_LENGTHS = {
    f.name: f.metadata["max_length"]
    for f in CALENDAR_SCHEMA
    if "max_length" in f.metadata
}
BUSINESS_BOUNDS = tuple(name for name in CALENDAR_COLUMNS if "BusinessDayOf" in name)

_DEFAULTS = {"IsWeekend": False, "IsHoliday": False}

_DATE_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "IsWeekend": dates.is_weekend,
    "IsLeapYear": dates.is_leap_year,
    "Y": F.year,
    "Q": F.quarter,
    "M": F.month,
    "W": dates.week_of_year,
    "D": F.dayofmonth,
    "DW": F.dayofweek,
    "YYYYMM": dates.month_key,
    "YYYYMMDD": dates.day_key,
    "MonthName": dates.month_name,
    "DayName": dates.day_name,
    "FirstDayOfMonth": lambda day: F.trunc(day, "month"),
    "LastDayOfMonth": F.last_day,
    "FirstDayOfQuarter": lambda day: F.trunc(day, "quarter"),
    "LastDayOfQuarter": dates.last_day_of_quarter,
    "FirstDayOfYear": lambda day: F.trunc(day, "year"),
    "LastDayOfYear": dates.last_day_of_year,
}


def date_attributes(day: Column, *names: str) -> dict[str, Column]:
    """Build the named calendar columns that depend only on the date, cast to their schema types."""
    return {
        name: _DATE_ATTRIBUTES[name](day).cast(
            CALENDAR_SCHEMA[name].dataType.simpleString()
        )
        for name in names
    }


def _cast_to_declared_type(
    value: Column, source_type: DataType, target: StructField
) -> Column:
    if isinstance(source_type, StringType):
        if target.dataType == _DATE:
            return text.parse_date(value)
        if target.dataType == _FLAG:
            return text.parse_flag(value)
        if target.name == "YYYYMMDD":
            return text.parse_day_key(value)
    return value.try_cast(target.dataType.simpleString())


def conform_calendar(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform ``df`` to the calendar's columns, order and types, with the ``keep`` columns first.

    Dates, flags and day keys may be strings; unparseable values become null. Missing ``IsWeekend``
    and ``IsHoliday`` columns default to false, and other missing columns to null. No column is
    derived from another, and no rows are dropped.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for target in CALENDAR_SCHEMA:
        if source := source_fields.get(target.name.lower()):
            value = _cast_to_declared_type(F.col(source.name), source.dataType, target)
        else:
            value = F.lit(_DEFAULTS.get(target.name)).cast(
                target.dataType.simpleString()
            )
        columns.append(value.alias(target.name))
    return df.select(*keep, *columns)
