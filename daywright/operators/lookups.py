"""Join calendar columns to batch or streaming DataFrames.

``cal`` is a date dimension, freshly built or read from storage. It has one row per day, so its size
is bounded by the date range and does not grow with the fact table. It is broadcast, so facts are
never shuffled. Rows whose date is null or missing from ``cal`` are kept with null calendar columns.

The join key may be a date, a timestamp or an integer YYYYMMDD.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from daywright.functions import dates
from daywright.functions.columns import ColumnOrName, as_column, require_new_columns

_JOIN_KEY = "_calendar_key"


def is_business_day() -> Column:
    """Return whether a calendar row is a business day."""
    return F.col("BD").isNotNull()


def _join_keys(df: DataFrame, key_col: ColumnOrName) -> tuple[Column, Column]:
    """Return the join keys for ``df`` and the calendar as integers, which Spark hashes fastest."""
    key = as_column(key_col)
    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        return key, dates.day_key(F.col("CalendarDate"))
    return F.unix_date(dates.to_calendar_date(key)), F.unix_date("CalendarDate")


def join_calendar(
    df: DataFrame, key_col: ColumnOrName, cal: DataFrame, /, **columns: ColumnOrName
) -> DataFrame:
    """Left join ``cal`` on ``key_col`` and add ``columns``, each a named expression over ``cal``.

    ``cal`` can be any table with one row per ``CalendarDate``.
    """
    require_new_columns(df, columns)
    fact_key, calendar_key = _join_keys(df, key_col)
    exprs = (as_column(expr).alias(name) for name, expr in columns.items())
    lookup = cal.select(calendar_key.alias(_JOIN_KEY), *exprs)
    return df.join(F.broadcast(lookup), fact_key == F.col(_JOIN_KEY), "left").drop(
        _JOIN_KEY
    )


def attach_calendar(
    df: DataFrame,
    key_col: ColumnOrName,
    cal: DataFrame,
    columns: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add the given calendar columns, or all of them by default."""
    names = cal.columns if columns is None else columns
    return join_calendar(df, key_col, cal, **{prefix + name: name for name in names})


def fill_missing_days(daily_metrics: DataFrame, cal: DataFrame) -> DataFrame:
    """Join ``daily_metrics`` to every row of ``cal``, filling missing values with 0."""
    metric_cols = [name for name in daily_metrics.columns if name != "CalendarDate"]
    joined = attach_calendar(cal, "CalendarDate", daily_metrics, metric_cols)
    return joined.withColumns({name: F.zeroifnull(name) for name in metric_cols})


def with_holiday_flag(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``IsHoliday``. Regular weekends do not count as holidays."""
    return attach_calendar(df, date_col, cal, ["IsHoliday"], prefix)


def with_holiday_name(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``HolidayName``. An observed holiday uses the name of the original holiday."""
    return attach_calendar(df, date_col, cal, ["HolidayName"], prefix)


def with_business_day_number(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``BD``, the business day number within the month. It is null on non-business days."""
    return attach_calendar(df, date_col, cal, ["BD"], prefix)


def with_business_days_in_month(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``BDM``, the number of business days in the whole month."""
    return attach_calendar(df, date_col, cal, ["BDM"], prefix)


def with_business_month_bounds(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the first and last business day of the month."""
    bounds = ["FirstBusinessDayOfMonth", "LastBusinessDayOfMonth"]
    return attach_calendar(df, date_col, cal, bounds, prefix)


def with_business_quarter_bounds(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the first and last business day of the quarter."""
    bounds = ["FirstBusinessDayOfQuarter", "LastBusinessDayOfQuarter"]
    return attach_calendar(df, date_col, cal, bounds, prefix)


def with_business_year_bounds(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the first and last business day of the year."""
    bounds = ["FirstBusinessDayOfYear", "LastBusinessDayOfYear"]
    return attach_calendar(df, date_col, cal, bounds, prefix)


def filter_business_days(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep rows on business days. ``keep=False`` returns all other rows, including null dates."""
    fact_key, calendar_key = _join_keys(df, date_col)
    business_days = cal.filter(is_business_day()).select(calendar_key.alias(_JOIN_KEY))
    join_type = "left_semi" if keep else "left_anti"
    return df.join(F.broadcast(business_days), fact_key == F.col(_JOIN_KEY), join_type)


def with_closed_reason(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, output_col: str = "reason"
) -> DataFrame:
    """Add the reason a row's date is not a business day, or null for business days.

    The reason is the first match among ``no_date``, ``out_of_range``, ``holiday`` and ``weekend``.
    """
    require_new_columns(df, [output_col])
    reason = (
        F.when(as_column(date_col).isNull(), "no_date")
        .when(F.col("_open").isNull(), "out_of_range")
        .when(F.col("_holiday"), "holiday")
        .when(~F.col("_open"), "weekend")
    )
    flagged = join_calendar(
        df, date_col, cal, _open=is_business_day(), _holiday="IsHoliday"
    )
    return flagged.withColumn(output_col, reason).drop("_open", "_holiday")
