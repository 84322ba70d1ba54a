"""Manually maintained branch calendars, delivered as five dimension columns in string form.

A row is valid if its date and both flags can be parsed and its holiday name is within the length
limit. The current row for a branch and date is the most recently delivered valid row. A branch is
open on that date if neither flag is set, regardless of the day of the week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension.schema import MAX_LENGTHS, conform_calendar
from daywright.functions import dates, text
from daywright.functions.columns import add_pushdown_barrier
from daywright.operators.updates import get_latest_rows

_SOURCE_COLUMN_MAPPING = {
    "calendar_date": "CalendarDate",
    "is_weekend": "IsWeekend",
    "is_holiday": "IsHoliday",
    "yyyymmdd": "YYYYMMDD",
    "holiday_name": "HolidayName",
}
_DAY_COLUMNS = ("CalendarDate", "IsWeekend", "IsHoliday", "HolidayName")


def is_open() -> Column:
    """Return whether a branch calendar row is a business day."""
    return ~F.col("IsWeekend") & ~F.col("IsHoliday")


def _rejection_reason(
    day: Column, is_weekend: Column, is_holiday: Column, holiday_name: Column
) -> Column:
    return (
        F.when(day.isNull(), "bad_date")
        .when(is_weekend.isNull(), "bad_weekend_flag")
        .when(is_holiday.isNull(), "bad_holiday_flag")
        .when(F.length(holiday_name) > MAX_LENGTHS["HolidayName"], "name_too_long")
    )


def is_valid_row() -> Column:
    """Return whether a row from :func:`conform_deliveries` is valid."""
    return _rejection_reason(*map(F.col, _DAY_COLUMNS)).isNull()


def conform_deliveries(raw_df: DataFrame) -> DataFrame:
    """Conform all raw rows to the 29 dimension columns, after ``row_id`` and ``branch_id``."""
    return conform_calendar(
        raw_df.withColumnsRenamed(_SOURCE_COLUMN_MAPPING), ["row_id", "branch_id"]
    )


def unreadable_rows(raw_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and a rejection ``reason``."""
    flags = (text.parse_flag(F.col(name)) for name in ("is_weekend", "is_holiday"))
    reason = _rejection_reason(
        text.parse_date(F.col("calendar_date")), *flags, F.col("holiday_name")
    )
    return raw_df.withColumn("reason", reason).dropna(subset="reason")


def get_latest_days(days_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by branch and date, keeping the most recently delivered row."""
    return get_latest_rows(days_df, ["branch_id", "CalendarDate"], ["row_id"])


def current_days(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid rows, at most one per branch and date in the range."""
    conformed_df = conform_deliveries(raw_df).select(
        "branch_id", "row_id", *_DAY_COLUMNS
    )
    return get_latest_days(add_pushdown_barrier(conformed_df).filter(is_valid_row()))


def backfill_business_days(days_df: DataFrame, key: str = "branch_id") -> DataFrame:
    """Add ``BD``, ``BDM`` and the six business-day bounds from the weekend and holiday flags.

    ``days_df`` must have one row per ``key`` and date. Missing dates count as non-business days.
    """
    day = F.col("CalendarDate")
    business_date = F.when(is_open(), day)
    # Each window partitions by a prefix of the same sort order, so all three share one sort.
    sort_cols = [key, "_year", "_quarter", "_month", "CalendarDate"]
    year_window, quarter_window, month_window = (
        Window.partitionBy(*sort_cols[:prefix_len])
        .orderBy(*sort_cols[prefix_len:])
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        for prefix_len in (2, 3, 4)
    )
    enriched_df = days_df.withColumns(
        {"_year": F.year(day), "_quarter": F.quarter(day), "_month": F.month(day)}
    )
    bound_cols: list[str] = []
    for period, window in (
        ("Year", year_window),
        ("Quarter", quarter_window),
        ("Month", month_window),
    ):
        first_col = f"FirstBusinessDayOf{period}"
        last_col = f"LastBusinessDayOf{period}"
        enriched_df = enriched_df.withColumns(
            {
                first_col: F.min(business_date).over(window),
                last_col: F.max(business_date).over(window),
            }
        )
        bound_cols = [first_col, last_col, *bound_cols]
    business_day_number = F.count(business_date).over(
        month_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return enriched_df.select(
        *days_df.columns,
        F.when(is_open(), business_day_number).cast("smallint").alias("BD"),
        F.count(business_date).over(month_window).cast("smallint").alias("BDM"),
        *bound_cols,
    )


def summarize_branch_months(days_df: DataFrame) -> DataFrame:
    """Return day, holiday and business-day counts and business-day bounds per branch and month."""
    business_date = F.when(is_open(), F.col("CalendarDate"))
    month = dates.month_key(F.col("CalendarDate")).alias("YYYYMM")
    return days_df.groupBy("branch_id", month).agg(
        F.count("*").cast("int").alias("known_days"),
        F.count_if("IsHoliday").cast("int").alias("holidays"),
        F.count(business_date).cast("smallint").alias("BDM"),
        F.min(business_date).alias("FirstBusinessDayOfMonth"),
        F.max(business_date).alias("LastBusinessDayOfMonth"),
    )
