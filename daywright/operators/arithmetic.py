"""Business day arithmetic (count, add and roll) for batch and streaming DataFrames.

Business days are numbered sequentially from the start of the calendar. Counting and adding then
reduce to subtraction and addition on broadcast lookups, so the cost is independent of the length
of the date range. Window functions run only on the calendar, never on fact tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import ColumnOrName, as_column, require_new_columns
from daywright.operators.lookups import is_business_day, join_calendar

PERIOD_LEVELS = ("month", "quarter", "year")


def cumulative_window() -> WindowSpec:
    """Return a window from the first calendar date through the current row."""
    return Window.orderBy("CalendarDate").rowsBetween(Window.unboundedPreceding, 0)


def reverse_cumulative_window() -> WindowSpec:
    """Return a window from the last calendar date back to the current row.

    Sorting in descending order lets Spark evaluate it in a single pass.
    """
    return Window.orderBy(F.desc("CalendarDate")).rowsBetween(
        Window.unboundedPreceding, 0
    )


def business_days_through() -> Column:
    """Return the running count of business days, including the current calendar row."""
    return F.count("BD").over(cumulative_window()).cast("int")


def business_days_before() -> Column:
    """Return the running count of business days, excluding the current calendar row."""
    return business_days_through() - is_business_day().cast("int")


def following() -> Column:
    """Return the earliest business day on or after each calendar date."""
    return F.min(F.when(is_business_day(), F.col("CalendarDate"))).over(
        reverse_cumulative_window()
    )


def preceding() -> Column:
    """Return the latest business day on or before each calendar date."""
    return F.max(F.when(is_business_day(), F.col("CalendarDate"))).over(
        cumulative_window()
    )


def modified_following() -> Column:
    """Return the following business day if it is in the same month, otherwise the preceding one."""
    rolls_within_month = F.col("CalendarDate") <= F.col("LastBusinessDayOfMonth")
    return F.when(rolls_within_month, following()).otherwise(preceding())


CONVENTIONS: dict[str, Callable[[], Column]] = {
    "unadjusted": lambda: F.col("CalendarDate"),
    "following": following,
    "preceding": preceding,
    "modified_following": modified_following,
}


def _with_calendar_position(
    df: DataFrame, date_col: ColumnOrName, cal: DataFrame, prefix: str
) -> DataFrame:
    # Select the same columns for every prefix so Spark can reuse the broadcast.
    position_cols = {
        f"{prefix}_before": business_days_before(),
        f"{prefix}_through": business_days_through(),
    }
    return join_calendar(df, date_col, cal, **position_cols)


def with_business_days_between(
    df: DataFrame,
    start_col: ColumnOrName,
    end_col: ColumnOrName,
    cal: DataFrame,
    out: str = "BusinessDays",
    count_start: bool = True,
) -> DataFrame:
    """Add a column with the number of business days from ``start_col`` through ``end_col``.

    The range is inclusive, but excludes the start date if ``count_start`` is false. The count is
    negated for a reversed range, and is null if either date is null or outside the calendar.
    """
    require_new_columns(df, [out])
    start_before = F.col("_start_before")
    start_through = F.col("_start_through")
    end_before = F.col("_end_before")
    end_through = F.col("_end_through")
    forward_count = end_through - (start_before if count_start else start_through)
    backward_count = end_before - (start_through if count_start else start_before)
    # The sums are equal only if the dates are the same or the range contains no business days.
    is_forward = start_before + start_through <= end_before + end_through
    return (
        _with_calendar_position(
            _with_calendar_position(df, start_col, cal, "_start"), end_col, cal, "_end"
        )
        .withColumn(out, F.when(is_forward, forward_count).otherwise(backward_count))
        .drop("_start_before", "_start_through", "_end_before", "_end_through")
    )


def with_nth_business_day(
    df: DataFrame, day_number: Column, cal: DataFrame, out: str
) -> DataFrame:
    """Add a column with the business day whose :func:`business_days_through` equals ``day_number``.

    The result is null if there is no match.
    """
    require_new_columns(df, [out])
    lookup_df = cal.filter(is_business_day()).select(
        business_days_through().alias("_number"), F.col("CalendarDate").alias(out)
    )
    return df.join(F.broadcast(lookup_df), day_number == F.col("_number"), "left").drop(
        "_number"
    )


def offset_business_day_number(
    count_before: Column, count_through: Column, days: Column
) -> Column:
    """Return the business day number at offset ``days`` from a date, given its running counts."""
    days = days.cast("bigint")
    return F.when(days > 0, count_through + days).when(
        days < 0, count_before + days + 1
    )


def add_business_days(
    df: DataFrame,
    date_col: ColumnOrName,
    days: ColumnOrName | int,
    cal: DataFrame,
    out: str = "due_on",
) -> DataFrame:
    """Add a column with ``date_col`` offset by ``days`` business days, backward if negative.

    The start date is never counted, and an offset of 0 returns it unchanged even if it is not a
    business day. The result is null if the start or target date is outside the calendar.
    """
    days = F.lit(days) if isinstance(days, int) else as_column(days)
    target_number = offset_business_day_number(
        F.col("_before"), F.col("_through"), days
    )
    lookup_cols = {
        "_day": "CalendarDate",
        "_before": business_days_before(),
        "_through": business_days_through(),
    }
    return (
        with_nth_business_day(
            join_calendar(df, date_col, cal, **lookup_cols), target_number, cal, out
        )
        .withColumn(out, F.when(days == 0, F.col("_day")).otherwise(F.col(out)))
        .drop(*lookup_cols)
    )


def roll_to_business_day(
    df: DataFrame,
    date_col: ColumnOrName,
    cal: DataFrame,
    conventions: Sequence[str] = ("following",),
    prefix: str = "",
) -> DataFrame:
    """Add a ``<prefix><convention>_on`` column with the adjusted date for each roll convention."""
    if unknown := set(conventions) - set(CONVENTIONS):
        raise ValueError(
            f"unknown conventions {sorted(unknown)}; choose from {list(CONVENTIONS)}"
        )
    rolled_cols = {f"{prefix}{name}_on": CONVENTIONS[name]() for name in conventions}
    return join_calendar(df, date_col, cal, **rolled_cols)


def split_by_month(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName
) -> DataFrame:
    """Explode each inclusive date range into one row per month it overlaps.

    Adds ``YYYYMM``, ``piece_start``, ``piece_end`` and ``calendar_days`` for each monthly segment.
    Rows with a reversed range or a null start or end date are dropped.
    """
    start = dates.to_calendar_date(start_col)
    end = dates.to_calendar_date(end_col)
    month_start = dates.month_start(F.col("_month"))
    segment_start = F.greatest(start, month_start)
    segment_end = F.least(end, F.last_day(month_start))
    segment_cols = {
        "YYYYMM": dates.month_key(month_start),
        "piece_start": segment_start,
        "piece_end": segment_end,
        "calendar_days": F.datediff(segment_end, segment_start) + 1,
    }
    require_new_columns(df, segment_cols)
    month_indices = F.when(
        start <= end, F.sequence(dates.month_index(start), dates.month_index(end))
    )
    return (
        df.withColumn("_month", F.explode(month_indices))
        .withColumns(segment_cols)
        .drop("_month")
    )


def with_periods(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Explode each row by month, quarter and year, adding ``period_level`` and ``period_start``."""
    require_new_columns(df, ["period_level", "period_start"])
    calendar_date = dates.to_calendar_date(date_col)
    periods = [
        F.struct(
            F.lit(level).alias("period_level"),
            F.trunc(calendar_date, level).alias("period_start"),
        )
        for level in PERIOD_LEVELS
    ]
    return df.select("*", F.inline(F.array(*periods)))
