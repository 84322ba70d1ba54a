"""Service case backlog and aging reports.

A case is open at the end of a day if it was opened by then and not yet closed. The backlog reports
convert each case into a few deltas, aggregate them by day or month, and compute running totals.
Their cost does not depend on how long cases stay open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import inclusive_range
from daywright.functions.dates import DateLike
from daywright.operators.arithmetic import (
    business_days_through,
    cumulative_window,
    following,
    split_by_month,
    with_business_days_between,
    with_nth_business_day,
)
from daywright.operators.lookups import attach_calendar, is_business_day, join_calendar
from daywright.reports.deadlines import filter_cases_in_range, with_deadline


def case_days_by_month(cases: DataFrame, cal: DataFrame) -> DataFrame:
    """Split each closed case by month, with each month's share of the case's business days."""
    durations = with_business_days_between(
        filter_cases_in_range(cases), "opened_on", "closed_on", cal, "whole"
    )
    intervals = split_by_month(
        durations.dropna(subset="whole"), "opened_on", "closed_on"
    )
    monthly = with_business_days_between(
        intervals, "piece_start", "piece_end", cal, "business_days"
    )
    share = F.try_divide("business_days", "whole").alias("share_of_case")
    return monthly.select("case_id", "YYYYMM", "calendar_days", "business_days", share)


def open_cases_by_business_day(
    cases: DataFrame, cal: DataFrame, end_date: DateLike
) -> DataFrame:
    """Count open and overdue cases per business day from the first opening through ``end_date``."""
    closed_on = F.col("closed_on")
    start_dates = {
        "open_cases": F.col("opened_on"),
        "overdue_cases": F.date_add("due_on", 1),
    }

    def build_delta(day: Column, counter: str, increment: int) -> Column:
        fields = (
            F.lit(increment if name == counter else 0).alias(name)
            for name in start_dates
        )
        return F.struct(day.alias("CalendarDate"), *fields)

    deltas = []
    for counter, start in start_dates.items():
        # If the case closes before the state starts, clamp the end date so the deltas cancel out.
        end = F.when(closed_on > start, closed_on).when(closed_on.isNotNull(), start)
        deltas += [build_delta(start, counter, 1), build_delta(end, counter, -1)]

    in_report_range = F.col("CalendarDate") <= dates.date_literal(end_date)
    daily_deltas = (
        with_deadline(filter_cases_in_range(cases), cal)
        .select(F.inline(F.array(*deltas)))
        .filter(in_report_range)
        .groupBy("CalendarDate")
        .agg(*(F.sum(name).alias(name) for name in start_dates))
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window()) for name in start_dates
    }
    return (
        attach_calendar(
            cal.filter(in_report_range), "CalendarDate", daily_deltas, list(start_dates)
        )
        .withColumns(running_totals)
        .filter(is_business_day() & F.isnotnull("open_cases"))
        .select("CalendarDate", *start_dates)
    )


def _compute_aging_deltas(
    cases: DataFrame, cal: DataFrame, end_date: DateLike, age_thresholds: Sequence[int]
) -> DataFrame:
    """Compute changes in month-end open case counts by topic and month.

    ``from_<age>`` is the change in the number of open cases at least ``age`` business days old.
    ``left_opened`` is the earliest opening business-day number among cases leaving the backlog.
    """
    # Snapshots fall on a month's last business day, so roll dates forward before taking the month.
    snapshot_month = dates.month_index(following())
    month_after_report = dates.month_index(dates.date_literal(end_date)) + 1
    was_ever_open = F.isnull("closed_on") | (F.col("closed_on") > F.col("opened_on"))
    cohorts = (
        join_calendar(
            filter_cases_in_range(cases).filter(was_ever_open),
            "closed_on",
            cal,
            closed_in=snapshot_month,
        )
        .groupBy(
            "topic",
            "opened_on",
            F.least("closed_in", month_after_report).alias("leaves_in"),
        )
        .agg(F.count("*").alias("cases"))
    )
    cohorts = join_calendar(
        cohorts, "opened_on", cal, opened=business_days_through(), aged_0=following()
    )
    for age in age_thresholds[1:]:
        cohorts = with_nth_business_day(
            cohorts, F.col("opened") + age, cal, f"aged_{age}"
        )

    def build_delta(month: Column, signs: Sequence[int], opened: Column) -> Column:
        counters = (
            (F.col("cases") * sign).alias(f"from_{age}")
            for age, sign in zip(age_thresholds, signs)
        )
        return F.struct(month.alias("month"), *counters, opened.alias("left_opened"))

    deltas = [
        build_delta(F.col("leaves_in"), [-1] * len(age_thresholds), F.col("opened"))
    ]
    for age in age_thresholds:
        month = F.least(dates.month_index(F.col(f"aged_{age}")), "leaves_in")
        deltas.append(
            build_delta(
                month,
                [int(threshold == age) for threshold in age_thresholds],
                F.lit(None),
            )
        )
    sums = (F.sum(f"from_{age}").alias(f"from_{age}") for age in age_thresholds)
    return (
        cohorts.select("topic", F.inline(F.array(*deltas)))
        .groupBy("topic", "month")
        .agg(*sums, F.min("left_opened").alias("left_opened"))
    )


def case_aging_at_month_end(
    cases: DataFrame,
    cal: DataFrame,
    end_date: DateLike,
    bucket_limits: Sequence[int] = (5, 20, 60),
) -> DataFrame:
    """Count open cases by topic and age bucket on the last business day of each month.

    Covers all months through the one containing ``end_date``. Age is measured in business days
    after the opening date. ``bucket_limits`` are inclusive upper bounds in ascending order, and a
    final bucket holds all older cases.
    """
    age_thresholds = [0, *(limit + 1 for limit in bucket_limits)]
    month = F.col("month")
    running_window = Window.partitionBy("topic").orderBy(month)
    later_months_window = (
        Window.partitionBy("topic")
        .orderBy(month.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If any case is open, the oldest is the earliest opened of those that leave the backlog later.
    backlog = _compute_aging_deltas(cases, cal, end_date, age_thresholds).select(
        "topic",
        *(
            F.sum(f"from_{age}").over(running_window).alias(f"from_{age}")
            for age in age_thresholds
        ),
        F.min("left_opened").over(later_months_window).alias("first_opened"),
        inclusive_range(month, F.lead(month).over(running_window) - 1).alias("months"),
    )
    monthly = backlog.filter(F.col("from_0") > 0).withColumn(
        "month", F.explode("months")
    )

    bucket_counts = [
        (F.col(f"from_{age}") - F.col(f"from_{limit + 1}")).alias(f"age_{age}_{limit}")
        for age, limit in zip(age_thresholds, bucket_limits)
    ]
    month_end = F.last_day(dates.month_start(month))
    snapshot_cols = {
        "snapshot_on": "LastBusinessDayOfMonth",
        "snapshot": business_days_through(),
    }
    return join_calendar(monthly, month_end, cal, **snapshot_cols).select(
        "snapshot_on",
        "topic",
        *bucket_counts,
        F.col(f"from_{age_thresholds[-1]}").alias(f"age_over_{bucket_limits[-1]}"),
        (F.col("snapshot") - F.col("first_opened")).alias("oldest_age"),
    )
