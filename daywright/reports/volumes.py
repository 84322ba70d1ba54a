"""Reports on company-wide payment volume over time.

Payments are pre-aggregated to one row per day, so later steps, including window functions, process
no more rows than the calendar has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension.holidays import holiday_dates
from daywright.dimension.rules import RuleBook, Schedule
from daywright.functions import dates
from daywright.functions.columns import nested_literal, total
from daywright.operators.arithmetic import (
    PERIOD_LEVELS,
    cumulative_window,
    reverse_cumulative_window,
    with_business_days_between,
)
from daywright.operators.counting import build_histogram, quantile
from daywright.operators.lookups import (
    fill_missing_days,
    is_business_day,
    join_calendar,
)
from daywright.reports.payments import (
    booked_payments,
    daily_counts,
    compute_daily_totals,
)


def weekly_totals(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Compute payment totals and payments per business day for each week of the date dimension.

    Weeks do not cross year boundaries, so the first and last week of a year may be partial or have
    no business days.
    """
    return (
        fill_missing_days(compute_daily_totals(payments), cal)
        .groupBy("Y", "W")
        .agg(
            F.min("CalendarDate").alias("week_start"),
            F.max("CalendarDate").alias("week_end"),
            F.count("BD").cast("int").alias("business_days"),
            total("payments").alias("payments"),
            total("amount_cents").alias("amount_cents"),
        )
        .filter(F.col("payments") > 0)
        .withColumn(
            "payments_per_business_day", F.try_divide("payments", "business_days")
        )
    )


def same_business_day_comparison(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Compare each business day's month-to-date total with the prior month and prior year.

    Months are compared at the same business-day number, capped at the earlier month's last business
    day. A month without payments produces no rows and is null when used as a comparison.
    """
    mtd_window = Window.partitionBy("FirstDayOfMonth").orderBy("CalendarDate")
    day_struct = F.when(is_business_day(), F.struct("BD", "CalendarDate", "mtd_cents"))
    months = (
        fill_missing_days(compute_daily_totals(payments), cal)
        .withColumn("mtd_cents", F.sum("amount_cents").over(mtd_window))
        .groupBy("FirstDayOfMonth")
        .agg(
            total("payments").alias("payments"),
            F.sort_array(F.collect_list(day_struct)).alias("days"),
        )
        .filter(F.col("payments") > 0)
    )

    def lag_mtd_totals(months_back: int) -> Column:
        month_window = Window.orderBy(dates.month_index(F.col("FirstDayOfMonth")))
        return F.first("days.mtd_cents").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    def get_same_day_total(totals_col: str) -> Column:
        return F.get(totals_col, F.least("BD", F.array_size(totals_col)) - 1)

    return (
        months.select(
            "days",
            lag_mtd_totals(1).alias("prior_month"),
            lag_mtd_totals(12).alias("prior_year"),
        )
        .select(F.inline("days"), "prior_month", "prior_year")
        .select(
            "CalendarDate",
            "BD",
            "mtd_cents",
            get_same_day_total("prior_month").alias("prior_month_cents"),
            get_same_day_total("prior_year").alias("prior_year_cents"),
        )
    )


def period_edge_activity(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Aggregate payments on the first and last business days of each period level, by year.

    ``lift`` is the ratio of mean payments on those days to the year's mean per business day.
    """
    baseline = F.try_divide(total("payments", is_business_day()), F.count("BD"))

    def build_edge_metrics(level: str, edge: str) -> Column:
        is_edge_day = F.col("CalendarDate") == F.col(
            f"{edge.title()}BusinessDayOf{level.title()}"
        )
        day_count = F.count_if(is_edge_day)
        payment_count = total("payments", is_edge_day)
        return F.struct(
            F.lit(level).alias("period_level"),
            F.lit(edge).alias("edge"),
            day_count.cast("int").alias("edge_days"),
            payment_count.alias("payments"),
            total("amount_cents", is_edge_day).alias("amount_cents"),
            F.try_divide(F.try_divide(payment_count, day_count), baseline).alias(
                "lift"
            ),
        )

    edge_metrics = [
        build_edge_metrics(level, edge)
        for level in PERIOD_LEVELS
        for edge in ("first", "last")
    ]
    return (
        fill_missing_days(compute_daily_totals(payments), cal)
        .groupBy("Y")
        .agg(
            total("payments").alias("year_payments"),
            F.array(*edge_metrics).alias("edges"),
        )
        .filter(F.col("year_payments") > 0)
        .select("Y", F.inline("edges"))
    )


def holiday_volume_effect(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Count payments on each weekday holiday and on the business days before and after it.

    ``usual_payments`` is the mean over the business days of the holiday's month, and ``rebound`` is
    the next business day's count divided by that mean. Months without payments produce no rows.
    """
    month_window = Window.partitionBy("FirstDayOfMonth")
    business_day_payments = F.when(is_business_day(), F.col("payments"))
    nearest_payments = F.last(business_day_payments, ignorenulls=True)
    is_reportable = (
        F.col("IsHoliday")
        & ~F.col("IsWeekend")
        & (F.sum("payments").over(month_window) > 0)
    )
    return (
        fill_missing_days(daily_counts(payments), cal)
        .select(
            "CalendarDate",
            "HolidayName",
            F.col("payments").alias("holiday_payments"),
            nearest_payments.over(cumulative_window()).alias("before_payments"),
            nearest_payments.over(reverse_cumulative_window()).alias("after_payments"),
            F.avg(business_day_payments).over(month_window).alias("usual_payments"),
            is_reportable.alias("reported"),
        )
        .filter("reported")
        .drop("reported")
        .withColumn("rebound", F.try_divide("after_payments", "usual_payments"))
    )


def find_anomalous_days(
    payments: DataFrame, cal: DataFrame, min_odds: float = 1000, months_around: int = 2
) -> DataFrame:
    """Find days whose payment count is inconsistent with the calendar, such as a missing holiday.

    The median counts for business days and closed days are used as Poisson rates. A day is flagged
    if its count is at least ``min_odds`` times as likely under the opposite day type. The medians
    span the day's month and ``months_around`` months on either side, so a multi-week outage does
    not become the baseline.
    """
    payment_count = F.col("payments")
    month = F.col("month")
    rolling_window = Window.orderBy(month).rangeBetween(-months_around, months_around)

    def estimate_rate(is_open: bool) -> Column:
        counts = F.sort_array(
            F.filter("nearby", lambda day: day.is_open == is_open).payments
        )
        lower, upper = (
            F.get(counts, F.shiftright(F.size(counts) - offset, 1)) for offset in (1, 0)
        )
        # Smooth by 0.5 to avoid a zero rate, at which a single payment gives infinite log odds.
        return (lower + upper) / 2 + 0.5

    day_struct = F.struct(
        "CalendarDate", "HolidayName", payment_count, is_business_day().alias("is_open")
    )
    open_rate = F.col("business_day_rate")
    closed_rate = F.col("closed_day_rate")
    closed_log_odds = (
        payment_count * F.log(closed_rate / open_rate) + open_rate - closed_rate
    )
    return (
        fill_missing_days(daily_counts(payments), cal)
        .groupBy(dates.month_index(F.col("CalendarDate")).alias("month"))
        .agg(F.collect_list(day_struct).alias("days"))
        .withColumn("nearby", F.flatten(F.collect_list("days").over(rolling_window)))
        .withColumns(
            {
                "business_day_rate": estimate_rate(True),
                "closed_day_rate": estimate_rate(False),
            }
        )
        .select(F.inline("days"), open_rate, closed_rate)
        .select(
            "CalendarDate",
            "HolidayName",
            F.when(F.col("is_open"), "looks_closed")
            .otherwise("looks_open")
            .alias("finding"),
            payment_count,
            open_rate,
            closed_rate,
            F.when(F.col("is_open"), closed_log_odds)
            .otherwise(-closed_log_odds)
            .alias("log_odds"),
        )
        .filter((open_rate > closed_rate) & (F.col("log_odds") >= math.log(min_odds)))
    )


def compute_rule_impact(
    payments: DataFrame, cal: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Count the business days in ``cal`` that each custom rule would close, and their payments.

    ``sole_days`` counts the lost business days that no other custom rule closes. A rule with no
    ``sole_days`` is redundant, and one with no ``matched_days`` is misconfigured.
    """
    spark = cal.sparkSession
    custom_schedule = Schedule(rule_book.custom_bits, rule_book)
    matches = fill_missing_days(
        compute_daily_totals(payments), holiday_dates(spark, schedule=custom_schedule)
    )
    days = join_calendar(matches, "CalendarDate", cal, lost=is_business_day())
    days = days.withColumn(
        "rules", F.count("*").over(Window.partitionBy("CalendarDate"))
    )

    rule_records = [
        {"rule_bit": r.rule_bit, "holiday_name": r.holiday_name}
        for r in custom_schedule.rules
    ]
    rules_array = nested_literal(
        rule_records, "array<struct<rule_bit: bigint, holiday_name: string>>"
    )
    is_lost_day = F.col("lost")
    return (
        days.unionByName(
            spark.range(1).select(F.inline(rules_array)), allowMissingColumns=True
        )
        .groupBy("rule_bit", "holiday_name")
        .agg(
            F.count("CalendarDate").alias("matched_days"),
            F.count_if(is_lost_day).alias("lost_days"),
            F.count_if(is_lost_day & (F.col("rules") == 1)).alias("sole_days"),
            total("payments", is_lost_day).alias("payments"),
            total("amount_cents", is_lost_day).alias("amount_cents"),
        )
    )


def late_postings_after_close(
    payments: DataFrame, cal: DataFrame, close_day: int = 3
) -> DataFrame:
    """Summarize payments received after the month-end close, by booking month.

    Books close at the end of business day ``close_day`` of the next month. If the calendar has no
    such day, no payments count as late.
    """
    close_dates = cal.filter(F.col("BD") == close_day).select(
        F.add_months("FirstDayOfMonth", -1).alias("CalendarDate"),
        F.col("CalendarDate").alias("close_on"),
    )
    received = payments.withColumn("received_on", dates.to_calendar_date("received_at"))
    booked = booked_payments(received, "received_on", "amount_cents")
    is_late = F.coalesce(F.col("received_on") > F.col("close_on"), F.lit(False))
    return (
        join_calendar(
            booked, F.trunc("booked_on", "month"), close_dates, close_on="close_on"
        )
        .groupBy(dates.month_key(F.col("booked_on")).alias("YYYYMM"), "close_on")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_late).alias("late_payments"),
            total("amount_cents", ~is_late).alias("closed_cents"),
            total("amount_cents", is_late).alias("late_cents"),
            F.max(F.when(is_late, F.col("received_on"))).alias("last_arrival_on"),
        )
    )


def compute_settlement_day_quantiles(
    payments: DataFrame, cal: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the settlement lag in business days, by booking month and channel.

    The lag has low cardinality, so an exact histogram is as compact as a quantile sketch. Payments
    that settle before they are booked, or outside the standard date range, are excluded.
    """
    booked_on = F.col("booked_on")
    settled_on = F.col("settled_on")
    settled = (
        booked_payments(payments, "settled_on", "channel")
        .filter(dates.in_range(settled_on) & (settled_on >= booked_on))
        .withColumn("YYYYMM", dates.month_key(booked_on))
    )
    lags = with_business_days_between(
        settled, booked_on, settled_on, cal, "lag", count_start=False
    )
    group_cols = ["YYYYMM", "channel"]
    quantiles = (quantile("lag", p / 100).alias(f"p{p}_days") for p in percentiles)
    histogram = build_histogram(lags, "lag", group_cols)
    return histogram.groupBy(*group_cols).agg(
        total("rows").alias("payments"), *quantiles
    )
