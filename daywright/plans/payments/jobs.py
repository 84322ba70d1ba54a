"""Payment reports based on the bank calendar. Duplicate payments are counted once."""

from pyspark.sql import DataFrame, SparkSession

from daywright.dimension.build import build_calendar
from daywright.dimension.fiscal import with_fiscal_periods
from daywright.dimension.rules import US_BANK_WITHOUT_JULY_4
from daywright.loads.account_sketches import (
    active_accounts_by_period,
    store_daily_sketches,
)
from daywright.reports import accounts, fiscal, value_dates, volumes
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_rule_book, read_table
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import new_run_folder


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments by customer segment for each month, quarter and year.

    Returns one row per period and segment, with totals and the amount per business day.
    ``paying_accounts`` is an exact distinct count at every level. Payments from unknown accounts
    are grouped under the null segment.
    """
    payments, accounts_df = (
        read_table(spark, data_dir, name) for name in ("payments", "accounts")
    )
    return accounts.period_rollup(payments, accounts_df, get_reporting_calendar(spark))


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by calendar dimension week, accounting for partial weeks and holidays.

    Returns one row per year and week with payments. Weeks start on Sunday and never cross a year
    boundary, so compare them using ``payments_per_business_day``.
    """
    return volumes.weekly_totals(
        read_table(spark, data_dir, "payments"), get_reporting_calendar(spark)
    )


def period_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's month-, quarter- and year-to-date totals for each day with payments.

    Returns one row per account and booking date. ``ytd_business_days`` is the number of business
    days elapsed in the year, for converting totals to a run rate.
    """
    payments = read_table(spark, data_dir, "payments")
    return accounts.period_to_date_totals(payments, get_reporting_calendar(spark))


def same_business_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date totals with the same business day a month and a year earlier.

    Returns one row per business day of each month with payments. Aligning on business-day number
    instead of date ensures that the periods cover the same number of business days.
    """
    payments = read_table(spark, data_dir, "payments")
    return volumes.same_business_day_comparison(payments, get_reporting_calendar(spark))


def rolling_business_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling totals over 20 business days.

    Returns one row per account and business date with payments. Payments on non-business days roll
    forward to the next business day. Business days without payments still count towards the window.
    """
    payments = read_table(spark, data_dir, "payments")
    return accounts.rolling_business_day_totals(payments, get_reporting_calendar(spark))


def period_edge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure payment volume on the first and last business days of months, quarters and years.

    Returns six rows per year, one per period type and boundary. ``lift`` compares these days with
    the year's average business day, showing where extra capacity is needed.
    """
    payments = read_table(spark, data_dir, "payments")
    return volumes.period_edge_activity(payments, get_reporting_calendar(spark))


def holiday_volume_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the volume drop on each bank holiday and the volume on adjacent business days.

    Returns one row per weekday holiday in a month with payments. ``rebound`` is the ratio of the
    next business day's volume to the month's business-day average.
    """
    payments = read_table(spark, data_dir, "payments")
    return volumes.holiday_volume_effect(payments, get_reporting_calendar(spark))


def suspect_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose payment volume is inconsistent with the installed calendar.

    Returns one row per day whose payment count is much more typical of the opposite day type
    (business or non-business), suggesting a missing holiday or an outage. If the session has no
    published calendar configured, checks version 01.00.00, which omits the July 4 holiday.
    """
    fallback_cal = build_calendar(spark, schedule=US_BANK_WITHOUT_JULY_4, tasks=1)
    installed_cal = get_reporting_calendar(spark, otherwise=fallback_cal)
    return volumes.find_anomalous_days(
        read_table(spark, data_dir, "payments"), installed_cal
    )


def holiday_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days and payments that each custom holiday rule would affect.

    Returns one row per rule, evaluated over 1900 to 2099, for review before a calendar upgrade.
    Also identifies rules that never match or that match only existing non-business days.
    """
    payments = read_table(spark, data_dir, "payments")
    rule_book = read_rule_book(spark, data_dir)
    return volumes.compute_rule_impact(
        payments, get_reporting_calendar(spark), rule_book
    )


def late_postings_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments received after the monthly close on the third business day.

    Returns one row per booking month, with the total split into on-time and late amounts. The late
    amount is how much the figures were misstated at close.
    """
    payments = read_table(spark, data_dir, "payments")
    return volumes.late_postings_after_close(payments, get_reporting_calendar(spark))


def business_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's longest streak of active business days and longest inactivity gap.

    Returns one row per account with a payment on a business day. Weekends and holidays neither
    extend nor break a streak, so gaps reflect actual inactivity.
    """
    payments = read_table(spark, data_dir, "payments")
    return accounts.business_day_streaks(payments, get_reporting_calendar(spark))


def approx_active_accounts_by_period(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct paying accounts per month, quarter and year from stored daily sketches.

    Returns one row per period and day type: ``business``, ``closed`` or ``any``. Distinct counts
    are not additive across days, but the sketches in ``target`` can be merged, with a standard
    error of about 1%.
    """
    payments = read_table(spark, data_dir, "payments")
    sketches = store_daily_sketches(
        payments, target or new_run_folder(spark, "account-sketches")
    )
    return active_accounts_by_period(sketches, get_reporting_calendar(spark))


def approx_settlement_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of business days to settlement, by month and channel.

    Returns one row per booking month and channel with the 50th, 90th and 99th percentiles. The
    booking date is not counted, and payments that settle before it are excluded.
    """
    payments = read_table(spark, data_dir, "payments")
    return volumes.compute_settlement_day_quantiles(
        payments, get_reporting_calendar(spark)
    )


def fiscal_calendar_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the calendar with 4-4-5 fiscal periods, and compare each period year over year.

    Returns one row per fiscal period and channel with payments, using the published calendar. The
    ``prior_`` columns cover the same weekdays 52 weeks earlier, even after a 53-week year.
    """
    calendar_table = FolderTable(
        spark, target or new_run_folder(spark, "fiscal-calendar")
    )
    calendar_table.replace(
        with_fiscal_periods(get_reporting_calendar(spark), "CalendarDate")
    )
    return fiscal.compute_fiscal_period_totals(
        read_table(spark, data_dir, "payments"), calendar_table.read()
    )


def sql_value_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether payments settled on the requested business day, using Spark SQL.

    Returns one row per due month and segment. Payments are classified as ``unsettled``, ``early``,
    ``on_time`` or ``late``. A late payment also counts as ``slipped`` if it settled after the due
    month's last business day.
    """
    payments, accounts_df = (
        read_table(spark, data_dir, name) for name in ("payments", "accounts")
    )
    return value_dates.build_value_date_report(
        payments, accounts_df, get_reporting_calendar(spark)
    )
