"""Deadlines, working time and backlog of service cases."""

from pyspark.sql import DataFrame, SparkSession

from daywright.dimension.build import build_calendar
from daywright.dimension.rules import US_BANK_WITHOUT_JULY_4
from daywright.operators.schedules import with_working_seconds
from daywright.reports import backlog, closure, deadlines
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_account_schedules, read_table

REPORT_DATE = "2024-12-31"


def case_deadline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by deadline status, using each account's schedule.

    One row per opening month and schedule. Each case is ``unrated``, ``still_open``, ``met`` or
    ``late``, and ``late_business_days`` is the total delay of the late cases.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return deadlines.build_deadline_report(
        cases, read_account_schedules(spark, data_dir)
    )


def own_schedule_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's due date using its account's schedule.

    One row per case, giving the date to promise the customer. ``due_on`` is null if the schedule,
    opening date or ``allowed_days`` is missing or invalid, or if it falls outside 1900 to 2099.
    """
    schedules = read_account_schedules(spark, data_dir)
    cases = schedules.attach(read_table(spark, data_dir, "service_cases"))
    due_dates = schedules.add_business_days(cases, "opened_at", "allowed_days")
    return due_dates.select("case_id", "schedule_id", "due_on")


def mask_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the due dates and deadline statuses that change when July 4 becomes a holiday.

    One row per case whose due date differs between calendar version 01.00.00 and the bank calendar.
    ``no_longer_late`` flags cases that were incorrectly classified as late.
    """
    cases = read_table(spark, data_dir, "service_cases")
    old_cal = build_calendar(spark, schedule=US_BANK_WITHOUT_JULY_4, tasks=1)
    return deadlines.find_changed_deadlines(
        cases, old_cal, get_reporting_calendar(spark)
    )


def case_chain_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate due dates through case dependency chains of any depth. Cycles give nulls.

    One row per case with its root and depth. A case starts on its opening date or its parent's due
    date, whichever is later, and is allowed at least one business day.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return deadlines.compute_chain_due_dates(cases, get_reporting_calendar(spark))


def case_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's duration in seconds within its account's local working hours.

    One row per case. Nights, weekends and holidays are excluded. The result is null for open cases,
    reversed timestamps, and cases without a valid schedule, time zone or working hours.
    """
    cases = read_table(spark, data_dir, "service_cases")
    schedules = read_account_schedules(spark, data_dir)
    durations = with_working_seconds(cases, "opened_at", "closed_at", schedules)
    return durations.select("case_id", "working_seconds")


def case_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each closed case across months by business days, for accruals and proration.

    One row per case and month from opening through closing. A case's shares sum to 1, or are null
    if it spans no business days.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return backlog.case_days_by_month(cases, get_reporting_calendar(spark))


def open_cases_by_business_day(
    spark: SparkSession, data_dir: str, through: str = REPORT_DATE
) -> DataFrame:
    """Count open and overdue cases at the end of each business day through the report date.

    One row per business day from the earliest opening date, to show the backlog trend. A case is
    overdue from the day after its due date.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return backlog.open_cases_by_business_day(
        cases, get_reporting_calendar(spark), through
    )


def case_aging_at_month_end(
    spark: SparkSession, data_dir: str, through: str = REPORT_DATE
) -> DataFrame:
    """Count open cases by topic and age on each month's last business day through the report date.

    One row per month end and topic with an open case, giving four aging buckets and the age of the
    oldest case. Age is measured in business days since opening.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return backlog.case_aging_at_month_end(
        cases, get_reporting_calendar(spark), through
    )


def case_closure_curve(
    spark: SparkSession, data_dir: str, through: str = REPORT_DATE
) -> DataFrame:
    """Compute the share of cases still open after each number of business days, by year and topic.

    One row per opening year, topic and observed duration. Cases that are still open on the report
    date are right-censored, so recent years are not biased toward fast closures.
    """
    cases = read_table(spark, data_dir, "service_cases")
    return closure.compute_closure_curve(cases, get_reporting_calendar(spark), through)
