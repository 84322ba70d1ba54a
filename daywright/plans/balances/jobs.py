"""Reports on end-of-day account balances."""

from pyspark.sql import DataFrame, SparkSession

from daywright.reports import balances
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_account_schedules, read_table


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's forward-filled balance on the last business day of every month.

    One row per account and month, from its first valid report to its last. Statements need a
    balance even when none was reported, so ``stale_days`` gives its age. A restated day uses the
    latest delivery.
    """
    reports = read_table(spark, data_dir, "balance_reports")
    return balances.month_end_balances(reports, get_reporting_calendar(spark))


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly average balance over calendar days and over business days.

    One row per account and month between its first and last report. Balances are forward-filled
    until the next report, so interest and fees do not depend on reporting frequency.
    """
    reports = read_table(spark, data_dir, "balance_reports")
    return balances.average_daily_balance(reports, get_reporting_calendar(spark))


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive business days without a report, using each account's schedule.

    One row per gap, with its start, end and length, for follow-up with the sender. A report on a
    non-business day does not end a gap. Accounts without a valid schedule are excluded.
    """
    reports = read_table(spark, data_dir, "balance_reports")
    return balances.missing_business_days(
        reports, read_account_schedules(spark, data_dir)
    )
