"""Expand standing orders and allocate monthly targets across calendar dates."""

from pyspark.sql import DataFrame, SparkSession

from daywright.operators.spine import expand_ranges, rejected_ranges
from daywright.reports import planning
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_account_schedules, read_table
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import new_run_folder

PLANNING_HORIZON = "2025-12-31"


def date_spine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Expand each standing order into a date spine.

    Returns one row per order and step. Month offsets are always relative to the start date, so a
    monthly order starting on January 31 returns to the 31st after February. Invalid ranges are
    written to ``target`` with a rejection reason.
    """
    orders = read_table(spark, data_dir, "standing_orders")
    rejects_table = FolderTable(
        spark, target or new_run_folder(spark, "rejected-ranges")
    )
    rejects_table.replace(rejected_ranges(orders))
    return expand_ranges(orders, "plan_id").select("plan_id", "step_no", "spine_date")


def standing_order_cash_plan(
    spark: SparkSession, data_dir: str, end_date: str = PLANNING_HORIZON
) -> DataFrame:
    """Project cash due from standing orders by schedule and business day, through ``end_date``.

    Returns one row per schedule and payment date, for liquidity planning. An occurrence on a
    non-business day is ``rolled`` to the next business day in its account's schedule.
    """
    orders = read_table(spark, data_dir, "standing_orders")
    schedules = read_account_schedules(spark, data_dir)
    return planning.standing_order_cash_plan(orders, schedules, end_date)


def targets_by_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly targets evenly across business days, in whole cents.

    Returns one row per account and business day. The running total is rounded down, so daily
    amounts sum exactly to the target. If a month has multiple targets, the last delivered is used.
    """
    targets = read_table(spark, data_dir, "monthly_targets")
    return planning.targets_by_business_day(targets, get_reporting_calendar(spark))


def month_end_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each month's total from its first ten business days, against target and actuals.

    Returns one row per account and month with a target. ``on_track`` is the status as of the tenth
    business day, and ``actual_cents`` is the final total.
    """
    targets = read_table(spark, data_dir, "monthly_targets")
    payments = read_table(spark, data_dir, "payments")
    return planning.month_end_run_rate(targets, payments, get_reporting_calendar(spark))
