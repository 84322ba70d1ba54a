"""Bulk loads for team-requested and branch-maintained calendars."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension import branches
from daywright.dimension.build import build_calendars
from daywright.dimension.months import explode_months
from daywright.dimension.requests import get_rejected_requests, get_valid_requests
from daywright.dimension.rules import RuleBook
from daywright.dimension.schema import BUSINESS_BOUNDS, MAX_LENGTHS, REQUIRED_COLUMNS
from daywright.errors import ConstraintViolation
from daywright.functions import day_sets
from daywright.operators.skew import repartition_by_keys
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import cached, materialize, new_run_folder


class RequestLoadResult(NamedTuple):
    """Output tables of :func:`load_requested_calendars`."""

    calendars: DataFrame
    held_back: DataFrame
    rejected: DataFrame


class BranchLoadResult(NamedTuple):
    """Output tables of :func:`load_branch_calendars`."""

    calendars: DataFrame
    held_back_days: DataFrame
    held_back_branches: DataFrame
    quarantine: DataFrame


def audit_requested_calendars(calendars: DataFrame, requests: DataFrame) -> None:
    """Raise unless every request has exactly one row per day, with no null required values.

    Business bounds and holiday names are skipped: they are validated before a calendar is built.
    """
    required_cols = [name for name in REQUIRED_COLUMNS if name not in BUSINESS_BOUNDS]
    monthly_stats = calendars.groupBy(
        "request_id", F.trunc("CalendarDate", "month")
    ).agg(
        F.count("*").alias("rows"),
        day_sets.size(
            F.bit_or(day_sets.single_day_mask(F.dayofmonth("CalendarDate")))
        ).alias("days"),
        F.least(*map(F.count, required_cols)).alias("filled"),
        F.min("CalendarDate").alias("first"),
        F.max("CalendarDate").alias("last"),
    )
    request_stats = monthly_stats.groupBy("request_id").agg(
        *(F.sum(name).alias(name) for name in ("rows", "days", "filled")),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    start = F.col("start_date")
    end = F.col("end_date")
    checks = {
        "calendars with missing days": ~F.col("days").eqNullSafe(
            F.datediff(end, start) + 1
        ),
        "calendars with repeated days": F.col("rows") > F.col("days"),
        "calendars with other ends": (F.col("first") != start) | (F.col("last") != end),
        "calendars with missing values": F.col("filled") < F.col("rows"),
    }
    counts = requests.join(request_stats, "request_id", "full").agg(
        *map(F.count_if, checks.values())
    )
    if violations := {
        check: count for check, count in zip(checks, counts.first()) if count
    }:
        raise ConstraintViolation("the table of requested calendars", violations)


def _with_quarantine_reason(requests: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``reason``: the constraint a valid request's calendar would violate, or null.

    Both checks run at month grain, so no daily rows are built. A quarter or year can only have null
    business bounds if the requested months within it do.
    """
    start = F.col("start_date")
    end = F.col("end_date")

    def is_name_too_long(holiday: Column) -> Column:
        too_long = F.length(holiday["holiday_name"]) > MAX_LENGTHS["HolidayName"]
        return too_long & holiday["CalendarDate"].between(start, end)

    has_closed_month = F.bool_or(F.col("open_days") == 0)
    has_long_name = F.bool_or(F.exists("holidays", is_name_too_long))
    reason = F.when(has_closed_month, "month_never_open").when(
        has_long_name, "name_too_long"
    )
    months = explode_months(
        repartition_by_keys(requests, "request_id"), start, end, rules
    )
    return months.groupBy(requests.columns).agg(reason.alias("reason"))


def load_requested_calendars(
    requests: DataFrame, rules: RuleBook, target: str
) -> RequestLoadResult:
    """Build calendars for valid requests and write the rest to ``<target>/rejected`` with a reason.

    Calendars that satisfy the dimension's constraints are written to ``calendars``. The others are
    quarantined in full in ``held_back``, with their ``reason`` on every row.
    """
    spark = requests.sparkSession
    tables = [
        FolderTable(spark, f"{target}/{name}") for name in RequestLoadResult._fields
    ]
    calendars, held_back, rejected = tables
    checked_df = _with_quarantine_reason(get_valid_requests(requests, rules), rules)
    checked_df = materialize(checked_df, new_run_folder(spark, "requests"))
    valid_df = checked_df.filter(F.isnull("reason"))
    invalid_df = checked_df.filter(F.isnotnull("reason"))

    rejected.replace(get_rejected_requests(requests, rules))
    held_back.replace(build_calendars(invalid_df, rules, carried=["reason"]))
    calendars.replace(
        build_calendars(valid_df, rules),
        audit=lambda df: audit_requested_calendars(df, valid_df),
    )
    return RequestLoadResult(*(table.read() for table in tables))


def load_branch_calendars(raw_df: DataFrame, target: str) -> BranchLoadResult:
    """Parse manually maintained calendars, backfill business-day columns and publish valid ones.

    A month with no business days would leave required bounds null, so the entire branch is held
    back. Each field of the result is a table of the same name under ``target``.
    """
    tables = [
        FolderTable(raw_df.sparkSession, f"{target}/{name}")
        for name in BranchLoadResult._fields
    ]
    calendars, held_back_days, held_back_branches, quarantine = tables
    quarantine.replace(branches.unreadable_rows(raw_df))

    # Backfill and validation share one shuffle. Each branch has at most one row per day.
    current_df = branches.current_days(raw_df).drop("row_id").repartition("branch_id")
    is_publishable = F.min("BDM").over(Window.partitionBy("branch_id")) > 0
    checked_df = branches.backfill_business_days(current_df).withColumn(
        "publishable", is_publishable
    )
    with cached(checked_df) as days:
        calendars.replace(days.filter(F.col("publishable")).drop("publishable"))
        held_back_days.replace(days.filter(~F.col("publishable")).drop("publishable"))

    month = F.trunc("CalendarDate", "month")
    held_back_branches.replace(
        held_back_days.read()
        .filter(F.col("BDM") == 0)
        .groupBy("branch_id")
        .agg(
            F.min(month).alias("first_closed_month"),
            F.max(month).alias("last_closed_month"),
        )
    )
    return BranchLoadResult(*(table.read() for table in tables))
