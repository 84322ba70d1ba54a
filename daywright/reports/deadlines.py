"""Deadlines of service cases, which are due ``allowed_days`` business days after opening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import total
from daywright.operators.arithmetic import (
    add_business_days,
    business_days_through,
    with_nth_business_day,
)
from daywright.operators.chains import resolve_chains
from daywright.operators.lookups import join_calendar
from daywright.operators.schedules import AccountSchedules

# More business days than any calendar has. Capping allowed_days prevents overflow in long chains.
_MAX_BUSINESS_DAYS = 4_000_000


def filter_cases_in_range(cases: DataFrame) -> DataFrame:
    """Return cases opened in the standard date range, adding ``opened_on`` and ``closed_on``."""
    date_cols = {
        "opened_on": dates.to_calendar_date("opened_at"),
        "closed_on": dates.to_calendar_date("closed_at"),
    }
    return cases.filter(dates.in_range(date_cols["opened_on"])).withColumns(date_cols)


def with_deadline(
    cases: DataFrame, cal: DataFrame, output_col: str = "due_on"
) -> DataFrame:
    """Add the due date, or null if ``allowed_days`` is not positive or the calendar ends first."""
    allowed_days = F.col("allowed_days")
    return add_business_days(
        cases, "opened_at", F.when(allowed_days >= 1, allowed_days), cal, output_col
    )


def build_deadline_report(cases: DataFrame, schedules: AccountSchedules) -> DataFrame:
    """Count cases by deadline status per opening month and schedule, using each case's schedule.

    A case is ``unrated`` if it has no schedule, no due date or an invalid closing date. Deadlines
    are compared as business-day ordinals, which avoids looking up the due dates.
    """
    opened_on = F.col("opened_on")
    closed_on = F.col("closed_on")
    allowed_days = F.col("allowed_days")
    enriched_cases = schedules.attach(filter_cases_in_range(cases))
    enriched_cases = schedules.with_position(enriched_cases, opened_on, "opening")
    enriched_cases = schedules.with_position(enriched_cases, closed_on, "closing")

    due_ordinal = F.col("opening.through") + allowed_days
    is_valid_closure = closed_on.isNull() | (
        dates.in_range(closed_on) & (closed_on >= opened_on)
    )
    is_rated = (
        (allowed_days >= 1) & (due_ordinal <= F.col("opening.total")) & is_valid_closure
    )
    status = (
        F.when(~F.coalesce(is_rated, F.lit(False)), "unrated")
        .when(closed_on.isNull(), "still_open")
        .when(F.col("closing.before") < due_ordinal, "met")
        .otherwise("late")
    )
    statuses = ("unrated", "still_open", "met", "late")
    days_overdue = total(
        F.col("closing.through") - due_ordinal, F.col("verdict") == "late"
    )
    return (
        enriched_cases.withColumn("verdict", status)
        .groupBy(dates.month_key(opened_on).alias("YYYYMM"), "schedule_id")
        .agg(
            *(F.count_if(F.col("verdict") == name).alias(name) for name in statuses),
            days_overdue.alias("late_business_days"),
        )
    )


def find_changed_deadlines(
    cases: DataFrame, old_cal: DataFrame, new_cal: DataFrame
) -> DataFrame:
    """Return cases whose due date differs between two calendars, flagging those no longer late."""
    old_due_on = F.col("old_due_on")
    new_due_on = F.col("new_due_on")
    closed_on = F.col("closed_on")
    no_longer_late = (
        closed_on.isNotNull() & (closed_on > old_due_on) & (closed_on <= new_due_on)
    )
    old_deadlines = with_deadline(filter_cases_in_range(cases), old_cal, "old_due_on")
    return (
        with_deadline(old_deadlines, new_cal, "new_due_on")
        .filter(old_due_on != new_due_on)
        .select(
            "case_id",
            old_due_on,
            new_due_on,
            F.datediff(new_due_on, old_due_on).alias("days_moved"),
            no_longer_late.alias("no_longer_late"),
        )
    )


def compute_chain_due_dates(cases: DataFrame, cal: DataFrame) -> DataFrame:
    """Compute due dates when a case cannot start until its ``waits_for`` dependency is due.

    Every case gets at least one business day. Cases in or downstream of a cycle get nulls. A due
    date that cannot be resolved is null, and the null propagates to all downstream cases.
    """
    duration = F.least(F.greatest("allowed_days", F.lit(1)), F.lit(_MAX_BUSINESS_DAYS))
    tasks = join_calendar(
        cases, "opened_at", cal, ready=business_days_through()
    ).select(
        F.col("case_id").alias("task"), "waits_for", "ready", duration.alias("duration")
    )
    return with_nth_business_day(
        resolve_chains(tasks), F.col("finish"), cal, "due_on"
    ).select(
        F.col("task").alias("case_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("chain_depth"),
        "due_on",
    )
