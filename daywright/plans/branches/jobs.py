"""Load and audit manually maintained branch calendars, and infer their holiday rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.dimension.branches import conform_deliveries
from daywright.loads.calendars import load_branch_calendars
from daywright.models.rule_discovery import discover_rules
from daywright.reports.branches import (
    audit_branches,
    find_branch_mismatches,
    fit_branch_masks,
    repair_branches,
)
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_rule_book, read_table
from daywright.sources.workspace import new_run_folder


def conform_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw branch calendar rows to the date dimension's schema and defaults.

    One row per input row. Unparseable text becomes null, missing flags default to false, and
    columns that branches do not supply stay null, so audits reflect the source data.
    """
    return conform_deliveries(read_table(spark, data_dir, "branch_days"))


def branch_calendar_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill and publish the branch calendars, returning both published and held-back days.

    One row per branch and day, from its latest parseable delivery. A branch is not ``publishable``
    if any month has no business days. Writes the tables ``calendars``, ``held_back_days``,
    ``held_back_branches`` and ``quarantine`` to the target, and overwrites them on a rerun.
    """
    raw_df = read_table(spark, data_dir, "branch_days")
    result = load_branch_calendars(
        raw_df, target or new_run_folder(spark, "branch-calendars")
    )
    published = result.calendars.withColumn("publishable", F.lit(True))
    return published.unionByName(
        result.held_back_days.withColumn("publishable", F.lit(False))
    )


def branch_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each branch's unparseable and superseded rows, gaps, incorrect keys and closed months.

    One row per branch, even if none of its rows can be parsed. Shows what each branch must correct
    before its calendar can be used as a dimension.
    """
    return audit_branches(read_table(spark, data_dir, "branch_days"))


def branch_calendar_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose business-day status differs between a branch and the bank calendar.

    One row per mismatched branch and day, labeled ``extra_closure`` or ``extra_opening``, with the
    holiday name from each calendar. A different name alone is not a mismatch.
    """
    return find_branch_mismatches(
        read_table(spark, data_dir, "branch_days"), get_reporting_calendar(spark)
    )


def branch_mask_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch's holiday mask, so that rules can replace its manual calendar.

    One row per branch. A bit matches if it closes at least one of the branch's days and the branch
    flagged all of them. ``unexplained_days`` are the holidays lost by switching to the mask.
    """
    raw_df = read_table(spark, data_dir, "branch_days")
    return fit_branch_masks(raw_df, read_rule_book(spark, data_dir))


def branch_calendar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing days in each branch's calendar using its own weekend and holidays.

    One row per branch and day from its first known day to its last. Otherwise a missing day is
    treated as closed and shifts the subsequent business-day numbers.
    """
    raw_df = read_table(spark, data_dir, "branch_days")
    return repair_branches(raw_df, read_rule_book(spark, data_dir))


def holiday_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer holiday rules from recurring branch closures and label them known, new or uncertain.

    One row per rule that any branch follows, with the holiday rule fields and supporting evidence.
    Rules labeled ``new`` are unlikely to match by chance and are worth adding to the firm's rules.
    """
    raw_df = read_table(spark, data_dir, "branch_days")
    return discover_rules(raw_df, read_rule_book(spark, data_dir))
