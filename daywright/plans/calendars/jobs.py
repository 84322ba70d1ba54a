"""Build, publish and upgrade the date dimension, and process custom calendar requests."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.dimension import build, publish, requests
from daywright.dimension.rules import US_BANK
from daywright.errors import ConstraintViolation, TargetExists
from daywright.loads.calendars import load_requested_calendars
from daywright.operators.lookups import attach_calendar, fill_missing_days
from daywright.reports.payments import daily_counts
from daywright.sources.inputs import read_rule_book, read_table
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import new_run_folder

log = logging.getLogger(__name__)

SECOND_VERSION = "02.00.00"
SECOND_VERSION_END = "2199-12-31"


def calendar_install(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Install version 01.00.00 of the date dimension and return it with daily payment counts.

    One row per day from 1900 to 2099, read back from the target. This version's mask does not mark
    July 4 itself as a holiday. A versioned target is rejected, and an unversioned table is
    overwritten. ``booked_payments`` shows that facts join to the dimension; it is not stored.
    """
    installed = publish.install_calendar(
        spark, target or new_run_folder(spark, "calendar")
    )
    counts = daily_counts(read_table(spark, data_dir, "payments"))
    return fill_missing_days(
        counts.withColumnRenamed("payments", "booked_payments"), installed
    )


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bank calendar used by the reports, adding the firm's holiday names.

    One row per day from 1900 to 2099 with the 29 dimension columns. ``firm_HolidayName`` is the
    day's holiday name when all of the firm's rules are also enabled.
    """
    schedule = US_BANK.with_custom_rules(read_rule_book(spark, data_dir))
    bank_cal = build.build_calendar(spark)
    firm_cal = build.build_calendar(spark, schedule=schedule)
    return attach_calendar(bank_cal, "CalendarDate", firm_cal, ["HolidayName"], "firm_")


def write_calendar(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish the bank and firm calendars, and describe their stored columns.

    Raises :class:`TargetExists` if both exist and ``overwrite`` is false. If an interrupted run
    wrote only the first, the second is added. A calendar that violates a constraint is logged and
    skipped.
    """
    target = target or new_run_folder(spark, "calendars")
    firm = US_BANK.with_custom_rules(read_rule_book(spark, data_dir))
    calendars = {
        "bank": (build.build_calendar(spark), "US bank holidays"),
        "firm": (
            build.build_calendar(spark, schedule=firm),
            "US bank holidays and the firm's own",
        ),
    }
    existing = {
        name for name in calendars if FolderTable(spark, f"{target}/{name}").exists()
    }
    if existing == calendars.keys() and not overwrite:
        raise TargetExists(
            f"{target} already holds both calendars; ask for them to be overwritten"
        )

    for name, (cal, holidays) in calendars.items():
        if name in existing and not overwrite:
            continue
        comment = f"{publish.DESCRIPTION}, with {holidays}"
        try:
            publish.write_calendar(
                cal, f"{target}/{name}", mode="overwrite", description=comment
            )
        except ConstraintViolation as error:
            log.error("the %s calendar was not published: %s", name, error)
        else:
            existing.add(name)

    def describe_columns(name: str) -> DataFrame:
        columns = publish.describe_calendar(spark, f"{target}/{name}")
        return columns.select(F.lit(name).alias("calendar_name"), "*")

    return reduce(DataFrame.unionByName, map(describe_columns, sorted(existing)))


def calendar_upgrade_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upgrade the dimension with July 4, the firm's holidays and dates through 2199.

    Returns the changed days. Without a ``target``, this is a dry run against a fresh install. An
    upgrade that would violate a constraint is logged and leaves the table unchanged.
    """
    if target is None:
        target = new_run_folder(spark, "calendar")
        publish.install_calendar(spark, target)
    schedule = US_BANK.with_custom_rules(read_rule_book(spark, data_dir))
    cal = build.build_calendar(spark, end=SECOND_VERSION_END, schedule=schedule)
    try:
        changes = publish.upgrade_calendar(cal, SECOND_VERSION, target)
    except ConstraintViolation as error:
        log.error("the calendar was not upgraded: %s", error)
        current_cal = publish.read_calendar(spark, target)
        changes = publish.diff_calendars(current_cal, current_cal)
    diff_cols = (
        prefix + name
        for name in ("HolidayName", "BD", "BDM")
        for prefix in ("old_", "")
    )
    return changes.select("CalendarDate", "change_kind", *diff_cols)


def calendar_requests_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each calendar request and decode its mask, without building the calendar.

    One row per request. ``status`` is ``ok`` or the first validation error, and ``unknown_bits``
    shows the requesting team which bits have no rule.
    """
    requests_df = read_table(spark, data_dir, "calendar_requests")
    return requests.check_requests(requests_df, read_rule_book(spark, data_dir))


def calendar_requests_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the calendars for all valid requests into one audited table, and reject the rest.

    One row per request and day with the 29 dimension columns. Counts and bounds cover full periods,
    even if the range includes only part of one. A calendar is not ``publishable`` if a period has
    no business days or a holiday name is too long. Writes the tables ``calendars``, ``held_back``
    and ``rejected`` to the target, the last two with a reason.
    """
    df = read_table(spark, data_dir, "calendar_requests")
    rules = read_rule_book(spark, data_dir)
    target = target or new_run_folder(spark, "requested-calendars")
    result = load_requested_calendars(df, rules, target)
    held_back = result.held_back.drop("reason").withColumn("publishable", F.lit(False))
    return result.calendars.withColumn("publishable", F.lit(True)).unionByName(
        held_back
    )


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fixed, observed and floating holidays selected by each valid request's mask.

    One row per request, rule and day within the request's range, so that a team can review its
    holidays. A day that matches two rules appears twice.
    """
    requests_df = read_table(spark, data_dir, "calendar_requests")
    return requests.get_request_holidays(requests_df, read_rule_book(spark, data_dir))


def business_days_by_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's holidays, closed weekend days and business days under its own mask.

    One row per request, without building its calendar. The range is inclusive, and the three counts
    sum to ``calendar_days``. Reversed ranges negate the counts; other invalid requests give nulls.
    """
    requests_df = read_table(spark, data_dir, "calendar_requests")
    return requests.count_request_days(requests_df, read_rule_book(spark, data_dir))
