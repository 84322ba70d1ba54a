"""Reports on sparse end-of-day account balances.

A balance is valid until the next report. These reports split the validity intervals by month and
never generate a row per day. Restated days are deduplicated first, so an account's window partition
never has more rows than the calendar has days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.operators.arithmetic import split_by_month, with_business_days_between
from daywright.operators.lookups import attach_calendar
from daywright.operators.masks import roll_under_mask
from daywright.operators.schedules import AccountSchedules
from daywright.operators.updates import get_latest_rows


def get_latest_daily_balances(reports: DataFrame) -> DataFrame:
    """Return the latest non-null balance for each account and ``reported_on`` date."""
    min_key, max_key = (
        int(f"{day:%Y%m%d}") for day in (dates.FIRST_DAY, dates.LAST_DAY)
    )
    valid_reports = (
        reports.filter(F.col("date_key").between(min_key, max_key))
        .withColumn("reported_on", dates.day_from_key(F.col("date_key")))
        .dropna(subset=["reported_on", "balance_cents"])
        .select("account_id", "reported_on", "report_id", "balance_cents")
    )
    return get_latest_rows(
        valid_reports, ["account_id", "reported_on"], ["report_id"]
    ).drop("report_id")


def _explode_reports_by_month(reports: DataFrame) -> DataFrame:
    """Explode reports into a row per month covered. An account's last covers only its own date."""
    reported_on = F.col("reported_on")
    account_window = Window.partitionBy("account_id").orderBy(reported_on)
    intervals = get_latest_daily_balances(reports).withColumns(
        {
            "previous_on": F.lag(reported_on).over(account_window),
            "next_on": F.lead(reported_on).over(account_window),
        }
    )
    return split_by_month(
        intervals, reported_on, F.coalesce(F.date_sub("next_on", 1), reported_on)
    )


def month_end_balances(reports: DataFrame, cal: DataFrame) -> DataFrame:
    """Return each account's balance on the last business day of each month in its reporting range.

    ``stale_days`` is the report's age in business days on that date. The balance is null for an
    account's first month if all of that month's reports are dated later.
    """
    reported_on = F.col("reported_on")
    month_end = F.col("LastBusinessDayOfMonth")
    reported_by_month_end = reported_on <= month_end
    is_superseded = F.coalesce(F.col("next_on") <= month_end, F.lit(False))
    balances = (
        attach_calendar(
            _explode_reports_by_month(reports),
            "piece_start",
            cal,
            ["LastBusinessDayOfMonth"],
        )
        .filter((reported_by_month_end | F.isnull("previous_on")) & ~is_superseded)
        .select(
            "account_id",
            "YYYYMM",
            month_end,
            F.when(reported_by_month_end, reported_on).alias("reported_on"),
            F.when(reported_by_month_end, F.col("balance_cents")).alias(
                "balance_cents"
            ),
        )
    )
    return with_business_days_between(
        balances, reported_on, month_end, cal, "stale_days", count_start=False
    )


def average_daily_balance(reports: DataFrame, cal: DataFrame) -> DataFrame:
    """Compute the mean balance over calendar days and over business days, per account and month.

    Only the days from the account's first report through its last are covered.
    """
    monthly_intervals = with_business_days_between(
        _explode_reports_by_month(reports),
        "piece_start",
        "piece_end",
        cal,
        "business_days",
    )
    decimal_balance = F.col("balance_cents").cast("decimal(19)")
    calendar_mean, business_mean = (
        F.try_divide(
            F.sum(decimal_balance * F.col(weight_col)).cast("double"), F.sum(weight_col)
        )
        for weight_col in ("calendar_days", "business_days")
    )
    return monthly_intervals.groupBy("account_id", "YYYYMM").agg(
        F.sum("calendar_days").cast("int").alias("covered_days"),
        calendar_mean.alias("mean_cents"),
        F.sum("business_days").cast("int").alias("business_days"),
        business_mean.alias("business_mean_cents"),
    )


def missing_business_days(reports: DataFrame, schedules: AccountSchedules) -> DataFrame:
    """Find gaps of consecutive business days between reports, using each account's schedule.

    A report on a non-business day does not end a gap.
    """
    reported_on = F.col("reported_on")
    days_before = F.col("at.before")
    days_through = F.col("at.through")
    report_dates = get_latest_daily_balances(reports).select("account_id", reported_on)
    scheduled = schedules.attach(report_dates, ["day_mask"]).dropna(subset="day_mask")
    account_window = Window.partitionBy("account_id").orderBy(reported_on)
    is_endpoint = (
        F.lag(reported_on).over(account_window).isNull()
        | F.lead(reported_on).over(account_window).isNull()
    )
    gaps = (
        schedules.with_position(scheduled, reported_on, "at")
        .withColumn("bounds_a_run", is_endpoint | (days_through > days_before))
        .filter("bounds_a_run")
        .select(
            "account_id",
            "day_mask",
            F.date_add(F.lag(reported_on).over(account_window), 1).alias("silent_from"),
            F.date_sub(reported_on, 1).alias("silent_to"),
            (days_before - F.lag(days_through).over(account_window))
            .cast("int")
            .alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
    mask = F.col("day_mask")
    rule_book = schedules.book
    gaps = roll_under_mask(gaps, F.col("silent_from"), mask, rule_book, "gap_start")
    gaps = roll_under_mask(
        gaps, F.col("silent_to"), mask, rule_book, "gap_end", forwards=False
    )
    return gaps.select("account_id", "gap_start", "gap_end", "missing_days")
