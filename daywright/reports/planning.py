"""Allocate monthly targets and standing orders to business days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import div, total
from daywright.functions.dates import DateLike
from daywright.operators.lookups import is_business_day
from daywright.operators.masks import roll_under_mask
from daywright.operators.schedules import AccountSchedules
from daywright.operators.spine import expand_ranges
from daywright.operators.updates import get_latest_rows
from daywright.reports.payments import booked_payments


def get_latest_targets(targets: DataFrame) -> DataFrame:
    """Return the latest non-null target for each account and month (``YYYYMM``)."""
    valid_targets = targets.filter(F.isnotnull("target_cents")).select(
        "account_id", F.col("month_key").alias("YYYYMM"), "target_id", "target_cents"
    )
    return get_latest_rows(valid_targets, ["account_id", "YYYYMM"], ["target_id"]).drop(
        "target_id"
    )


def _share(cents: Column, numerator: Column, denominator: Column) -> Column:
    """Compute ``floor(cents * numerator / denominator)`` without intermediate overflow."""
    return div(cents, denominator) * numerator + F.floor(
        cents % denominator * numerator / denominator
    )


def targets_by_business_day(targets: DataFrame, cal: DataFrame) -> DataFrame:
    """Allocate each monthly target evenly across its business days, preserving the exact total."""
    business_days = cal.filter(is_business_day()).select(
        "YYYYMM", "CalendarDate", "BD", "BDM"
    )
    target_cents = F.col("target_cents")
    day_number = F.col("BD")
    day_count = F.col("BDM")
    mtd_cents = _share(target_cents, day_number, day_count)
    return (
        get_latest_targets(targets)
        .join(F.broadcast(business_days), "YYYYMM")
        .select(
            "account_id",
            "CalendarDate",
            "BD",
            (mtd_cents - _share(target_cents, day_number - 1, day_count)).alias(
                "day_cents"
            ),
            mtd_cents.alias("to_date_cents"),
        )
    )


def month_end_run_rate(
    targets: DataFrame, payments: DataFrame, cal: DataFrame, early_days: int = 10
) -> DataFrame:
    """Project the total for each month with a target from its first ``early_days`` business days.

    The projection is returned with the target and the month's actual total.
    """
    cutoffs = cal.filter(F.col("BD") == F.least(F.lit(early_days), "BDM")).select(
        "YYYYMM", "BD", "BDM", F.col("CalendarDate").alias("cutoff")
    )
    actuals = (
        booked_payments(payments, "account_id", "amount_cents")
        .withColumn("YYYYMM", dates.month_key(F.col("booked_on")))
        .join(F.broadcast(cutoffs), "YYYYMM")
        .groupBy("account_id", "YYYYMM")
        .agg(
            total("amount_cents", F.col("booked_on") <= F.col("cutoff")).alias(
                "early_cents"
            ),
            total("amount_cents").alias("actual_cents"),
        )
    )
    early_cents = F.zeroifnull("early_cents")
    scaled_early_cents = early_cents.cast("decimal(19)") * F.col("BDM")
    scaled_target_cents = F.col("target_cents").cast("decimal(19)") * F.col("BD")
    return (
        get_latest_targets(targets)
        .join(F.broadcast(cutoffs), "YYYYMM")
        .join(actuals, ["account_id", "YYYYMM"], "left")
        .select(
            "account_id",
            "YYYYMM",
            "target_cents",
            "BDM",
            early_cents.alias("early_cents"),
            (scaled_early_cents.cast("double") / F.col("BD")).alias("projected_cents"),
            F.zeroifnull("actual_cents").alias("actual_cents"),
            (scaled_early_cents >= scaled_target_cents).alias("on_track"),
        )
    )


def standing_order_cash_plan(
    orders: DataFrame, schedules: AccountSchedules, horizon: DateLike
) -> DataFrame:
    """Forecast standing-order cash flow per schedule and day, for occurrences up to ``horizon``.

    Open-ended orders run to the horizon. An occurrence on a non-business day in the account's
    schedule rolls forward to the next business day. Occurrences are aggregated as they are
    generated, so the roll is computed once per schedule and day.
    """
    end_date = F.least("end_date", dates.date_literal(horizon))
    scheduled = schedules.attach(orders.withColumn("end_date", end_date)).dropna(
        subset="day_mask"
    )
    unadjusted_totals = (
        expand_ranges(scheduled, "plan_id")
        .groupBy("schedule_id", "day_mask", "spine_date")
        .agg(
            F.count("*").alias("occurrences"),
            total("amount_cents").alias("amount_cents"),
        )
    )
    due_on = F.col("spine_date")
    return (
        roll_under_mask(
            unadjusted_totals, due_on, F.col("day_mask"), schedules.book, "pay_on"
        )
        .dropna(subset="pay_on")
        .groupBy("schedule_id", "pay_on")
        .agg(
            total("occurrences").alias("occurrences"),
            total("occurrences", F.col("pay_on") > due_on).alias("rolled"),
            total("amount_cents").alias("amount_cents"),
        )
    )
