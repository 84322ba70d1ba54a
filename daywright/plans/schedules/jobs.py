"""Enrich payments using their accounts' schedules, processing all schedules in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.functions.dates import day_from_key
from daywright.operators.schedules import (
    with_joint_business_day,
    with_local_business_date,
)
from daywright.reports.payments import deduplicate_payments, with_booking_day
from daywright.sources.inputs import read_account_schedules, read_table


def attach_own_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add holiday and business-day columns for each booking date, using the account's schedule.

    Returns one row per payment. The columns are null if the account has no valid schedule or the
    booking date is outside 1900 to 2099.
    """
    schedules = read_account_schedules(spark, data_dir)
    payments = with_booking_day(read_table(spark, data_dir, "payments"))
    deduplicated = deduplicate_payments(payments, "account_id", "booked_on")
    enriched = schedules.with_calendar_columns(
        schedules.attach(deduplicated), "booked_on"
    )
    return enriched.select(
        "payment_id", "schedule_id", "IsHoliday", "HolidayName", "BD", "BDM"
    )


def local_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's local and business dates from its account's time zone and cutoff time.

    Returns one row per payment. Payments at or after the cutoff, or on non-business days, roll
    forward to the account's next business day. Handles daylight saving time.
    """
    payments = deduplicate_payments(
        read_table(spark, data_dir, "payments"), "account_id", "booked_at"
    )
    enriched = with_local_business_date(
        payments, "booked_at", read_account_schedules(spark, data_dir)
    )
    return enriched.select("payment_id", "local_on", "business_on")


def joint_settlement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first business day common to payer and payee, on or after the value date.

    Returns one row per payment with that date and the delay in calendar days. Both are null if the
    value date or either schedule is invalid.
    """
    party_cols = ["account_id", "payee_id"]
    value_date = F.col("value_on")
    payments = deduplicate_payments(
        read_table(spark, data_dir, "payments"), *party_cols, "value_key"
    )
    payments = payments.withColumn("value_on", day_from_key(F.col("value_key")))
    schedules = read_account_schedules(spark, data_dir)
    return with_joint_business_day(payments, value_date, party_cols, schedules).select(
        "payment_id", "joint_on", F.datediff("joint_on", value_date).alias("wait_days")
    )
