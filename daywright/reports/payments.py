"""Base transformations shared by all payment reports.

A redelivered payment is an exact duplicate row and is counted once. The booking date is the date of
``booked_at`` as stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import total
from daywright.operators.counting import count_distinct_ids


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per payment, with ``payment_id`` and ``columns``.

    Only those columns are shuffled, and duplicates are dropped map-side first, so even a heavily
    duplicated payment adds only one row per task to the shuffle.
    """
    return payments.select("payment_id", *columns).distinct()


def with_booking_day(df: DataFrame) -> DataFrame:
    """Add ``booked_on``, the date of ``booked_at``."""
    return df.withColumn("booked_on", dates.to_calendar_date("booked_at"))


def filter_booked_in_range(payments: DataFrame) -> DataFrame:
    """Add ``booked_on`` and filter to the standard date range, without deduplicating."""
    return with_booking_day(payments).filter(dates.in_range(F.col("booked_on")))


def booked_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate :func:`filter_booked_in_range` output, keeping ``booked_on`` and ``columns``."""
    return deduplicate_payments(filter_booked_in_range(payments), "booked_on", *columns)


def daily_counts(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct ``payments`` by booking date (``CalendarDate``) and ``group_cols``."""
    booked = filter_booked_in_range(payments).withColumnRenamed(
        "booked_on", "CalendarDate"
    )
    return count_distinct_ids(
        booked, "payment_id", [*group_cols, "CalendarDate"], "payments"
    )


def compute_daily_totals(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Return :func:`daily_counts` plus the sum of ``amount_cents``, treating null amounts as 0."""
    return (
        booked_payments(payments, "amount_cents", *group_cols)
        .groupBy(*group_cols, F.col("booked_on").alias("CalendarDate"))
        .agg(
            F.count("*").alias("payments"), total("amount_cents").alias("amount_cents")
        )
    )
