"""Enrich fact tables with date and calendar attributes, without shuffling the facts.

Except for the two filters, each job returns one row per input row, including duplicates. Null dates
give nulls, as do dates outside 1900 to 2099 for attributes that depend on holidays.
"""

from pyspark.sql import DataFrame, SparkSession

from daywright.operators import arithmetic, attributes, lookups
from daywright.reports.payments import with_booking_day
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_table


def with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month and day of each payment's booking date."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    return attributes.with_date_parts(df, "booked_at").drop("booked_at")


def with_week_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's week and weekday in both the dimension's numbering and ISO 8601."""
    return (
        read_table(spark, data_dir, "orders")
        .select("o_orderkey", "o_orderdate")
        .transform(attributes.with_week_parts, "o_orderdate")
        .transform(attributes.with_week_parts, "o_orderdate", week="iso")
        .drop("o_orderdate")
    )


def with_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments booked on a Saturday or Sunday."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    return attributes.with_weekend_flag(df, "booked_at").drop("booked_at")


def with_leap_year_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts opened in a leap year."""
    df = read_table(spark, data_dir, "accounts").select("account_id", "opened_on")
    return attributes.with_leap_year_flag(df, "opened_on").drop("opened_on")


def with_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer month and day keys for each case's opening and closing dates."""
    return (
        read_table(spark, data_dir, "service_cases")
        .select("case_id", "opened_at", "closed_at")
        .transform(attributes.with_date_keys, "opened_at", prefix="opened_")
        .transform(attributes.with_date_keys, "closed_at", prefix="closed_")
        .drop("opened_at", "closed_at")
    )


def with_date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English month and weekday names of each case's closing date."""
    df = read_table(spark, data_dir, "service_cases").select("case_id", "closed_at")
    return attributes.with_date_names(df, "closed_at").drop("closed_at")


def with_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each payment's settlement month."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "settled_on")
    return attributes.with_month_bounds(df, "settled_on").drop("settled_on")


def with_quarter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each payment's booking quarter."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    return attributes.with_quarter_bounds(df, "booked_at").drop("booked_at")


def with_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each order's year."""
    df = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    return attributes.with_year_bounds(df, "o_orderdate").drop("o_orderdate")


def with_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments booked on a bank holiday."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    return lookups.with_holiday_flag(
        df, "booked_at", get_reporting_calendar(spark)
    ).drop("booked_at")


def with_holiday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank holiday name, if any, for each payment's booking date."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    return lookups.with_holiday_name(
        df, "booked_at", get_reporting_calendar(spark)
    ).drop("booked_at")


def _read_dated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = with_booking_day(read_table(spark, data_dir, "payments"))
    return payments.select("payment_id", "account_id", "booked_on", "amount_cents")


def filter_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments booked on a business day."""
    df = _read_dated_payments(spark, data_dir)
    return lookups.filter_business_days(df, "booked_on", get_reporting_calendar(spark))


def filter_non_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments not booked on a business day, each with a reason.

    These are exactly the rows that :func:`filter_business_days` drops. The reason is ``no_date``,
    ``out_of_range``, ``holiday`` or ``weekend``.
    """
    df = _read_dated_payments(spark, data_dir)
    cal = get_reporting_calendar(spark)
    return lookups.with_closed_reason(df, "booked_on", cal).dropna(subset="reason")


def with_business_day_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-day number within the month for each payment's booking date."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "booked_at")
    cal = get_reporting_calendar(spark)
    return lookups.with_business_day_number(df, "booked_at", cal).drop("booked_at")


def with_business_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business day of each payment's settlement month."""
    df = read_table(spark, data_dir, "payments").select("payment_id", "settled_on")
    cal = get_reporting_calendar(spark)
    return lookups.with_business_month_bounds(df, "settled_on", cal).drop("settled_on")


def with_business_quarter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business day of the quarter in which each case was opened."""
    df = read_table(spark, data_dir, "service_cases").select("case_id", "opened_at")
    cal = get_reporting_calendar(spark)
    return lookups.with_business_quarter_bounds(df, "opened_at", cal).drop("opened_at")


def with_business_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business day of the year in which each case was closed."""
    df = read_table(spark, data_dir, "service_cases").select("case_id", "closed_at")
    cal = get_reporting_calendar(spark)
    return lookups.with_business_year_bounds(df, "closed_at", cal).drop("closed_at")


def with_business_days_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of business days in each order's month."""
    df = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    cal = get_reporting_calendar(spark)
    return lookups.with_business_days_in_month(df, "o_orderdate", cal).drop(
        "o_orderdate"
    )


def with_business_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the business days from booking to settlement for each payment, negative if reversed.

    The range is inclusive. The count is null if either date is null or outside the calendar.
    """
    df = read_table(spark, data_dir, "payments")
    cal = get_reporting_calendar(spark)
    day_counts = arithmetic.with_business_days_between(
        df, "booked_at", "settled_on", cal
    )
    return day_counts.select("payment_id", "BusinessDays")


def attach_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all calendar columns to the balance reports on the integer date key.

    Reports with no matching calendar date are kept, with null calendar columns.
    """
    reports = read_table(spark, data_dir, "balance_reports")
    return lookups.attach_calendar(reports, "date_key", get_reporting_calendar(spark))


def add_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each case's allowed business days, positive or negative, to its opening date.

    The opening date itself is not counted, and an offset of 0 leaves it unchanged.
    """
    cases = read_table(spark, data_dir, "service_cases")
    cal = get_reporting_calendar(spark)
    due_dates = arithmetic.add_business_days(cases, "opened_at", "allowed_days", cal)
    return due_dates.select("case_id", "due_on")


def roll_to_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's value date, unadjusted and under three business-day conventions.

    A non-business day rolls to the following or preceding business day. Modified following rolls
    backward only if rolling forward would cross into the next month.
    """
    df = read_table(spark, data_dir, "payments").select("payment_id", "value_key")
    conventions = ["unadjusted", "following", "preceding", "modified_following"]
    cal = get_reporting_calendar(spark)
    rolled = arithmetic.roll_to_business_day(df, "value_key", cal, conventions)
    return rolled.withColumnRenamed("unadjusted_on", "value_on").drop("value_key")
