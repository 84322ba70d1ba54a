"""Order reports based on the bank calendar."""

from pyspark.sql import DataFrame, SparkSession

from daywright.reports import orders as reports
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_table


def monthly_revenue_per_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order revenue, normalized by the number of business days in each month.

    Returns one row per month with orders. Revenue includes orders on non-business days, and the
    divisor is always the full month's ``BDM``. Null or non-finite prices count as 0.
    """
    orders = read_table(spark, data_dir, "orders")
    return reports.monthly_revenue_per_business_day(
        orders, get_reporting_calendar(spark)
    )


def daily_orders_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of orders and revenue for charts and moving averages.

    Returns one row per day from the first order to the last, with calendar flags that help explain
    days without orders.
    """
    orders = read_table(spark, data_dir, "orders")
    return reports.daily_orders_gap_filled(orders, get_reporting_calendar(spark))


def order_to_ship_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-shipment lead times in business days, by order month and priority.

    Returns one row per month and priority with the mean, exact median and maximum. Both endpoints
    are inclusive. Line items shipped before their order date are counted separately.
    """
    orders = read_table(spark, data_dir, "orders")
    line_items = read_table(spark, data_dir, "lineitem")
    return reports.compute_lead_times(orders, line_items, get_reporting_calendar(spark))
