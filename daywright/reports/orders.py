"""Reports on orders and line items. Orders dated outside the calendar are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import total
from daywright.operators.arithmetic import (
    cumulative_window,
    reverse_cumulative_window,
    with_business_days_between,
)
from daywright.operators.counting import build_histogram, quantile
from daywright.operators.lookups import (
    attach_calendar,
    fill_missing_days,
    is_business_day,
)
from daywright.operators.skew import lookup_join


def _aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    ordered_on = dates.to_calendar_date("o_orderdate")
    price = F.col("o_totalprice")
    # NaN sorts above infinity, so a single comparison excludes both.
    revenue = total(price, where=F.abs(price) < float("inf"))
    return (
        orders.filter(dates.in_range(ordered_on))
        .groupBy(ordered_on.alias("CalendarDate"))
        .agg(F.count("*").alias("order_count"), revenue.alias("revenue"))
    )


def monthly_revenue_per_business_day(orders: DataFrame, cal: DataFrame) -> DataFrame:
    """Compute monthly order counts, revenue and revenue per business day.

    Prices that are null, NaN or infinite count as 0.
    """
    return (
        attach_calendar(
            _aggregate_daily_orders(orders),
            "CalendarDate",
            cal,
            ["YYYYMM", "BD", "BDM"],
        )
        .filter(F.isnotnull("YYYYMM"))
        .groupBy("YYYYMM", "BDM")
        .agg(
            total("order_count").alias("order_count"),
            total("order_count", is_business_day()).alias("business_day_orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_business_day", F.try_divide("revenue", "BDM"))
    )


def daily_orders_gap_filled(orders: DataFrame, cal: DataFrame) -> DataFrame:
    """Return daily order counts and revenue from the first order to the last, zero-filling gaps."""
    preceding_max, following_max = (
        F.max("order_count").over(w)
        for w in (cumulative_window(), reverse_cumulative_window())
    )
    return (
        fill_missing_days(
            _aggregate_daily_orders(orders),
            cal.select("CalendarDate", "IsWeekend", "IsHoliday", "BD"),
        )
        .withColumn("enclosed", (preceding_max > 0) & (following_max > 0))
        .filter("enclosed")
        .drop("enclosed")
    )


def compute_lead_times(
    orders: DataFrame, line_items: DataFrame, cal: DataFrame
) -> DataFrame:
    """Summarize business days from order to shipment (inclusive) by order month and priority.

    Line items shipped before their order date are counted as reversed and excluded from the
    statistics. The median is exact and is computed from a histogram to avoid sorting line items.
    """
    ordered_on = F.col("ordered_on")
    shipped_on = F.col("shipped_on")
    days = F.col("days")
    order_headers = orders.select(
        F.col("o_orderkey").alias("l_orderkey"),
        dates.to_calendar_date("o_orderdate").alias("ordered_on"),
        "o_orderpriority",
    )
    shipments = line_items.select(
        "l_orderkey", dates.to_calendar_date("l_shipdate").alias("shipped_on")
    )
    order_shipments = lookup_join(shipments, order_headers, ["l_orderkey"])
    lead_times = (
        with_business_days_between(order_shipments, ordered_on, shipped_on, cal, "days")
        .filter(dates.in_range(ordered_on) & dates.in_range(shipped_on))
        .withColumn("YYYYMM", dates.month_key(ordered_on))
        .withColumn("days", F.when(shipped_on >= ordered_on, days))
    )
    group_cols = ["YYYYMM", "o_orderpriority"]
    row_count = F.col("rows")
    return (
        build_histogram(lead_times, "days", group_cols)
        .groupBy(*group_cols)
        .agg(
            total(row_count).alias("line_count"),
            total(row_count, days.isNull()).alias("reversed_lines"),
            F.try_divide(
                F.sum(days * row_count), total(row_count, days.isNotNull())
            ).alias("mean_days"),
            quantile("days", 0.5).alias("median_days"),
            F.max(days).alias("max_days"),
        )
    )
