"""Payments by fiscal period, compared with the same weeks of the prior year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions.columns import total
from daywright.operators.lookups import is_business_day, join_calendar
from daywright.reports.payments import compute_daily_totals

_PRIOR_YEAR_OFFSET_DAYS = 52 * 7
_PERIOD_COLUMNS = ("fiscal_year", "fiscal_period", "period_start", "period_end")


def _build_comparison_days(fiscal_cal: DataFrame) -> DataFrame:
    """Explode periods into current and ``prior`` dates, with a business-day count for each set."""
    is_prior = F.col("prior")
    period_window = Window.partitionBy(*_PERIOD_COLUMNS)
    steps = F.sequence(F.lit(0), F.datediff("period_end", "period_start"))
    day_offset = F.col("step") - _PRIOR_YEAR_OFFSET_DAYS * is_prior.cast("int")
    days = (
        fiscal_cal.select(*_PERIOD_COLUMNS)
        .distinct()
        .withColumn("prior", F.explode(F.lit([False, True])))
        .withColumn("step", F.explode(steps))
        .select(
            *_PERIOD_COLUMNS,
            is_prior,
            F.date_add("period_start", day_offset).alias("CalendarDate"),
        )
    )

    def count_business_days(condition: Column) -> Column:
        return F.count_if(condition & F.col("is_open")).over(period_window).cast("int")

    return join_calendar(
        days, "CalendarDate", fiscal_cal, is_open=is_business_day()
    ).withColumns(
        {
            "business_days": count_business_days(~is_prior),
            "prior_business_days": count_business_days(is_prior),
        }
    )


def compute_fiscal_period_totals(
    payments: DataFrame, fiscal_cal: DataFrame
) -> DataFrame:
    """Aggregate payments by fiscal period and channel, alongside totals from 364 days earlier.

    Payments are pre-aggregated by day. Each day is then joined to its own period and to the period
    that uses it as a prior-year comparison.
    """
    is_prior = F.col("prior")
    return (
        compute_daily_totals(payments, "channel")
        .join(F.broadcast(_build_comparison_days(fiscal_cal)), "CalendarDate")
        .groupBy(*_PERIOD_COLUMNS, "channel", "business_days", "prior_business_days")
        .agg(
            total("payments", ~is_prior).alias("payments"),
            total("amount_cents", ~is_prior).alias("amount_cents"),
            total("payments", is_prior).alias("prior_payments"),
            total("amount_cents", is_prior).alias("prior_amount_cents"),
        )
        .filter(F.col("payments") > 0)
        .select(
            *("fiscal_year", "fiscal_period", "channel", "period_start", "period_end"),
            *("business_days", "payments", "amount_cents"),
            *("prior_business_days", "prior_payments", "prior_amount_cents"),
        )
    )
