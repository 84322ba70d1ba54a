"""Seasonal adjustment of monthly payment counts per account.

Implements classical decomposition with window functions over each account's months. Seasonality is
multiplicative, so adjusted counts are never negative. Its effect is reported as a payment count,
so that ``payments = trend + season + business_day_effect + remainder``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.operators.lookups import is_business_day, join_calendar
from daywright.reports.payments import booked_payments

_MONTHS_PER_YEAR = 12
_SERIES_KEYS = ("account_id", "placeholder")
# Payments with an unknown date are booked on the first or last day of the range.
_PLACEHOLDER_DAYS = (dates.FIRST_DAY, dates.LAST_DAY)


def _build_monthly_series(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Count payments per account and month, zero-filling gaps between its first and last month.

    The two months containing a placeholder day are excluded and each treated as a separate series.
    """
    month = F.col("month")
    placeholder_months = (
        dates.month_index(dates.date_literal(day)) for day in _PLACEHOLDER_DAYS
    )
    next_active_month = F.lead(month).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy(month)
    )
    booked = booked_payments(payments.filter(F.isnotnull("account_id")), "account_id")
    count_cols = ("payments", "business_payments")
    return (
        join_calendar(booked, "booked_on", cal, is_open=is_business_day())
        .groupBy("account_id", dates.month_index(F.col("booked_on")).alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_open").alias("business_payments"),
        )
        .withColumn("placeholder", F.when(month.isin(*placeholder_months), month))
        .withColumn("quiet", F.zeroifnull(next_active_month - month - 1))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "quiet")))
        .select(
            *_SERIES_KEYS,
            (month + F.col("step")).alias("month"),
            *(
                F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add the centred 12-month moving average of ``level``, held flat for six months at each end."""
    ordered_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    half_year = _MONTHS_PER_YEAR // 2
    # A 13-month window with half-weighted endpoints. Near either end of the series, one is null.
    endpoints = F.lag("level", half_year).over(ordered_window) + F.lead(
        "level", half_year
    ).over(ordered_window)
    moving_avg = (
        F.sum("level").over(ordered_window.rowsBetween(-half_year, half_year))
        - endpoints / 2
    ) / _MONTHS_PER_YEAR
    trend = F.coalesce(
        F.last("centred", ignorenulls=True).over(ordered_window),
        F.first("centred", ignorenulls=True).over(series_window),
        F.avg("level").over(series_window),
    )
    return series.withColumn("centred", moving_avg).withColumn("trend", trend)


def _with_seasonal_factor(series: DataFrame) -> DataFrame:
    """Add the seasonal factor: each calendar month's ratio to trend, shrunk towards 1 when noisy.

    The shrinkage weight is 1 - 1/F from a one-way ANOVA, so a pattern no stronger than noise yields
    no seasonality. Separating signal from noise requires repeated observations of a calendar month,
    so the weight also scales with the share of repeated months.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    month_window = Window.partitionBy(*_SERIES_KEYS, F.col("month") % _MONTHS_PER_YEAR)
    level, trend, ratio, years = map(F.col, ("level", "trend", "ratio", "years"))
    ratio_to_trend = F.try_divide(
        F.sum(level).over(month_window), F.sum(trend).over(month_window)
    )
    mean_ratio = F.sum(ratio / years).over(series_window) / F.sum(1 / years).over(
        series_window
    )
    pattern = F.coalesce(F.try_divide(ratio, mean_ratio), F.lit(1.0)) - 1

    signal = F.sum((trend * F.col("pattern")) ** 2).over(series_window) / (
        _MONTHS_PER_YEAR - 1
    )
    residual_dof = F.sum(1 - 1 / years).over(series_window)
    noise = F.try_divide(
        F.sum((level - trend * ratio) ** 2).over(series_window), residual_dof
    )
    repeat_share = F.least(residual_dof / _MONTHS_PER_YEAR, F.lit(1.0))
    shrinkage_weight = repeat_share * F.greatest(
        1 - F.try_divide(noise, signal), F.lit(0.0)
    )
    month_stats = {
        "ratio": F.coalesce(ratio_to_trend, F.lit(1.0)),
        "years": F.count("*").over(month_window),
    }
    return (
        series.withColumns(month_stats)
        .withColumn("pattern", pattern)
        .withColumn("factor", 1 + F.col("pattern") * shrinkage_weight)
    )


def seasonally_adjusted_volume(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Return the four components and the seasonally adjusted payment count per account and month.

    ``business_day_effect`` is the change due to a month having more or fewer business days than the
    monthly average for its year. ``adjusted_payments`` excludes that effect and seasonality. Months
    flagged ``is_placeholder`` keep their payments but do not affect the account's other months.
    """
    month = dates.month_start(F.col("month"))
    month_starts = cal.filter(F.col("D") == 1)
    surplus = 1 - F.try_divide(F.avg("BDM").over(Window.partitionBy("Y")), "BDM")
    effect = F.col("business_day_effect")
    level = F.col("level")
    adjusted = F.when(level > 0, level / F.col("factor")).otherwise(0.0)
    levels = (
        join_calendar(
            _build_monthly_series(payments, cal),
            month,
            month_starts,
            BDM="BDM",
            surplus=surplus,
        )
        .withColumn(
            "business_day_effect", F.col("business_payments") * F.zeroifnull("surplus")
        )
        .withColumn("level", F.col("payments") - effect)
    )
    return _with_seasonal_factor(_with_trend(levels)).select(
        "account_id",
        dates.month_key(month).alias("YYYYMM"),
        "BDM",
        "payments",
        "trend",
        (level - adjusted).alias("season"),
        effect,
        (adjusted - F.col("trend")).alias("remainder"),
        adjusted.alias("adjusted_payments"),
        F.isnotnull("placeholder").alias("is_placeholder"),
    )
