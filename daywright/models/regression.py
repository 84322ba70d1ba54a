"""Regress daily payment counts on calendar terms to estimate effects and forecast volume.

All series share one design matrix X, derived from the calendar. Spark computes X'y for every series
in one aggregation and multiplies it by the inverse of X'X, which has only one row per term. This fits
any number of series in one pass, without generating rows for days with no payments. Terms are
integers, so the sums are exact and the fit does not depend on how the data is partitioned.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import nested_literal
from daywright.functions.dates import DateLike
from daywright.operators.lookups import fill_missing_days, is_business_day
from daywright.reports.payments import daily_counts
from daywright.sources.tables import FolderTable

_DAYS_PER_YEAR = 365.25
_MATRIX_SCHEMA = "array<struct<term: string, weights: array<double>>>"


def _build_design_matrix(
    cal: DataFrame, terms: Mapping[str, Column], start: DateLike, end: DateLike
) -> DataFrame:
    """Return one row per day, with the term values in the array column ``x``."""
    features = F.array(*(term.cast("bigint") for term in terms.values())).alias("x")
    return cal.select("CalendarDate", features).filter(
        dates.in_range(F.col("CalendarDate"), start, end)
    )


def fit_least_squares(
    series: DataFrame,
    design: DataFrame,
    terms: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Regress ``payments`` on ``design`` per ``group_cols``, returning ``term`` and ``coefficient``.

    Days in the design matrix that are missing from a series are treated as 0.
    """
    x = F.col("x")

    def sum_products(weight_col: str) -> Column:
        sums = (
            F.zeroifnull(F.sum(F.col(weight_col) * x[i])) for i in range(len(terms))
        )
        return F.array(*sums).alias("products")

    gram = np.zeros((len(terms), len(terms)))
    for i, row in (
        design.select(x, F.posexplode(x))
        .groupBy("pos")
        .agg(sum_products("col"))
        .collect()
    ):
        gram[i] = row
    # Scale to a unit diagonal to avoid precision loss from the large trend term.
    norms = np.sqrt(np.maximum(gram.diagonal(), 1))
    scale = np.outer(norms, norms)
    inverse = np.linalg.pinv(gram / scale, rcond=1e-10, hermitian=True) / scale

    inverse_rows = [
        {"term": term, "weights": list(row)} for term, row in zip(terms, inverse)
    ]
    weighted_products = F.zip_with(
        "weights", "products", lambda weight, product: weight * product
    )
    coefficient = F.aggregate(
        weighted_products, F.lit(0.0), lambda acc, value: acc + value
    )
    return (
        series.join(F.broadcast(design), "CalendarDate")
        .groupBy(*group_cols)
        .agg(sum_products("payments"))
        .select("*", F.inline(nested_literal(inverse_rows, _MATRIX_SCHEMA)))
        .select(*group_cols, "term", coefficient.alias("coefficient"))
    )


def _effect_terms(origin: DateLike) -> dict[str, Column]:
    day = F.col("CalendarDate")
    weekdays = enumerate(dates.DAY_NAMES[:-1], start=dates.MONDAY)
    is_after_holiday = F.lag("IsHoliday", default=False).over(Window.orderBy(day))
    return {
        "intercept": F.lit(1),
        "trend": F.datediff(day, dates.date_literal(origin)),
        **{
            name.lower(): dates.iso_weekday(day) == iso_dow
            for iso_dow, name in weekdays
        },
        "holiday": F.col("IsHoliday") & ~F.col("IsWeekend"),
        "after_holiday": is_business_day() & is_after_holiday,
        "month_first": F.col("BD").eqNullSafe(1),
        "month_last": F.col("BD").eqNullSafe(F.col("BDM")),
    }


def _forecast_terms(origin: DateLike) -> dict[str, Column]:
    terms = _effect_terms(origin)
    business_day_number = F.col("BD")
    return terms | {
        "business_trend": F.when(is_business_day(), terms["trend"]).otherwise(0),
        "month_opening": is_business_day() & (business_day_number <= 3),
        "month_closing": is_business_day() & (business_day_number > F.col("BDM") - 3),
    }


def fit_calendar_effects(
    payments: DataFrame, cal: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Estimate weekday, holiday and month-boundary effects on daily payment counts per channel.

    Weekday effects are relative to Sunday, and the trend is per year.
    """
    terms = _effect_terms(start)
    in_period = dates.in_range(dates.to_calendar_date("booked_at"), start, end)
    series = daily_counts(payments.filter(in_period), "channel")
    coefficients = fit_least_squares(
        series, _build_design_matrix(cal, terms, start, end), list(terms), ["channel"]
    )
    scale = F.when(F.col("term") == "trend", _DAYS_PER_YEAR).otherwise(1.0)
    return coefficients.withColumn("coefficient", F.col("coefficient") * scale)


def train_volume_model(
    daily: DataFrame, cal: DataFrame, start: DateLike, end: DateLike, path: str
) -> None:
    """Fit the model on :func:`daily_counts` output from ``start`` through ``end`` and save it."""
    terms = _forecast_terms(start)
    coefficients = fit_least_squares(
        daily, _build_design_matrix(cal, terms, start, end), list(terms)
    )
    period = {"start": str(dates.as_date(start)), "end": str(dates.as_date(end))}
    FolderTable(daily.sparkSession, path).replace(coefficients, period)


def forecast_volume(
    spark: SparkSession, path: str, cal: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Return the saved model's non-negative daily ``forecast`` from ``start`` through ``end``."""
    model = FolderTable(spark, path)
    terms = _forecast_terms(model.properties()["start"])
    coefficients = dict(model.read().take(len(terms)))
    prediction = sum(F.col("x")[i] * coefficients[term] for i, term in enumerate(terms))
    forecast = F.greatest(prediction, F.lit(0.0)).alias("forecast")
    return _build_design_matrix(cal, terms, start, end).select("CalendarDate", forecast)


def compute_weekday_baseline(
    daily: DataFrame, cal: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Return each day's ``actual`` count, with its weekday's training-period mean as ``baseline``."""
    training_counts = F.when(
        dates.in_range(F.col("CalendarDate"), start, end), F.col("payments")
    )
    return fill_missing_days(daily, cal).select(
        "CalendarDate",
        is_business_day().alias("is_business_day"),
        F.col("payments").alias("actual"),
        F.avg(training_counts).over(Window.partitionBy("DW")).alias("baseline"),
    )
