"""Regression, forecasting, classification and clustering jobs using bank calendar features."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.models import lateness, regression, seasonality, timing
from daywright.reports.payments import daily_counts
from daywright.sources.calendars import get_reporting_calendar
from daywright.sources.inputs import read_table
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import materialize, new_run_folder

HISTORY_START = "2020-01-01"
LATEST_YEAR = 2024


def calendar_effects_fit(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Estimate weekday, holiday and month-boundary effects on daily payment counts by channel.

    Returns one row per channel and term of a least-squares fit from 2020 through ``year``.
    Coefficients are in payments per day. Days without payments count as 0.
    """
    payments = read_table(spark, data_dir, "payments")
    cal = get_reporting_calendar(spark)
    return regression.fit_calendar_effects(
        payments, cal, HISTORY_START, f"{year}-12-31"
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Forecast a year of daily payment counts from prior years and compare with actuals.

    Returns one row per day of ``year``, for capacity planning. The model is a regression on
    calendar features and is saved to ``target``. ``baseline`` is the weekday mean that the model
    should outperform.
    """
    payments = read_table(spark, data_dir, "payments")
    cal = get_reporting_calendar(spark)
    daily = materialize(daily_counts(payments), new_run_folder(spark, "daily-counts"))
    model_path = target or new_run_folder(spark, "volume-model")
    training_range = (HISTORY_START, f"{year - 1}-12-31")
    regression.train_volume_model(daily, cal, *training_range, model_path)
    forecast = regression.forecast_volume(
        spark, model_path, cal, f"{year}-01-01", f"{year}-12-31"
    )
    observed = regression.compute_weekday_baseline(daily, cal, *training_range)
    return observed.join(F.broadcast(forecast), "CalendarDate")


def late_case_prediction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Predict the probability that each case is late, training on cases due before ``year``.

    Returns one row per case due in ``year``, for prioritizing high-risk cases. The model uses only
    features known when a case is opened, and is saved to a new subdirectory of ``target``.
    """
    cal = get_reporting_calendar(spark)
    model_path = f"{target or new_run_folder(spark, 'lateness')}/model-{uuid4().hex}"
    cases = lateness.label_late_cases(read_table(spark, data_dir, "service_cases"), cal)
    lateness.train_lateness_model(
        cases.filter(F.year("due_on") < year), cal, model_path
    )
    scored = lateness.score_cases(
        cases.filter(F.year("due_on") == year), cal, model_path
    )
    return scored.select("case_id", "due_on", "is_late", "late_probability")


def account_timing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five groups by payment timing, such as month start, end or weekends.

    Returns one row per account with its payment shares by day type and its k-means cluster.
    """
    payments = read_table(spark, data_dir, "payments")
    cal = get_reporting_calendar(spark)
    return timing.cluster_accounts(timing.timing_shares(payments, cal))


def seasonally_adjusted_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a seasonal decomposition of each account's monthly payment volume.

    Returns one row per account and month. The trend, seasonal, business-day and residual components
    sum to ``payments``. ``adjusted_payments`` removes calendar effects such as a short February or
    a December peak.
    """
    payments = read_table(spark, data_dir, "payments")
    cal = get_reporting_calendar(spark)
    table = FolderTable(spark, target or new_run_folder(spark, "adjusted-volume"))
    table.replace(seasonality.seasonally_adjusted_volume(payments, cal))
    return table.read()
