"""Survival analysis of case closure times, treating open cases as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.dates import DateLike
from daywright.operators.arithmetic import with_business_days_between
from daywright.reports.deadlines import filter_cases_in_range


def compute_closure_curve(
    cases: DataFrame, cal: DataFrame, as_of: DateLike
) -> DataFrame:
    """Compute the Kaplan-Meier share of cases still open after each number of business days.

    Cases are grouped by opening year and topic. A case still open on ``as_of`` is right-censored
    (``pending``): it counts as at risk only for its observed duration. Cases that close before they
    open are excluded. Window functions run on one row per duration, not on individual cases.
    """
    opened_on = F.col("opened_on")
    closed_on = F.col("closed_on")
    report_date = dates.date_literal(as_of)
    ended_on = F.least(closed_on, report_date)
    observed = (
        filter_cases_in_range(cases)
        .withColumn("ended_on", ended_on)
        .filter(opened_on <= ended_on)
    )
    case_durations = with_business_days_between(
        observed, opened_on, "ended_on", cal, "days", count_start=False
    )
    is_closed = closed_on.eqNullSafe(F.col("ended_on"))
    duration_counts = case_durations.groupBy(
        F.year(opened_on).cast("smallint").alias("Y"), "topic", "days"
    ).agg(
        F.count_if(is_closed).alias("closed_cases"),
        F.count_if(~is_closed).alias("pending_cases"),
    )

    cohort_window = Window.partitionBy("Y", "topic")
    at_risk = F.col("at_risk")
    at_risk_window = cohort_window.orderBy(F.desc("days"))
    at_risk_count = F.sum(F.col("closed_cases") + F.col("pending_cases")).over(
        at_risk_window
    )
    conditional_survival = (at_risk - F.col("closed_cases")) / at_risk
    return duration_counts.withColumn("at_risk", at_risk_count).select(
        "Y",
        "topic",
        F.col("days").alias("business_days"),
        at_risk,
        "closed_cases",
        "pending_cases",
        F.product(conditional_survival)
        .over(cohort_window.orderBy("days"))
        .alias("open_share"),
    )
