"""Predict, when a case is opened, whether it will miss its deadline.

The model is a logistic regression on topic, allowed days and calendar features of the opening date.
Cases with identical features and labels are aggregated into one weighted row, so the cost of a solver
iteration does not grow with the number of cases. Features are hashed, so unseen topics can be scored.
"""

import logging
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywright.operators.lookups import is_business_day, join_calendar
from daywright.reports.deadlines import filter_cases_in_range, with_deadline
from daywright.sources.workspace import materialize, new_run_folder

log = logging.getLogger(__name__)

_FEATURES = [
    "topic",
    "log_allowance",
    "opened_when_closed",
    "opening_month",
    "days_left_in_month",
]
_HASH_BUCKETS = 4096
_MONTH_END_DAYS = 7
_ROWS_PER_TASK = 500_000


def label_late_cases(cases: DataFrame, cal: DataFrame) -> DataFrame:
    """Return cases with a deadline, adding ``due_on`` and ``is_late``. Open cases count as late."""
    is_late = F.isnull("closed_on") | (F.col("closed_on") > F.col("due_on"))
    cases_with_deadline = with_deadline(filter_cases_in_range(cases), cal).dropna(
        subset="due_on"
    )
    return cases_with_deadline.withColumn("is_late", is_late)


def _with_features(cases: DataFrame, cal: DataFrame) -> DataFrame:
    business_days_elapsed = F.count("BD").over(
        Window.partitionBy("YYYYMM").orderBy("CalendarDate")
    )
    business_days_left = (
        F.col("BDM") - business_days_elapsed + is_business_day().cast("int")
    )
    calendar_features = {
        "opened_when_closed": (~is_business_day()).cast("int"),
        "opening_month": "MonthName",
        "days_left_in_month": F.when(
            business_days_left <= _MONTH_END_DAYS, business_days_left.cast("string")
        ),
    }
    log_allowance = F.round(F.log2("allowed_days"), 1)
    return join_calendar(cases, "opened_at", cal, **calendar_features).withColumn(
        "log_allowance", log_allowance
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    # Clear the hasher's per-bucket metadata, which would be serialized with every solver task.
    return hasher.transform(df).withMetadata("features", {})


def train_lateness_model(history: DataFrame, cal: DataFrame, path: str) -> None:
    """Fit the model on :func:`label_late_cases` output and save it to ``path``, which must not exist."""
    spark = history.sparkSession
    case_counts = _with_features(history, cal).groupBy(*_FEATURES, "is_late").count()
    # One pseudo-observation per class keeps the fit defined for an empty or single-class history.
    prior = spark.range(0, 2, numPartitions=1).select(
        (F.col("id") == 1).alias("is_late"), F.lit(1).alias("count")
    )
    train_df = case_counts.unionByName(prior, allowMissingColumns=True)
    train_df = materialize(train_df, new_run_folder(spark, "lateness-history"))
    # Partition and sort deterministically so the solver sums rows in the same order on every run.
    num_partitions = math.ceil(train_df.count() / _ROWS_PER_TASK)
    train_df = train_df.repartition(num_partitions, *_FEATURES).sortWithinPartitions(
        *_FEATURES, "is_late"
    )
    labelled = _hash_features(train_df).withColumn(
        "label", F.col("is_late").cast("double")
    )
    LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5).fit(labelled).save(
        path
    )
    log.info("stored the lateness model at %s", path)


def score_cases(cases: DataFrame, cal: DataFrame, path: str) -> DataFrame:
    """Add ``late_probability`` using the saved model. Closing times are not used as features."""
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(_with_features(cases, cal))
    )
    # Round off floating-point noise caused by the merge order of the solver's partial sums.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*cases.columns, probability.alias("late_probability"))
