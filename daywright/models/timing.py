"""Cluster accounts by payment timing within the business month."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.operators.lookups import is_business_day, join_calendar
from daywright.reports.payments import booked_payments
from daywright.sources.workspace import cached, materialize, new_run_folder

TIMING_CATEGORIES = ("closed", "start", "end", "friday", "other")
SHARE_COLUMNS = tuple(f"{category}_share" for category in TIMING_CATEGORIES)

_EDGE_DAYS = 3
_KMEANS_RUNS = 4
# The five shares sum to 1, so they occupy fewer than 100,000 cells at this grid resolution.
_GRID_STEPS = 24


def timing_shares(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Return the fraction of each account's payments in each of :data:`TIMING_CATEGORIES`.

    A payment is assigned the first matching category: a non-business day, one of the month's first
    or last three business days, a Friday, or any other day.
    """
    timing = (
        F.when(~is_business_day(), "closed")
        .when(F.col("BD") <= _EDGE_DAYS, "start")
        .when(F.col("BD") > F.col("BDM") - _EDGE_DAYS, "end")
        .when(dates.iso_weekday(F.col("CalendarDate")) == dates.FRIDAY, "friday")
        .otherwise("other")
    )
    booked = booked_payments(payments.filter(F.isnotnull("account_id")), "account_id")
    share_exprs = (
        (F.count_if(F.col("timing") == category) / F.count("*")).alias(share_col)
        for category, share_col in zip(TIMING_CATEGORIES, SHARE_COLUMNS)
    )
    return (
        join_calendar(booked, "booked_on", cal, timing=timing)
        .groupBy("account_id")
        .agg(*share_exprs)
    )


def _fit_best_kmeans(
    cells: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> KMeansModel:
    """Return the lowest-cost model across seeds, since a single run can merge distinct clusters."""

    @inheritable_thread_target(cells.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct points than clusters.
        k_means = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
        return (
            k_means.setWeightCol("accounts").setPredictionCol("cluster_id").fit(cells)
        )

    with ThreadPoolExecutor(len(seeds)) as pool:
        return min(pool.map(fit, seeds), key=lambda model: model.summary.trainingCost)


def cluster_accounts(
    shares: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of :func:`timing_shares`.

    Accounts are binned into a fine grid, and k-means is trained on the cell means, weighted by
    account count. This bounds the cost per iteration, and a fixed row order makes the result
    reproducible. Each account is then assigned to the centroid nearest to its own shares.
    """
    shares = materialize(shares, new_run_folder(shares.sparkSession, "timing-shares"))
    means = (
        F.avg(F.col(share).cast("decimal(10,9)")).cast("double")
        for share in SHARE_COLUMNS
    )
    cells = (
        shares.groupBy(
            *(
                F.floor(F.col(share) * _GRID_STEPS).alias(share)
                for share in SHARE_COLUMNS
            )
        )
        .agg(
            array_to_vector(F.array(*means)).alias("features"),
            F.count("*").alias("accounts"),
        )
        .repartition(1)
        .sortWithinPartitions(*SHARE_COLUMNS)
    )
    with cached(cells):
        if cells.isEmpty():
            return shares.withColumn("cluster_id", F.lit(0))
        model = _fit_best_kmeans(cells, num_clusters, range(seed, seed + _KMEANS_RUNS))
    features_df = shares.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    return model.transform(features_df).drop("features")
