"""Exact distinct counts and quantiles that pre-aggregate their input to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions.columns import total


def aggregate_id_blocks(
    df: DataFrame, id_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count rows (``_rows``) and distinct IDs (``_ids``) per group and block of 64 integer IDs.

    Each block is encoded as a 64-bit bitmap. Sequential IDs share blocks, so this shuffles up to 64
    times fewer rows than grouping by ID, and never more. Null IDs form a block whose ``_ids`` is
    null.
    """
    identifier = F.col(id_col).cast("bigint")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(identifier, 64).cast("int")
    )
    return df.groupBy(*group_cols, F.shiftright(identifier, 6)).agg(
        F.count("*").alias("_rows"), F.bit_count(F.bit_or(bit)).alias("_ids")
    )


def count_distinct_ids(
    df: DataFrame, id_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the exact number of distinct integer IDs in each group."""
    return (
        aggregate_id_blocks(df, id_col, group_cols)
        .groupBy(*group_cols)
        .agg(total("_ids").alias(output_col))
    )


def build_histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the count (``rows``) and cumulative ``share`` of each value within its group.

    Intended for low-cardinality values, such as day counts: each window partition has one row per
    distinct value, regardless of group size. Nulls are counted, but their share is null.
    """
    non_null_count = F.when(F.isnotnull(value_col), F.col("rows"))
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("rows"))
    cumulative_share = F.sum(non_null_count).over(running_window) / F.sum(
        non_null_count
    ).over(full_window)
    return counts.withColumn("share", cumulative_share)


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`build_histogram` rows to the smallest value with ``share >= probability``."""
    return F.min(F.when(F.col("share") >= probability, F.col(value_col)))
