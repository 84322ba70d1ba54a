"""Skew-resistant joins and repartitioning, for data where one key has a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

BROADCAST_BYTES_SETTING = "spark.daywright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Once this many of the most frequent keys are salted, no other has much over 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# The lookup row of the nth hottest key is limited to 1/n of this size, about 10x it in total.
_HOTTEST_ROW_BYTES = DEFAULT_BROADCAST_BYTES // 10
_SAMPLE_FRACTION = 0.01
_SALT_PARTITION_FRACTION = 1 / 16
_HEAVY_KEY_TASK_FRACTION = 1 / 4
# A rare key can appear a few times in a sample by chance.
_MIN_SAMPLE_COUNT = 10
_FIXED_WIDTH_TYPES = (
    BooleanType,
    NumericType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class TableSize(NamedTuple):
    """A table's row count and in-memory size in bytes."""

    rows: int
    bytes: int


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the in-memory size of each row of ``df``, in bytes."""
    lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return sum(lengths, F.lit(8 * (len(df.columns) + 1)).cast("bigint"))


def measure_table_size(df: DataFrame) -> TableSize:
    """Measure the exact size of ``df``. Triggers a job that reads only variable-width columns."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes(df))).first()
    return TableSize(row_count, size_bytes or 0)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition ``df`` across the cluster before a step that multiplies its rows.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce
    these small partitions just before they grow.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _get_salt_count(spark: SparkSession) -> int:
    return math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _SALT_PARTITION_FRACTION
    )


def rebalance_partitions(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition by ``partition_by`` to avoid small files, splitting skewed partitions.

    AQE does this using runtime statistics. Stateful streams run without AQE, so in that case every
    partition is salted across a fixed fraction of the shuffle partitions.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", partition_by)
    return df.repartition(
        partition_by, F.pmod(F.xxhash64(*df.columns), _get_salt_count(spark))
    )


def split_heavy_keys(
    df: DataFrame, key: str, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` is null or skewed, and all other rows.

    A key is skewed if it would overload one of ``tasks`` tasks, so only the second DataFrame is
    safe to shuffle by ``key``. Triggers a job that reads only the keys and collects a bounded
    number of them. Sampling only affects which of the two DataFrames a row goes to.
    """
    sample_df = df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=1)
    counts = dict(
        sample_df.rollup(key).count().orderBy(F.desc("count"), key).take(_MAX_HOT_KEYS)
    )
    sample_size = counts.pop(None, 0)
    threshold = max(sample_size / tasks * _HEAVY_KEY_TASK_FRACTION, _MIN_SAMPLE_COUNT)
    is_heavy = F.isnull(key) | F.col(key).isin(
        [k for k, n in counts.items() if n >= threshold]
    )
    return df.filter(is_heavy), df.filter(~is_heavy)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys``, broadcasting ``keys`` if small to avoid a shuffle."""
    is_small = fits_broadcast(df.sparkSession, measure_table_size(keys).bytes)
    return df.join(
        F.broadcast(keys) if is_small else keys.distinct(), keys.columns, "left_semi"
    )


def replicated_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], size_bytes: int
) -> DataFrame:
    """Left join like :func:`lookup_join`, for a ``lookup`` that is much smaller than ``facts``.

    Above the broadcast threshold, every key is salted and the lookup is replicated once per salt.
    The facts need no sampling, so a chain of these joins still scans them only once.
    """
    if fits_broadcast(facts.sparkSession, size_bytes):
        return facts.join(F.broadcast(lookup), list(on), "left")
    num_salts = _get_salt_count(facts.sparkSession)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), num_salts))
    return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    size_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``facts`` to a ``lookup`` with unique join keys, handling any size and skew.

    The lookup is broadcast if it is within the threshold. Its size is measured unless the caller
    passes an upper bound as ``size_bytes``. A larger lookup uses a shuffle join with salted hot
    keys. To detect them more cheaply, pass ``keys_from``, a DataFrame with the same keys as
    ``facts``. The result has the join key columns first, as with ``DataFrame.join``.
    """
    spark = facts.sparkSession
    if size_bytes is None:
        size_bytes = measure_table_size(lookup).bytes
    if fits_broadcast(spark, size_bytes):
        return facts.join(F.broadcast(lookup), list(on), "left")
    keys = (facts if keys_from is None else keys_from).select(*on)
    # A shuffle hash join avoids sorting the facts, but each lookup partition must fit in memory.
    partition_bytes = size_bytes // int(spark.conf.get("spark.sql.shuffle.partitions"))
    strategy = "shuffle_hash" if fits_broadcast(spark, partition_bytes) else "merge"
    return _salted_join(facts, lookup, list(on), _find_hot_keys(keys), strategy)


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the most frequent keys in a sample, with their 1-based ``_rank``."""
    sort_cols = [F.desc("_sampled"), *keys.columns]
    return (
        keys.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(keys.columns)
        .agg(F.count("*").alias("_sampled"))
        .orderBy(*sort_cols)
        .limit(_MAX_HOT_KEYS)
        .select(
            *keys.columns,
            F.row_number().over(Window.orderBy(*sort_cols)).alias("_rank"),
        )
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    hot_keys: DataFrame,
    strategy: str,
) -> DataFrame:
    """Use a broadcast join for ``hot_keys`` and a shuffle join for all other keys.

    Rows that the broadcast join resolved, or that have a null key, pass through the shuffle salted
    by their input partition ID, which is stable across task retries. Sampling only affects which
    join resolves a row, never the result.
    """
    value_cols = [name for name in lookup.columns if name not in on]
    # Equal keys only produce equal hashes if they have the same type on both sides.
    key_schema = facts.select(*on).union(lookup.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    salted_key = [*on, "_salt"]
    payload_cols = [
        F.struct(*value_cols).alias("_found"),
        row_bytes(lookup).alias("_bytes"),
    ]
    packed_lookup = lookup.select(*on, key_hash.alias("_salt"), *payload_cols)
    hot_lookup = (
        hot_keys.withColumn("_salt", key_hash)
        .hint("shuffle_hash")
        .join(packed_lookup, salted_key, "left")
        .filter(F.zeroifnull("_bytes") * F.col("_rank") <= _HOTTEST_ROW_BYTES)
        .select(*on, "_rank", F.col("_found").alias("_hot"))
    )

    is_resolved = reduce(or_, map(F.isnull, on), F.isnotnull("_rank"))
    return (
        facts.join(F.broadcast(hot_lookup), on, "left")
        .withColumn(
            "_salt", F.when(is_resolved, F.spark_partition_id()).otherwise(key_hash)
        )
        .join(packed_lookup.hint(strategy), salted_key, "left")
        .withColumn("_found", F.coalesce("_hot", "_found"))
        .select("*", "_found.*")
        .drop("_salt", "_rank", "_hot", "_found", "_bytes")
    )
