"""DataFrame utilities for materializing intermediate tables to shared storage and size-aware joins."""

from collections.abc import Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daywright.functions.columns import total
from daywright.operators.skew import lookup_join, row_bytes
from daywright.sources.workspace import materialize, new_run_folder


class MaterializedTable(NamedTuple):
    """A checkpointed table that survives executor loss, with its row count and in-memory size."""

    df: DataFrame
    rows: int
    bytes: int


def checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, into a new folder under ``spark.checkpoint.dir``."""
    return materialize(df, new_run_folder(df.sparkSession, name))


def save(df: DataFrame, name: str) -> MaterializedTable:
    """Materialize ``df`` with :func:`checkpoint`, collecting its row count and size on write."""
    metrics = Observation()
    observed_df = df.observe(
        metrics, F.count("*").alias("rows"), total(row_bytes(df)).alias("bytes")
    )
    return MaterializedTable(checkpoint(observed_df, name), **metrics.get)


def join_lookup(
    fact_df: DataFrame, lookup: MaterializedTable, *join_keys: str
) -> DataFrame:
    """Left join a lookup table with unique keys, using a broadcast if small and salting otherwise."""
    return lookup_join(fact_df, lookup.df, join_keys, lookup.bytes)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of ``struct`` as columns, replacing any with the same names."""
    temp_col = f"_{uuid4().hex}"
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def text_key(text: Column) -> Column:
    """Hash ``text`` to a 128-bit join key, for when joining on the full text is too expensive."""
    return F.unhex(F.md5(text))


def slice_count(row_count: Column, rows_per_slice: int) -> Column:
    """Return the number of slices of about ``rows_per_slice`` rows needed for a group."""
    return F.ceil(row_count / rows_per_slice)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user should tune for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
