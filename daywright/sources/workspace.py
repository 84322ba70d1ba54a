"""Checkpointing and caching for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daywright.errors import DaywrightError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_checkpoint_folder() -> str:
    """Return a temporary folder for local-mode sessions with no checkpoint folder configured."""
    return tempfile.mkdtemp(prefix="daywright-")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise DaywrightError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_checkpoint_folder()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the cluster's shared checkpoint folder."""
    return f"{_get_checkpoint_folder(spark).rstrip('/')}/{name}-{uuid4().hex}"


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a new ``path`` and reading it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across the actions in a block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
