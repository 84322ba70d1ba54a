"""Read and write Parquet directories bucketed and sorted by a join key to avoid shuffles.

Spark only supports bucketing through its catalog, so each directory is temporarily registered as an
external table for query planning. Dropping the table does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"daywright_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to ``path``, which must be unused and fully qualified."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_buckets`, with one partition per bucket."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)
