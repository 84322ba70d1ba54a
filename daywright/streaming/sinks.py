"""Output sinks and checkpoint locations for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from daywright.session import get_unset_defaults, using_settings
from daywright.sources.tables import FolderTable

# Rows can arrive arbitrarily late, so state never expires and must be kept off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output and checkpoint folder of one streaming job. Reuse it to resume the job.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running. Without one it
    processes all available data and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append the stream to the Parquet table ``<folder>/rows`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", f"{self.folder}/rows")
        return self._start(writer.partitionBy(*partition_by))

    def appended(self, schema: str) -> DataFrame:
        """Read the rows committed so far by :meth:`append`."""
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        return df.select(StructType.fromDDL(schema).names)

    def apply(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` on each micro-batch of new or updated rows. Batches may be replayed."""
        return self._start(df.writeStream.outputMode("update").foreachBatch(batch_fn))

    def table(self, name: str, partition_by: str = "YYYYMM") -> FolderTable:
        """Return a table in this job's folder for an :meth:`apply` callback to merge into."""
        return FolderTable(self.spark, f"{self.folder}/{name}", partition_by)

    def store_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the batch's partition, replacing earlier attempts, and read it back."""
        table = self.table(name, partition_by="batch")
        tagged_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        table.replace_partitions(tagged_df, emptied=[batch_id])
        return table.read([batch_id])

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress").trigger(
            **trigger
        )
        # A query copies the session config when it starts.
        with using_settings(
            self.spark, get_unset_defaults(self.spark, _STATE_SETTINGS)
        ):
            return writer.start()
