"""Merge small batches of changes into a table partitioned by month."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.operators.skew import rebalance_partitions
from daywright.sources.tables import FolderTable, Partition, Properties
from daywright.sources.workspace import cached


def collect_month_keys(df: DataFrame, *columns: str) -> set[Partition]:
    """Collect the distinct month keys in ``columns``. A calendar has a few thousand at most."""
    return {
        month
        for (month,) in df.select(F.explode(F.array(*columns))).distinct().collect()
    }


def merge_months(
    table: FolderTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    properties: Properties | None = None,
) -> None:
    """Overwrite the month partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

    Intended for aggregate tables with small partitions. Creates the table if it does not exist.
    """
    if not table.exists():
        table.replace_partitions(
            rebalance_partitions(changes, "YYYYMM"), properties=properties
        )
        return
    with cached(changes):
        merged = merge_fn(table.read(collect_month_keys(changes, "YYYYMM")), changes)
        table.replace_partitions(
            rebalance_partitions(merged, "YYYYMM"), properties=properties
        )
