"""Incrementally update branch calendars from a stream of branch-day records and corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daywright.dimension import branches
from daywright.functions import dates
from daywright.operators.skew import semi_join
from daywright.operators.updates import get_latest_rows
from daywright.streaming.sinks import StreamTarget

_MONTH_KEY = ["branch_id", "YYYYMM"]


def apply_deliveries(batch: DataFrame, batch_id: int, target: StreamTarget) -> None:
    """Write a micro-batch to the ``quarantine``, ``days`` and ``months`` tables of ``target``.

    Only the days in this batch are written. Aggregates for the affected branch months are
    recomputed from the stored days, keeping the highest ``row_id`` per branch and date regardless
    of arrival order. Every step is idempotent, so the batch can be retried after a failure.
    """
    target.store_batch("quarantine", branches.unreadable_rows(batch), batch_id)
    month = dates.month_key(F.col("CalendarDate"))
    days_df = branches.current_days(batch).withColumn("YYYYMM", month)
    written_df = target.store_batch(
        "days", days_df.sortWithinPartitions(*_MONTH_KEY), batch_id
    )

    # Filter on the batch's branch and month ranges so that Parquet predicate pushdown skips data.
    candidates_df = target.table("days").read()
    bounds = written_df.agg(
        *(F.array(F.min(key), F.max(key)) for key in _MONTH_KEY)
    ).first()
    for key, (min_value, max_value) in zip(_MONTH_KEY, bounds):
        candidates_df = candidates_df.filter(F.col(key).between(min_value, max_value))
    affected_df = semi_join(candidates_df, written_df.select(*_MONTH_KEY).distinct())
    target.store_batch(
        "months",
        branches.summarize_branch_months(branches.get_latest_days(affected_df)),
        batch_id,
    )


def start_upsert(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that processes each micro-batch with :func:`apply_deliveries`."""
    return target.apply(deliveries, partial(apply_deliveries, target=target))


def branch_days(target: StreamTarget) -> DataFrame:
    """Return the latest record for each branch and date."""
    return branches.get_latest_days(target.table("days").read().drop("batch"))


def read_branch_months(target: StreamTarget) -> DataFrame:
    """Return the aggregates for each branch and month, from the latest batch that updated them."""
    return get_latest_rows(target.table("months").read(), _MONTH_KEY, ["batch"]).drop(
        "batch"
    )
