"""Match a stream of fixes to a stream of payments, regardless of arrival order or lateness.

A stream-stream join would keep both streams in state indefinitely, with all the fixes for one
payment in a single partition. Matching records are close in event time even when they arrive far
apart, so both streams are instead stored in a table partitioned by month. Each micro-batch reads
only the partitions it wrote to, filtered to the payment IDs it references.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daywright.functions import dates
from daywright.operators.arithmetic import (
    add_business_days,
    split_by_month,
    with_business_days_between,
)
from daywright.operators.skew import rebalance_partitions, lookup_join, semi_join
from daywright.sources.workspace import cached
from daywright.streaming.sinks import StreamTarget

_WINDOW_COLUMNS = ("payment_id", "booked_at", "deadline_on")
_FIX_COLUMNS = ("fix_id", "payment_id", "issued_at", "cancelled")
_WINDOW_ROW_BYTES = 8 * (len(_WINDOW_COLUMNS) + 2)
_MATCH_COLUMNS = (
    "fix_id",
    "payment_id",
    "cancelled",
    "deadline_on",
    "business_days_used",
)


def _select_fixes_for_batch(arrivals_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the fixes in this batch, plus earlier fixes whose payment is in this batch."""
    is_new = F.col("batch") == batch_id
    fixes = arrivals_df.dropna(subset="fix_id").select(*_FIX_COLUMNS, "batch")
    new_payments = (
        arrivals_df.filter(is_new).dropna(subset="deadline_on").select("payment_id")
    )
    earlier_fixes = semi_join(fixes.filter(~is_new), new_payments)
    return fixes.filter(is_new).unionByName(earlier_fixes).distinct()


def _matches(fixes: DataFrame, arrivals_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the fixes within their payment's window, for pairs first completed by this batch."""
    windows = (
        semi_join(arrivals_df.dropna(subset="deadline_on"), fixes.select("payment_id"))
        .groupBy(*_WINDOW_COLUMNS)
        .agg(F.min("batch").alias("first_batch"))
    )
    return (
        lookup_join(fixes, windows, ["payment_id"], fixes.count() * _WINDOW_ROW_BYTES)
        .filter(F.greatest("batch", "first_batch") == batch_id)
        .filter(F.col("issued_at") >= F.col("booked_at"))
        .filter(dates.to_calendar_date("issued_at") <= F.col("deadline_on"))
    )


def start_matching(
    payments: DataFrame,
    fixes: DataFrame,
    cal: DataFrame,
    target: StreamTarget,
    days: int = 2,
) -> StreamingQuery:
    """Append each fix issued between its payment's booking and ``days`` business days later.

    A batch retried after a failure stores its input twice, but its matches are written only once.
    """
    deadlines = add_business_days(payments, "booked_at", days, cal, "deadline_on")
    windows = split_by_month(deadlines, "booked_at", "deadline_on").select(
        *_WINDOW_COLUMNS, "YYYYMM"
    )
    issued_on = dates.to_calendar_date("issued_at")
    month = dates.month_key(issued_on).alias("YYYYMM")
    fixes_with_month = fixes.filter(dates.in_range(issued_on)).select(
        *_FIX_COLUMNS, month
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = target.table("arrivals")
        tagged_df = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        arrivals_df = table.read(
            table.append(rebalance_partitions(tagged_df, "YYYYMM"))
        )
        with cached(_select_fixes_for_batch(arrivals_df, batch_id)) as candidate_fixes:
            matched_df = _matches(candidate_fixes, arrivals_df, batch_id)
            result_df = with_business_days_between(
                matched_df,
                "booked_at",
                "issued_at",
                cal,
                "business_days_used",
                count_start=False,
            )
            target.store_batch("matches", result_df.select(*_MATCH_COLUMNS), batch_id)

    return target.apply(
        windows.unionByName(fixes_with_month, allowMissingColumns=True), process_batch
    )


def matched_fixes(target: StreamTarget) -> DataFrame:
    """Read the matches written so far by :func:`start_matching`."""
    return target.table("matches").read().select(*_MATCH_COLUMNS)
