"""Streaming jobs for payments.

Payments and their duplicates can arrive arbitrarily late. There is therefore no watermark, and
jobs that must count each payment exactly once keep every ID in state.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daywright.functions import dates, day_sets
from daywright.functions.columns import total
from daywright.loads.merging import merge_months
from daywright.operators.arithmetic import following
from daywright.operators.lookups import attach_calendar, is_business_day, join_calendar
from daywright.operators.updates import upsert
from daywright.reports.payments import filter_booked_in_range
from daywright.streaming.sinks import StreamTarget

_ROUTED_SCHEMA = "payment_id bigint, route string, release_on date, hold_reason string, amount_cents bigint"


def deduplicate_payment_stream(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the stream by ``payment_id``, selecting only that key and ``columns``.

    Unlike in batch, Spark shuffles every row of a stream before dropping duplicates. Each Arrow
    batch is deduplicated before the shuffle so that a hot key does not overload a state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["payment_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    projected_df = payments.select("payment_id", *columns)
    # The state store sorts keys bytewise. Hex encoding preserves the locality of nearby IDs.
    keyed_df = projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).withColumn("_key", F.hex("payment_id"))
    return keyed_df.dropDuplicates(["_key"]).drop("_key")


def start_routing(
    payments: DataFrame, cal: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Write each payment exactly once, partitioned by route: ``now``, ``hold`` or ``reject``.

    A payment booked on a non-business day is held until the next business day, with the holiday
    name or ``weekend`` as the reason. Payments booked on a date not in the calendar are rejected.
    """
    routing_columns = {
        "route": F.when(is_business_day(), "now").otherwise("hold"),
        "release_on": following(),
        "hold_reason": F.when(
            ~is_business_day(), F.coalesce("HolidayName", F.lit("weekend"))
        ),
    }
    deduped_df = deduplicate_payment_stream(payments, "booked_at", "amount_cents")
    routed_df = join_calendar(deduped_df, "booked_at", cal, **routing_columns).fillna(
        {"route": "reject"}
    )
    return target.append(routed_df.drop("booked_at"), partition_by=["route"])


def routed_payments(target: StreamTarget) -> DataFrame:
    """Read the payments written so far by :func:`start_routing`."""
    return target.appended(_ROUTED_SCHEMA)


def start_totals(
    payments: DataFrame, cal: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain totals per business date and channel.

    Payments booked on a non-business day roll forward to the next business day.
    """
    keys = ["business_on", "channel"]
    deduped_df = deduplicate_payment_stream(
        filter_booked_in_range(payments), "booked_on", "channel", "amount_cents"
    )
    totals = (
        join_calendar(deduped_df, "booked_on", cal, business_on=following())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("booked_on") < F.col("business_on")).alias(
                "carried_payments"
            ),
            total("amount_cents").alias("amount_cents"),
        )
        .withColumn("YYYYMM", dates.month_key(F.col("business_on")))
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        table = target.table("totals").recover()
        merge_months(
            table, batch, lambda existing, updates: upsert(existing, updates, keys)
        )

    return target.apply(totals, upsert_batch)


def business_date_totals(target: StreamTarget) -> DataFrame:
    """Read the current totals maintained by :func:`start_totals`."""
    return target.table("totals").read().drop("YYYYMM")


def _merge_activity(df: DataFrame) -> DataFrame:
    return df.groupBy("account_id", "YYYYMM").agg(
        F.bit_or("days").alias("days"),
        F.max("latest_active_on").alias("latest_active_on"),
        F.max("BDM").alias("BDM"),
    )


def start_activity(
    payments: DataFrame, cal: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Track the business days with payment activity for each account and month.

    Each batch writes a bitmask of days per account and month, and the masks are combined on read.
    Bitwise OR is idempotent, so the job is stateless and never reads earlier batches.
    """
    valid_df = filter_booked_in_range(payments).filter(F.isnotnull("account_id"))
    day = F.col("booked_on")
    is_active = is_business_day()
    activity_df = attach_calendar(valid_df, day, cal, ["YYYYMM", "BD", "BDM"]).select(
        "account_id",
        "YYYYMM",
        F.when(is_active, day_sets.single_day_mask(F.dayofmonth(day)))
        .otherwise(day_sets.empty())
        .alias("days"),
        F.when(is_active, day).alias("latest_active_on"),
        "BDM",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target.store_batch("activity", _merge_activity(batch), batch_id)

    return target.apply(activity_df, write_batch)


def read_account_month_activity(target: StreamTarget) -> DataFrame:
    """Read the output of :func:`start_activity`, aggregated by account and month."""
    active_days = day_sets.size(F.col("days")).alias("active_days")
    activity_df = _merge_activity(target.table("activity").read())
    return activity_df.select(
        "account_id", "YYYYMM", active_days, "latest_active_on", "BDM"
    )
