"""Streaming jobs that process all available input and return the current result.

A rerun with the same target processes only new files. With a trigger ``interval`` such as
``"1 minute"``, a job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from daywright.dimension.publish import read_calendar
from daywright.sources.calendars import (
    resolve_calendar_path,
    get_expected_version,
    get_reporting_calendar,
)
from daywright.sources.inputs import read_stream
from daywright.sources.workspace import new_run_folder
from daywright.streaming import branches, events, fixes, payments
from daywright.streaming.sinks import StreamTarget


def stream_attach_calendar(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich the event stream from a published calendar.

    Appends one row per event to ``<target>/rows``, matching the batch output. If the session has no
    published calendar configured, the bank calendar is stored alongside the events.
    """
    sink = StreamTarget(
        spark, target or new_run_folder(spark, "enriched-events"), interval
    )
    calendar_path = resolve_calendar_path(spark, f"{sink.folder}/calendar")
    cal = read_calendar(spark, calendar_path, version=get_expected_version(spark))
    events.start_enrichment(
        read_stream(spark, data_dir, "events"), cal, sink
    ).awaitTermination()
    return events.enriched_events(sink)


def stream_business_day_routing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each payment once: process it now, hold it until a business day, or reject it.

    Writes one row per payment to ``<target>/rows``, partitioned by route. Duplicates are dropped no
    matter how late they arrive. Held payments include a release date and a reason.
    """
    sink = StreamTarget(
        spark, target or new_run_folder(spark, "routed-payments"), interval
    )
    stream = read_stream(spark, data_dir, "payments")
    payments.start_routing(
        stream, get_reporting_calendar(spark), sink
    ).awaitTermination()
    return payments.routed_payments(sink)


def stream_business_date_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain totals by business date and channel, handling late and duplicate payments.

    Stores one row per business date and channel in ``<target>/totals``. Payments on non-business
    days roll forward to the next business day.
    """
    sink = StreamTarget(
        spark, target or new_run_folder(spark, "business-date-totals"), interval
    )
    stream = read_stream(spark, data_dir, "payments")
    payments.start_totals(
        stream, get_reporting_calendar(spark), sink
    ).awaitTermination()
    return payments.business_date_totals(sink)


def stream_account_month_activity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the number of business days with payments for each account and month.

    Returns one row per account and month from ``<target>/activity``, with an exact count of active
    days and the latest active date. Rows are never dropped for arriving late.
    """
    sink = StreamTarget(
        spark, target or new_run_folder(spark, "account-activity"), interval
    )
    stream = read_stream(spark, data_dir, "payments")
    payments.start_activity(
        stream, get_reporting_calendar(spark), sink
    ).awaitTermination()
    return payments.read_account_month_activity(sink)


def stream_fix_window_match(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the fix and payment streams, matching fixes issued within two business days of booking.

    Writes one row per fix issued within that window to ``<target>/matches``. Either side may arrive
    first, with no limit on the delay.
    """
    sink = StreamTarget(
        spark, target or new_run_folder(spark, "matched-fixes"), interval
    )
    payment_stream, fix_stream = (
        read_stream(spark, data_dir, name) for name in ("payments", "payment_fixes")
    )
    fixes.start_matching(
        payment_stream, fix_stream, get_reporting_calendar(spark), sink
    ).awaitTermination()
    return fixes.matched_fixes(sink)


def stream_branch_calendar_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert corrections into the stored branch calendars and refresh their monthly aggregates.

    Returns one row per branch and month. ``target`` contains the ``days``, ``months`` and
    ``quarantine`` tables. The valid row with the highest ``row_id`` takes precedence regardless of
    arrival order.
    """
    sink = StreamTarget(spark, target or new_run_folder(spark, "branch-days"), interval)
    branches.start_upsert(
        read_stream(spark, data_dir, "branch_days"), sink
    ).awaitTermination()
    return branches.read_branch_months(sink)
