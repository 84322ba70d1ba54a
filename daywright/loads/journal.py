"""Monthly close journal: the new entries and restatements recorded at each close.

Closes are never recomputed. Each payment version is valid for one contiguous range of closes, so
it produces one entry at the start of that range and a reversing entry at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import total
from daywright.operators.arithmetic import reverse_cumulative_window
from daywright.operators.lookups import join_calendar
from daywright.operators.updates import get_latest_rows
from daywright.reports.payments import deduplicate_payments, with_booking_day
from daywright.sources.tables import FolderTable

_VALUE_COLUMNS = ("account_id", "booked_on", "amount_cents")


def _with_next_close(
    df: DataFrame, day: Column, cal: DataFrame, close_day: int, output_col: str
) -> DataFrame:
    """Add the first close date on or after ``day``, or null if the calendar has none."""
    next_close = F.min(F.when(F.col("BD") == close_day, F.col("CalendarDate"))).over(
        reverse_cumulative_window()
    )
    after_first_month = F.add_months(dates.date_literal(dates.FIRST_DAY), 1)
    return join_calendar(
        df, F.greatest(day, after_first_month), cal, **{output_col: next_close}
    )


def _build_payment_versions(
    payments: DataFrame, fixes: DataFrame, cal: DataFrame, close_day: int
) -> DataFrame:
    """Build payment versions, each valid from the ``known`` close until the ``superseded`` close.

    Fixes are first deduplicated to the latest per close, which bounds the row count per payment.
    """

    def with_known_close(df: DataFrame, timestamp_col: str) -> DataFrame:
        with_close = _with_next_close(
            df, dates.to_calendar_date(timestamp_col), cal, close_day, "known"
        )
        return with_booking_day(with_close).dropna(subset="known")

    originals = deduplicate_payments(
        with_known_close(payments, "received_at"), "known", *_VALUE_COLUMNS
    )
    latest_fixes = get_latest_rows(
        with_known_close(fixes, "issued_at"),
        ["payment_id", "known"],
        ["issued_at", "fix_id"],
    )
    is_fix = F.isnotnull("cancelled")
    # The original values apply only if no fix is known at the same close or an earlier one.
    version_window = Window.partitionBy("payment_id").orderBy("known", is_fix.desc())
    return (
        latest_fixes.select(*originals.columns, "cancelled")
        .unionByName(originals, allowMissingColumns=True)
        .withColumn("counts", is_fix | (F.row_number().over(version_window) == 1))
        .filter("counts")
        .withColumn("superseded", F.lead("known").over(version_window))
        .filter(
            ~F.col("cancelled").eqNullSafe(True) & dates.in_range(F.col("booked_on"))
        )
    )


def build_close_journal(
    payments: DataFrame, fixes: DataFrame, cal: DataFrame, close_day: int = 3
) -> DataFrame:
    """Return one row per close, booking month and account whose count or sum changed at that close.

    A month closes at the end of business day ``close_day`` of the following month and includes
    everything received or issued by then. A payment is never posted before its booking month closes.
    """
    versions = _build_payment_versions(payments, fixes, cal, close_day)
    earliest_entry_date = F.greatest("known", F.date_add(F.last_day("booked_on"), 1))
    entered = F.col("entered")
    superseded = F.col("superseded")
    entries = (
        _with_next_close(versions, earliest_entry_date, cal, close_day, "entered")
        .filter(superseded.isNull() | (entered < superseded))
        .select(
            *_VALUE_COLUMNS,
            F.posexplode(F.array(entered, superseded)).alias("leaves", "close_on")
        )
        .dropna(subset="close_on")
    )

    sign = 1 - 2 * F.col("leaves")
    count_delta = F.col("payments_change")
    cents_delta = F.col("cents_change")
    booked_month = F.col("booked_YYYYMM")
    close_month = dates.month_key(F.add_months("close_on", -1))
    cumulative_window = Window.partitionBy("account_id", booked_month).orderBy(
        "close_on"
    )
    return (
        entries.withColumn("booked_YYYYMM", dates.month_key(F.col("booked_on")))
        .groupBy(booked_month, "account_id", "close_on")
        .agg(
            total(sign).alias("payments_change"),
            total(sign * F.col("amount_cents")).alias("cents_change"),
        )
        .filter((count_delta != 0) | (cents_delta != 0))
        .select(
            close_month.alias("close_YYYYMM"),
            booked_month,
            "account_id",
            "close_on",
            (booked_month < close_month).alias("is_restatement"),
            F.sum(count_delta).over(cumulative_window).alias("payments"),
            F.sum(cents_delta).over(cumulative_window).alias("amount_cents"),
            count_delta,
            cents_delta,
        )
    )


def publish_journal(
    payments: DataFrame, fixes: DataFrame, cal: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with :func:`build_close_journal` output and read it back."""
    table = FolderTable(payments.sparkSession, path)
    table.replace(build_close_journal(payments, fixes, cal))
    return table.read()
