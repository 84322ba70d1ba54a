"""Load feeds, publish reporting tables, and merge later changes into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.functions.dates import date_literal, to_calendar_date
from daywright.loads.feed import load_payment_feed
from daywright.loads.journal import publish_journal
from daywright.loads.mart import publish_mart, read_mart
from daywright.loads.monthly_report import MonthlyReport
from daywright.loads.payments import PaymentLedger, publish_enriched_payments
from daywright.operators import updates
from daywright.sources.calendars import (
    resolve_calendar_path,
    get_expected_version,
    get_reporting_calendar,
)
from daywright.sources.inputs import read_table
from daywright.sources.workspace import new_run_folder

SECOND_LOAD_FROM = "2024-07-01"


def payment_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load valid feed lines by month, quarantine the rest, and report each line's status.

    Returns one row per line, with a ``status`` of ``ok``, ``bad_fields``, ``bad_date``,
    ``bad_amount`` or ``repeat``. Writes the ``loaded`` and ``quarantine`` tables to ``target``.
    Together they must reconcile with the input. A rerun overwrites both.
    """
    lines = read_table(spark, data_dir, "payment_feed")
    cal = get_reporting_calendar(spark)
    result = load_payment_feed(lines, cal, target or new_run_folder(spark, "feed"))
    detail_cols = [
        "feed_ref",
        "CalendarDate",
        "amount_cents",
        "YYYYMM",
        "BD",
        "HolidayName",
    ]
    loaded = result.loaded.select("line_id", F.lit("ok").alias("status"), *detail_cols)
    return loaded.unionByName(
        result.quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def payments_enrich_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish payments by month with calendar columns for booking, value and settlement dates.

    Returns the published table, one row per payment, which reports can use without a calendar join.
    An invalid date produces nulls only in its own calendar columns. If the session has no published
    calendar configured, the bank calendar is stored alongside the payments.
    """
    target = target or new_run_folder(spark, "enriched-payments")
    calendar_path = resolve_calendar_path(spark, f"{target}/calendar")
    version = get_expected_version(spark)
    payments = read_table(spark, data_dir, "payments")
    return publish_enriched_payments(
        payments, calendar_path, f"{target}/payments", version
    )


def payment_fixes_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new payments to the ledger, and merge corrections, additions and cancellations into it.

    Returns the stored ledger, one row per active payment. The most recently issued fix takes
    precedence regardless of arrival order. Only the affected month partitions are rewritten.
    """
    target = target or new_run_folder(spark, "ledger")
    ledger = PaymentLedger(spark, target, get_reporting_calendar(spark))
    ledger.store(read_table(spark, data_dir, "payments"))
    ledger.merge(read_table(spark, data_dir, "payment_fixes"))
    return ledger.read()


def monthly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored monthly report, one load of payments at a time.

    Returns the stored report, one row per booking month. Late-arriving payments restate previously
    reported months, as flagged by ``refresh_state``. Loads that were already applied are skipped.

    If ``load`` is given, the payments in ``data_dir`` are applied as a single load with that ID.
    Otherwise they are backfilled in two loads: those received before July 2024, and the rest.
    """
    target = target or new_run_folder(spark, "report")
    report = MonthlyReport(spark, target, get_reporting_calendar(spark))
    payments = read_table(spark, data_dir, "payments")
    if load:
        report.apply(load, payments)
    else:
        in_first_load = to_calendar_date("received_at") < date_literal(SECOND_LOAD_FROM)
        report.apply(
            f"received before {SECOND_LOAD_FROM}", payments.filter(in_first_load)
        )
        report.apply(
            f"received from {SECOND_LOAD_FROM}", payments.filter(~in_first_load)
        )
    return report.read()


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each payment's settlement date and amount from its latest uncancelled fix.

    All payment rows are preserved. Matched rows take the fix's values, including nulls. Fixes for
    unknown payments are ignored.
    """
    update_cols = ["settled_on", "amount_cents"]
    fixes = read_table(spark, data_dir, "payment_fixes").filter(~F.col("cancelled"))
    latest_fixes = updates.get_latest_rows(
        fixes, ["payment_id"], ["issued_at", "fix_id"]
    )
    payments = read_table(spark, data_dir, "payments")
    target_df = payments.select("payment_id", "account_id", "channel", *update_cols)
    return updates.update_from(
        target_df, latest_fixes, "payment_id", update_cols, matched_col="was_matched"
    )


def month_close_journal(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a point-in-time journal of monthly closes and their later restatements.

    Returns the stored journal, one row per close, booking month and account whose figures changed.
    A month closes on the third business day of the next month. Late-arriving data never modifies an
    earlier close.
    """
    payments, fixes = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_fixes")
    )
    target = target or new_run_folder(spark, "journal")
    return publish_journal(payments, fixes, get_reporting_calendar(spark), target)


def reporting_mart_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the calendar and daily payment, case and balance facts as plain Parquet.

    Returns one row per account and date key, read back from the ``facts`` and ``calendar``
    directories. Nothing is published unless the facts reconcile with their sources.
    """
    table_names = ("payments", "service_cases", "balance_reports")
    sources = (read_table(spark, data_dir, name) for name in table_names)
    target = target or new_run_folder(spark, "mart")
    publish_mart(
        *sources, get_reporting_calendar(spark), target, get_expected_version(spark)
    )
    return read_mart(spark, target)
