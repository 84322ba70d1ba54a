import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

import daywright as dw
from daywright.errors import ConstraintViolation, VersionMismatch
from daywright.loads.calendars import audit_requested_calendars, load_branch_calendars
from daywright.loads.mart import audit_facts
from daywright.loads.monthly_report import MonthlyReport
from daywright.loads.payments import PaymentLedger
from daywright.plans.calendars import jobs as calendars
from daywright.plans.catalog import get_reference_sql
from daywright.plans.maintenance import jobs
from daywright.sources.calendars import CALENDAR_SETTING, VERSION_SETTING
from daywright.sources.inputs import SCHEMAS, read_table
from daywright.sources.tables import FolderTable
from tests.awkward import CLOSING_RULES, write_tables
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffles,
)
from tests.stops import fail_first_attempt, stopped_before_publishing


def assert_recovers(spark, job, data_dir, target, failure_point):
    with stopped_before_publishing(failure_point):
        job(spark, data_dir, str(target))
    assert_matches_sql(
        job(spark, data_dir, str(target)), get_reference_sql(job), data_dir
    )


def test_feed_load_retry_loads_or_quarantines_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    assert_recovers(spark, jobs.payment_feed_load, awkward_dir, tmp_path, "quarantine")
    loaded_df = FolderTable(spark, f"{tmp_path}/loaded").read()
    quarantine_df = FolderTable(spark, f"{tmp_path}/quarantine").read()
    not_loaded_df = read_table(spark, awkward_dir, "payment_feed").join(
        loaded_df, "line_id", "left_anti"
    )
    assert collect_sorted_rows(quarantine_df.drop("status")) == collect_sorted_rows(
        not_loaded_df
    )
    assert all("/YYYYMM=" in path for path in loaded_df.inputFiles())


def test_enrichment_retry_publishes_each_payment_exactly_once(
    spark, awkward_dir, tmp_path
):
    assert_recovers(
        spark, jobs.payments_enrich_publish, awkward_dir, tmp_path, "payments"
    )


def test_enrichment_uses_configured_calendar_only_if_version_matches(
    spark, setting, awkward_dir, tmp_path
):
    dw.write_calendar(
        dw.build_calendar(spark, "2099-01-01"), str(tmp_path), version="0.9"
    )
    setting(CALENDAR_SETTING, str(tmp_path))
    with pytest.raises(VersionMismatch):
        jobs.payments_enrich_publish(spark, awkward_dir)
    setting(VERSION_SETTING, "0.9")
    enriched_df = jobs.payments_enrich_publish(spark, awkward_dir)
    assert set(
        collect_sorted_rows(enriched_df.select(F.year("booked_CalendarDate")))
    ) == {(2099,), (None,)}


def test_calendar_build_retry_fulfills_or_rejects_every_request(
    spark, awkward_dir, tmp_path
):
    assert_recovers(
        spark, calendars.calendar_requests_build, awkward_dir, tmp_path, "calendars"
    )
    rejected_df = (
        FolderTable(spark, f"{tmp_path}/rejected").read().select("request_id", "reason")
    )
    invalid_df = calendars.calendar_requests_check(spark, awkward_dir).filter(
        "status <> 'ok'"
    )
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        invalid_df.select("request_id", "status")
    )


def test_calendar_with_constraint_violation_is_held_back_with_reason(spark, tmp_path):
    rules = [*CLOSING_RULES[:29], (1 << 60, 19, "x" * 101, "fixed", 6, 2, None, None)]
    date_ranges = [((2, 28), (3, 1)), ((3, 1), (6, 1)), ((6, 2), (6, 3))]
    mask = sum(rule[0] for rule in rules)
    requests = [
        (n, date(2024, *start), date(2024, *end), mask)
        for n, (start, end) in enumerate(date_ranges)
    ]
    data_dir = write_tables(
        tmp_path / "in", holiday_rules=rules, calendar_requests=requests
    )
    calendars_df = calendars.calendar_requests_build(spark, data_dir, str(tmp_path))
    day_counts_df = calendars_df.groupBy("request_id", "publishable").count()
    assert collect_sorted_rows(day_counts_df) == [
        (0, False, 3),
        (1, True, 93),
        (2, False, 2),
    ]
    held_back_df = spark.read.parquet(f"{tmp_path}/held_back").select(
        "request_id", "reason"
    )
    assert collect_sorted_rows(held_back_df.distinct()) == [
        (0, "month_never_open"),
        (2, "name_too_long"),
    ]
    assert spark.read.parquet(f"{tmp_path}/calendars").count() == 93


def test_journal_retry_writes_exactly_once(spark, awkward_dir, tmp_path):
    assert_recovers(spark, jobs.month_close_journal, awkward_dir, tmp_path, "")


def test_mart_retry_overwrites_existing_plain_parquet_tables(
    spark, awkward_dir, tmp_path
):
    for name in ("facts", "calendar"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}")
    assert_recovers(
        spark, jobs.reporting_mart_publish, awkward_dir, tmp_path, "calendar"
    )


def test_audit_facts_raises_on_reconciliation_failure(spark, cal):
    rows = [(20240102, 5), (20240230, 1), (None, 1)]
    facts_df = spark.createDataFrame(rows, ["date_key", "reports"])
    with pytest.raises(ConstraintViolation) as exc_info:
        audit_facts(facts_df, cal, {"reports": 9})
    assert list(exc_info.value.violations.values()) == [-2, 1]


def test_audit_requested_calendars_reports_each_violation(spark):
    rows = [(n, date(2024, 1, 30), date(2024, 2, 2), 3) for n in range(5)]
    requests_df = spark.createDataFrame(rows, SCHEMAS["calendar_requests"])
    calendars_df = dw.build_calendars(requests_df).filter("request_id <> 1")
    corrupted_df = (
        calendars_df.filter("request_id <> 2 OR D <> 30")
        .union(calendars_df.filter("request_id = 3 AND D = 1"))
        .withColumn("Q", F.when(F.col("request_id") != 4, F.col("Q")))
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        audit_requested_calendars(corrupted_df, requests_df)
    assert exc_info.value.violations == {
        "calendars with missing days": 2,
        "calendars with other ends": 1,
        "calendars with repeated days": 1,
        "calendars with missing values": 1,
    }


def test_branch_is_held_back_if_a_month_has_no_business_days(spark, tmp_path):
    rows = [
        (1, 1, "2024-01-02", "0", "0", None, None),
        (2, 1, "2024-02-30", "0", "0", None, None),
        (3, 1, "2024-01-02", "0", "maybe", None, None),
        (4, 2, "2024-01-02", "0", "0", None, None),
        (5, 2, "2024-02-01", "0", "0", None, None),
        (6, 2, "2/1/2024", "0", "1", None, "Refit"),
    ]
    branch_days_df = spark.createDataFrame(rows, SCHEMAS["branch_days"])
    load_branch_calendars(branch_days_df.filter("row_id < 6"), str(tmp_path))
    result = load_branch_calendars(branch_days_df, str(tmp_path))
    assert collect_sorted_rows(result.calendars.select("branch_id", "BD", "BDM")) == [
        (1, 1, 1)
    ]
    assert collect_sorted_rows(result.held_back_days.select("branch_id", "BDM")) == [
        (2, 0),
        (2, 1),
    ]
    assert collect_sorted_rows(result.held_back_branches) == [
        (2, date(2024, 2, 1), date(2024, 2, 1))
    ]
    reasons_df = result.quarantine.select("row_id", "reason")
    assert collect_sorted_rows(reasons_df) == [(2, "bad_date"), (3, "bad_holiday_flag")]


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, cal, awkward_dir, tmp_path
):
    fixes_df = read_table(spark, awkward_dir, "payment_fixes")
    batches = [fixes_df.filter(F.pmod("fix_id", 3) == n) for n in (2, 0, 1)]
    ledger = PaymentLedger(spark, str(tmp_path), cal)
    ledger.store(read_table(spark, awkward_dir, "payments"))
    with stopped_before_publishing():
        ledger.merge(batches[1])
    for batch_df in batches:
        ledger.merge(batch_df)
    files_before = ledger.read().inputFiles()
    ledger.merge(fixes_df)
    assert sorted(ledger.read().inputFiles()) == sorted(files_before)
    assert_matches_sql(
        ledger.read(), get_reference_sql(jobs.payment_fixes_merge), awkward_dir
    )


def test_ledger_applies_fixes_to_late_arriving_payments_despite_task_failures(
    spark, cal, awkward_dir, tmp_path
):
    payments_df = fail_first_attempt(read_table(spark, awkward_dir, "payments"))
    ledger = PaymentLedger(spark, str(tmp_path), cal)
    ledger.store(payments_df.filter("payment_id % 2 = 0"))
    ledger.merge(fail_first_attempt(read_table(spark, awkward_dir, "payment_fixes")))
    ledger.store(payments_df)
    expected_df = jobs.payment_fixes_merge(spark, awkward_dir)
    assert collect_sorted_rows(ledger.read()) == collect_sorted_rows(expected_df)


def test_merge_without_broadcast_shuffles_existing_rows_once(
    spark, cal, no_broadcasts, awkward_dir, monkeypatch, tmp_path
):
    ledger = PaymentLedger(spark, str(tmp_path), cal)
    write_plans = []
    ledger.store(read_table(spark, awkward_dir, "payments"))

    def capture_plan(_table, df, _months):
        write_plans.append(get_physical_plan(df))

    monkeypatch.setattr(FolderTable, "replace_partitions", capture_plan)
    ledger.merge(read_table(spark, awkward_dir, "payment_fixes"))
    # Split at the cache scan: the changes are cached, and the existing rows come first in the plan.
    existing_plan, _, changes_plan = write_plans[0].partition("InMemoryTableScan")
    assert (count_shuffles(existing_plan), existing_plan.count("FileScan")) == (1, 1)
    assert "Join" not in existing_plan
    assert not re.search(r"FileScan.*amount_cents.*merge_state", changes_plan)


def test_report_accumulates_loads_and_deduplicates_by_load_name(spark, tmp_path):
    booked_at = datetime(2024, 7, 5)
    for run_index, load_id in enumerate([1, 2, 3, 2]):
        data_dir = write_tables(
            tmp_path / str(run_index),
            payments=[(load_id, 1, None, booked_at, booked_at)],
        )
        report_df = jobs.monthly_report_refresh(
            spark, data_dir, f"{tmp_path}/report", f"day {load_id}"
        )
    assert collect_sorted_rows(
        report_df.select("YYYYMM", "payments", "added_payments")
    ) == [(202407, 3, 1)]


def test_ledger_refresh_matches_full_rebuild_with_new_calendar(
    spark, cal, awkward_dir, tmp_path
):
    old_cal = dw.build_calendar(
        spark, end="2098-12-31", schedule=dw.US_BANK_WITHOUT_JULY_4
    )
    stale_ledger = PaymentLedger(spark, str(tmp_path), old_cal)
    stale_ledger.store(read_table(spark, awkward_dir, "payments"))
    stale_ledger.merge(read_table(spark, awkward_dir, "payment_fixes"))
    ledger = PaymentLedger(spark, str(tmp_path), cal)
    rows_before = set(collect_sorted_rows(stale_ledger.read()))
    files_before = set(stale_ledger.read().inputFiles())
    with stopped_before_publishing():
        ledger.refresh_calendar()

    changed_df = ledger.refresh_calendar()
    refreshed_df = ledger.read()
    assert_matches_sql(
        refreshed_df, get_reference_sql(jobs.payment_fixes_merge), awkward_dir
    )
    new_rows = [
        row for row in collect_sorted_rows(refreshed_df) if row not in rows_before
    ]
    assert (
        collect_sorted_rows(changed_df.select(refreshed_df.columns)) == new_rows != []
    )
    rewritten_partitions = {
        path.split("/")[-2] for path in set(refreshed_df.inputFiles()) - files_before
    }
    assert all(
        re.fullmatch(r"YYYYMM=(\d+07|2099\d+|\D+)", partition)
        for partition in rewritten_partitions
    )
    assert ledger.refresh_calendar().isEmpty()


def test_report_refresh_is_idempotent_and_skips_unaffected_partitions(
    spark, cal, awkward_dir, tmp_path
):
    payments_df = read_table(spark, awkward_dir, "payments")
    before_cutoff = F.col("received_at") < F.expr("TIMESTAMP_NTZ '2024-07-01'")
    report = MonthlyReport(spark, str(tmp_path), cal)
    assert report.apply("first", payments_df.filter(before_cutoff))
    first_load_files = set(report.read().inputFiles())
    with stopped_before_publishing():
        report.apply("second", payments_df.filter(~before_cutoff))
    assert report.applied_loads() == ["first"]

    assert report.apply("second", payments_df.filter(~before_cutoff))
    assert not report.apply("second", payments_df.filter(~before_cutoff))
    assert_matches_sql(
        report.read(), get_reference_sql(jobs.monthly_report_refresh), awkward_dir
    )
    unchanged_count = report.read().filter("refresh_state = 'kept'").count()
    assert (
        len(first_load_files & set(report.read().inputFiles())) == unchanged_count > 0
    )
