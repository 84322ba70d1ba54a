"""Check each job's output against its reference SQL, where one exists."""

import inspect
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from daywright.plans.catalog import get_all_jobs, get_reference_sql
from daywright.session import using_settings
from tests.compare import NO_BROADCASTS, assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

SCHEDULE_JOBS = [
    "attach_own_schedule",
    "case_deadline_report",
    "case_working_time",
    "joint_settlement_date",
    "local_business_date",
    "missing_business_days",
    "own_schedule_due_dates",
    "standing_order_cash_plan",
]
RULE_JOBS = [
    "business_days_by_mask",
    "calendar_requests_build",
    "calendar_upgrade_merge",
]
LARGE_JOIN_JOBS = [
    "order_to_ship_business_days",
    "payment_fixes_merge",
    "period_rollup",
    "stream_branch_calendar_upsert",
    "stream_fix_window_match",
    "update_from",
]
EMPTY_INPUT_JOBS = [
    "calendar_upgrade_merge",
    "case_chain_due_dates",
    "case_closure_curve",
    "check_constraints",
    "daily_orders_gap_filled",
    "date_coverage_audit",
    "holiday_rule_impact",
    "month_close_journal",
    "monthly_report_refresh",
    "open_cases_by_business_day",
    "payment_feed_load",
    "payment_fixes_merge",
    "reporting_mart_publish",
    "stream_branch_calendar_upsert",
    "stream_business_date_totals",
    "stream_fix_window_match",
]

# Scenario name -> (input data fixture, Spark session settings, jobs to compare).
SCENARIOS = {
    "sample": ("sample_dir", {}, JOBS_WITH_SQL),
    "awkward": ("awkward_dir", {}, JOBS_WITH_SQL),
    "month_closed_by_rules": ("closed_month_dir", {}, SCHEDULE_JOBS + RULE_JOBS),
    "beyond_broadcasts": (
        "awkward_dir",
        NO_BROADCASTS,
        SCHEDULE_JOBS + LARGE_JOIN_JOBS,
    ),
    "empty": ("empty_dir", {}, EMPTY_INPUT_JOBS),
}
CASES = [
    (scenario, name)
    for scenario, (*_, job_names) in SCENARIOS.items()
    for name in job_names
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a small job only uses one core."""
    thread_local = threading.local()

    def init_session():
        thread_local.spark = spark.newSession()

    def run_comparison(job, data_dir, settings):
        with using_settings(thread_local.spark, settings):
            assert_matches_sql(
                job(thread_local.spark, data_dir), get_reference_sql(job), data_dir
            )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4, initializer=init_session)
    futures = {}
    for scenario, job_name in (test.callspec.params["case"] for test in selected_tests):
        fixture_name, settings, _ = SCENARIOS[scenario]
        data_dir = request.getfixturevalue(fixture_name)
        futures[scenario, job_name] = pool.submit(
            run_comparison, JOBS[job_name], data_dir, settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "data_dir")


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) >= set(JOBS)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
