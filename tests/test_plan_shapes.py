"""Tests for physical plan properties that determine how jobs scale on large tables."""

import inspect
import re

import pytest

from daywright.plans.catalog import get_all_jobs
from daywright.plans.enrichment import jobs as enrichment
from tests.awkward import write_tables
from tests.compare import get_physical_plan, count_shuffles

JOBS = get_all_jobs()
ENRICHMENTS = [
    name for name, job in JOBS.items() if job.__module__ == enrichment.__name__
]
REPORTS = [
    name
    for name, job in JOBS.items()
    if name not in ENRICHMENTS and "target" not in inspect.signature(job).parameters
]
DAILY_TOTALS_JOBS = [
    "holiday_volume_effect",
    "period_edge_activity",
    "same_business_day_comparison",
    "suspect_calendar_days",
    "weekly_totals",
]
FAN_OUT_JOBS = [
    "attach_own_schedule",
    "business_days_by_mask",
    "date_spine",
    "holiday_dates",
]


def test_calendar_plan_has_no_joins_or_shuffles(cal):
    assert not re.search("Join|Exchange", get_physical_plan(cal))


@pytest.mark.parametrize("name", ENRICHMENTS)
def test_enrichment_scans_once_and_never_shuffles(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)
    assert not re.search("Python|memo", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, awkward_dir, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize("name", DAILY_TOTALS_JOBS)
def test_daily_totals_reports_scan_payments_once(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 2)
    assert re.search(
        r"PushedFilters: \[IsNotNull\(booked_at\), GreaterThanOrEqual", plan
    )
    assert "memo" not in plan


@pytest.mark.parametrize("name", FAN_OUT_JOBS)
def test_jobs_repartition_before_fan_out(spark, awkward_dir, name):
    assert "REPARTITION_BY_NUM" in get_physical_plan(JOBS[name](spark, awkward_dir))


def test_many_schedules_with_few_distinct_masks_are_broadcast(spark, tmp_path):
    def get_plan(num_schedules):
        rows = [(n, None, n % 40, "UTC", 0, 60) for n in range(num_schedules)]
        data_dir = write_tables(tmp_path / str(num_schedules), schedules=rows)
        return get_physical_plan(JOBS["attach_own_schedule"](spark, data_dir))

    plan = get_plan(1000)
    assert count_shuffles(plan) == count_shuffles(get_plan(40)) and "_salt" not in plan


def test_chained_lookups_without_broadcast_scan_fact_table_twice(
    spark, no_broadcasts, awkward_dir
):
    plan = get_physical_plan(JOBS["case_working_time"](spark, awkward_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum(not re.search("schedule_id|day_mask", columns) for columns in scans) == 2


def test_sql_report_broadcasts_calendar(spark, no_broadcasts, sample_dir):
    plan = get_physical_plan(JOBS["sql_value_date_report"](spark, sample_dir))
    assert re.findall(r"(?:SortMerge|ShuffledHash)Join \[(\w+)", plan) == ["account_id"]
