"""Tests that built-in jobs use the published calendar set in the session config."""

from datetime import date, datetime

import pytest

import daywright as dw
from daywright.cli import main
from daywright.errors import ConstraintViolation, VersionMismatch
from daywright.loads.payments import PaymentLedger
from daywright.plans.catalog import get_all_jobs, get_reference_sql
from daywright.sources.calendars import (
    CALENDAR_SETTING,
    VERSION_SETTING,
    get_reporting_calendar,
)
from tests.awkward import write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def longer_bank_calendar(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("calendar"))
    dw.write_calendar(
        dw.build_calendar(spark, "1899-01-01", "2100-12-31"), path, version="2"
    )
    return path


@pytest.mark.parametrize(
    "name",
    ["add_business_days", "case_aging_at_month_end", "stream_business_day_routing"],
)
def test_job_with_stored_calendar_matches_reference_sql(
    spark, setting, longer_bank_calendar, awkward_dir, name
):
    setting(CALENDAR_SETTING, longer_bank_calendar)
    setting(VERSION_SETTING, "2")
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(JOBS[name]), awkward_dir
    )


def test_rejects_unexpected_calendar_version(spark, setting, longer_bank_calendar):
    setting(CALENDAR_SETTING, longer_bank_calendar)
    with pytest.raises(VersionMismatch):
        get_reporting_calendar(spark)


def test_rejects_calendar_with_missing_days(spark, setting, tmp_path):
    dw.write_calendar(
        dw.build_calendar(spark, "2024-01-01", "2024-12-31"), str(tmp_path)
    )
    setting(CALENDAR_SETTING, str(tmp_path))
    with pytest.raises(ConstraintViolation) as exc_info:
        get_reporting_calendar(spark)
    assert exc_info.value.violations == {"missing days": 73049 - 366}


def test_cli_refreshes_ledger_after_calendar_upgrade(spark, cal, tmp_path, capsys):
    july_4 = datetime(2024, 7, 4, 12)
    data_dir = write_tables(tmp_path / "in", payments=[(1, 1, None, july_4, july_4)])
    calendar_path = f"{tmp_path}/calendar"
    ledger_path = f"{tmp_path}/ledger"
    merge_args = [
        "run",
        "payment_fixes_merge",
        "--data",
        data_dir,
        "--target",
        ledger_path,
    ]
    refresh_args = [
        "refresh-ledger",
        "--path",
        ledger_path,
        "--calendar",
        calendar_path,
    ]

    def read_ledger_rows():
        return collect_sorted_rows(
            PaymentLedger(spark, ledger_path, cal).read().select("booked_on", "BD")
        )

    assert (
        main(["install", "--path", calendar_path])
        == main([*merge_args, "--calendar", calendar_path])
        == 0
    )
    assert read_ledger_rows() == [(date(2024, 7, 4), 4)]

    assert main(["upgrade", "--path", calendar_path, "--version", "02.00.00"]) == 0
    assert main(refresh_args) == 1
    assert main([*refresh_args, "--calendar-version", "02.00.00"]) == 0
    assert capsys.readouterr().out.endswith("refreshed 1 payments\n")
    assert read_ledger_rows() == [(date(2024, 7, 4), None)]
    assert spark.conf.get(CALENDAR_SETTING, None) is None
