"""Tests that compare report output on small datasets with manually calculated results.

Most rows are dated around Thursday, July 4, 2024. June has 20 business days, the last on Friday
the 28th, and July has 22.
"""

import pytest
from pyspark.sql import functions as F
from pytest import approx

import daywright as dw
from daywright.plans.catalog import get_all_jobs
from daywright.sources.calendars import CALENDAR_SETTING
from tests.awkward import write_tables
from tests.by_hand import at, make_date, make_payment
from tests.compare import collect_sorted_rows
from tests.plain_calendar import days_between, is_business_day

JOBS = get_all_jobs()

PAYMENTS = [
    make_payment(
        1, 1, make_date(6, 28), 100, asked=make_date(6, 28), settled=make_date(7, 1)
    ),
    make_payment(
        2,
        1,
        make_date(6, 29),
        20,
        received=make_date(7, 5),
        asked=make_date(6, 29),
        settled=make_date(7, 1),
    ),
    make_payment(
        3, 1, make_date(7, 3), 3, asked=make_date(7, 4), settled=make_date(7, 3)
    ),
    make_payment(
        4,
        2,
        make_date(7, 4),
        4000,
        asked=make_date(7, 3),
        settled=make_date(7, 8),
        payee=1,
    ),
    make_payment(5, 1, make_date(7, 5), None, asked=make_date(7, 5)),
    *[make_payment(6, 1, make_date(7, 8), 50_000, payee=1)] * 2,
]
TABLES = {
    "payments": PAYMENTS,
    "accounts": [(1, 1, "retail"), (2, 2, "trade")],
    "schedules": [(1, "bank", dw.US_BANK.mask), (2, "weekdays", 3)],
    "payment_fixes": [
        (1, 1, at(make_date(8, 6)), False, 1, at(make_date(7, 1)), None, 101),
        (2, 4, at(make_date(8, 5)), True),
    ],
    "service_cases": [
        (1, 1, "card", at(make_date(7, 3)), at(make_date(7, 5)), 1),
        (2, 2, "card", at(make_date(7, 3)), at(make_date(7, 9)), 1),
        (3, 1, "card", at(make_date(12, 27)), None, 2),
        (4, 3, "card", at(make_date(12, 26)), at(make_date(1, 2, 2025)), 2),
    ],
    "balance_reports": [
        (1, 1, 20240703, 7),
        (2, 1, 20240703, 8),
        (3, 1, 20240703, None),
    ],
    "holiday_rules": [
        (1 << 28, 19, "Again", "fixed", 7, 4),
        (1 << 29, 19, "Second Monday", "nth_weekday", 7, None, 1, 2),
        (1 << 30, 19, "Never", "fixed", 2, 30),
    ],
}
EXPECTED = {
    "weekly_totals": [
        (2024, 26, make_date(6, 23), make_date(6, 29), 5, 2, 120, 2 / 5),
        (2024, 27, make_date(6, 30), make_date(7, 6), 4, 3, 4003, 3 / 4),
        (2024, 28, make_date(7, 7), make_date(7, 13), 5, 1, 50_000, 1 / 5),
    ],
    "holiday_volume_effect": [
        (make_date(7, 4), "Independence Day", 1, 1, 1, 3 / 22, approx(22 / 3))
    ],
    "period_edge_activity": [
        (2024, "month", "first", 12, 0, 0, 0),
        (2024, "month", "last", 12, 1, 100, approx(1 / 12 / (4 / 252))),
        (2024, "quarter", "first", 4, 0, 0, 0),
        (2024, "quarter", "last", 4, 1, 100, approx(1 / 4 / (4 / 252))),
        (2024, "year", "first", 1, 0, 0, 0),
        (2024, "year", "last", 1, 0, 0, 0),
    ],
    "late_postings_after_close": [
        (202406, make_date(7, 3), 2, 1, 100, 20, make_date(7, 5)),
        (202407, make_date(8, 5), 4, 0, 54_003, 0, None),
    ],
    "approx_settlement_day_quantiles": [
        (202406, "web", 2, 1, 1, 1),
        (202407, "web", 2, 0, 2, 2),
    ],
    "holiday_rule_impact": [
        (1 << 28, "Again", 200, 0, 0, 0, 0),
        (1 << 29, "Second Monday", 200, 200, 200, 1, 50_000),
        (1 << 30, "Never", 0, 0, 0, 0, 0),
    ],
    "period_rollup": [
        ("month", make_date(6, 1), "retail", 2, 1, 120, 20, 120 / 20),
        ("month", make_date(7, 1), "retail", 3, 1, 50_003, 22, 50_003 / 22),
        ("month", make_date(7, 1), "trade", 1, 1, 4000, 22, 4000 / 22),
        ("quarter", make_date(4, 1), "retail", 2, 1, 120, 64, 120 / 64),
        ("quarter", make_date(7, 1), "retail", 3, 1, 50_003, 64, 50_003 / 64),
        ("quarter", make_date(7, 1), "trade", 1, 1, 4000, 64, 4000 / 64),
        ("year", make_date(1, 1), "retail", 5, 1, 50_123, 252, 50_123 / 252),
        ("year", make_date(1, 1), "trade", 1, 1, 4000, 252, 4000 / 252),
    ],
    "period_to_date_totals": [
        (1, make_date(6, 28), 100, 100, 100, 100, 126),
        (1, make_date(6, 29), 20, 120, 120, 120, 126),
        (1, make_date(7, 3), 3, 3, 3, 123, 129),
        (1, make_date(7, 5), 0, 3, 3, 123, 130),
        (1, make_date(7, 8), 50_000, 50_003, 50_003, 50_123, 131),
        (2, make_date(7, 4), 4000, 4000, 4000, 4000, 129),
    ],
    "rolling_business_day_totals": [
        (1, make_date(6, 28), 100, 1, 100),
        (1, make_date(7, 1), 20, 2, 120),
        (1, make_date(7, 3), 3, 3, 123),
        (1, make_date(7, 5), 0, 4, 123),
        (1, make_date(7, 8), 50_000, 5, 50_123),
        (2, make_date(7, 5), 4000, 1, 4000),
    ],
    "business_day_streaks": [(1, 4, 2, 3, make_date(7, 3), make_date(7, 8), 2)],
    "own_schedule_due_dates": [
        (1, 1, make_date(7, 5)),
        (2, 2, make_date(7, 4)),
        (3, 1, make_date(12, 31)),
        (4, None, None),
    ],
    "case_closure_curve": [
        (2024, "card", 1, 4, 1, 0, 3 / 4),
        (2024, "card", 2, 3, 0, 1, 3 / 4),
        (2024, "card", 3, 2, 1, 1, 3 / 8),
    ],
    "fiscal_calendar_report": [
        (2024, 5, "web", make_date(6, 2), make_date(6, 29), 20, 2, 120, 20, 0, 0),
        (2024, 6, "web", make_date(6, 30), make_date(8, 3), 24, 4, 54_003, 24, 0, 0),
    ],
    "sql_value_date_report": [
        (202406, "retail", 20, 0, 0, 0, 1, 1, 100, 1),
        (202407, "retail", 22, 1, 1, 1, 0, 0, 0, 0),
        (202407, "trade", 22, 0, 0, 0, 1, 2, 4000, 0),
    ],
    "month_close_journal": [
        (202406, 202406, 1, make_date(7, 3), False, 1, 100, 1, 100),
        (202407, 202406, 1, make_date(8, 5), True, 2, 120, 1, 20),
        (202407, 202407, 1, make_date(8, 5), False, 3, 50_003, 3, 50_003),
        (202408, 202406, 1, make_date(9, 5), True, 1, 20, -1, -100),
        (202408, 202407, 1, make_date(9, 5), True, 4, 50_104, 1, 101),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    assert collect_sorted_rows(JOBS[name](spark, data_dir)) == EXPECTED[name]


def test_month_comparison_aligns_on_business_day_number(spark, data_dir):
    comparison_df = JOBS["same_business_day_comparison"](spark, data_dir)
    rows_by_date = {row[0]: row[1:] for row in collect_sorted_rows(comparison_df)}
    assert len(rows_by_date) == 20 + 22
    assert rows_by_date[make_date(6, 28)] == (20, 100, None, None)
    assert rows_by_date[make_date(7, 5)] == (4, 4003, 0, None)
    assert rows_by_date[make_date(7, 31)] == (22, 54_003, 100, None)


def test_reporting_mart_combines_sources_by_day(spark, data_dir):
    facts_df = JOBS["reporting_mart_publish"](spark, data_dir)
    july_df = facts_df.filter(
        "account_id = 1 AND date_key BETWEEN 20240701 AND 20240731"
    )
    assert collect_sorted_rows(july_df.drop("account_id", "date_key")) == [
        (make_date(7, 3), 3, None, 1, 3, 0, 0, 1, 0, 3, 8),
        (make_date(7, 4), None, "Independence Day", 0, 0, 1, 4000, 0, 0, 0, None),
        (make_date(7, 5), 4, None, 1, 0, 0, 0, 0, 1, 0, None),
        (make_date(7, 8), 5, None, 1, 50_000, 1, 50_000, 0, 0, 0, None),
    ]


def test_fiscal_report_handles_53_week_year_and_rollover(spark, tmp_path):
    days = [
        make_date(1, 28, 2023),
        make_date(1, 29, 2023),
        make_date(2, 3),
        make_date(2, 4),
    ]
    payments = [make_payment(n, 1, day, 10**n) for n, day in enumerate(days)]
    data_dir = write_tables(tmp_path, payments=payments)
    report_df = JOBS["fiscal_calendar_report"](spark, data_dir, f"{tmp_path}/fiscal")
    totals_df = report_df.select(
        "period_start", "period_end", "amount_cents", "prior_amount_cents"
    )
    assert collect_sorted_rows(totals_df) == [
        (make_date(12, 25, 2022), make_date(1, 28, 2023), 1, 0),
        (make_date(1, 29, 2023), make_date(2, 25, 2023), 10, 0),
        (make_date(12, 24, 2023), make_date(2, 3), 100, 11),
        (make_date(2, 4), make_date(3, 2), 1000, 0),
    ]
    published_df = spark.read.parquet(f"{tmp_path}/fiscal").filter(
        F.col("CalendarDate").isin(days)
    )
    weeks_df = published_df.select("fiscal_year", "fiscal_period", "fiscal_week")
    assert collect_sorted_rows(weeks_df) == [
        (2022, 12, 52),
        (2023, 1, 1),
        (2023, 12, 53),
        (2024, 1, 1),
    ]


def test_repair_preserves_branch_weekend_despite_incorrect_flag(spark, tmp_path):
    # The branch closes on Fridays and Saturdays, but Saturday, July 27 is not flagged as a weekend.
    closed_days = {5, 6, 12, 13, 19, 20, 26}
    missing_days = {11, 12, 13, 14, 19}
    rows = [
        (d, 1, str(make_date(7, d)), str(d in closed_days), "0")
        for d in range(1, 32)
        if d not in missing_days
    ]
    repaired_df = JOBS["branch_calendar_repair"](
        spark, write_tables(tmp_path, branch_days=rows)
    )
    business_day_numbers = {
        day: n + 1 for n, day in enumerate(sorted(set(range(1, 32)) - closed_days))
    }
    assert collect_sorted_rows(
        repaired_df.select("CalendarDate", "origin", "IsWeekend", "BD", "BDM")
    ) == [
        (
            make_date(7, d),
            "filled" if d in missing_days else "delivered",
            d in closed_days,
            business_day_numbers.get(d),
            24,
        )
        for d in range(1, 32)
    ]


def test_suspect_days_include_all_outages_and_exclude_july_4_after_upgrade(
    spark, cal, setting, tmp_path
):
    all_days = days_between(make_date(1, 1), make_date(12, 31))
    business_days = [day for day in all_days if is_business_day(day, dw.US_BANK)]
    outages = [
        day
        for day in business_days
        if make_date(3, 4) <= day <= make_date(3, 22) or day == make_date(10, 9)
    ]
    booking_dates = [day for day in business_days if day not in outages] * 20
    data_dir = write_tables(
        tmp_path,
        payments=[make_payment(n, 1, d, 1) for n, d in enumerate(booking_dates)],
    )

    def get_suspect_days():
        findings_df = JOBS["suspect_calendar_days"](spark, data_dir)
        return collect_sorted_rows(findings_df.select("CalendarDate", "finding"))

    assert get_suspect_days() == [
        (day, "looks_closed") for day in sorted([*outages, make_date(7, 4)])
    ]
    dw.write_calendar(cal, f"{tmp_path}/calendar")
    setting(CALENDAR_SETTING, f"{tmp_path}/calendar")
    assert get_suspect_days() == [(day, "looks_closed") for day in outages]
