"""Test balance, case, order, plan and branch calendar reports against hand-computed 2024 results.

From June to December the months have 20, 22, 22, 20, 22, 19 and 21 business days. Account 1 follows
the bank calendar, account 2 closes only at weekends, and account 3 is not in the accounts table.
"""

from itertools import groupby

import pytest
from pytest import approx

import daywright as dw
from daywright.plans.catalog import get_all_jobs
from tests.awkward import write_tables
from tests.by_hand import at, line, make_date, order, make_payment
from tests.compare import collect_sorted_rows

JOBS = get_all_jobs()

TABLES = {
    "accounts": [(1, 1, "retail"), (2, 2, "trade")],
    "schedules": [(1, "bank", dw.US_BANK.mask), (2, "weekdays", 3)],
    "balance_reports": [
        (1, 1, 20240627, 10),
        (2, 1, 20240629, 99),
        (3, 1, 20240629, 40),
        (4, 1, 20240802, 100),
        (5, 1, 20240920, None),
        (6, 2, 20240230, 1),
        (7, 2, 20240630, 5),
        (8, 2, 20240703, 5),
        (9, 2, 20240705, 8),
    ],
    "service_cases": [
        (1, 1, "card", at(make_date(7, 3)), at(make_date(7, 5)), 1, None),
        (2, 2, "card", at(make_date(7, 3)), at(make_date(7, 9)), 1, 1),
        (3, 1, "loan", at(make_date(9, 27)), None, 2, 2),
        (4, 3, "card", at(make_date(11, 27)), at(make_date(12, 3)), 2, 4),
        (5, 1, "card", at(make_date(7, 6)), at(make_date(7, 7)), None, 99),
    ],
    "orders": [
        order(1, 100.0, make_date(6, 28), "high"),
        order(2, 20.0, make_date(6, 29), "high"),
        order(3, float("nan"), make_date(7, 1), "low"),
        order(4, 7.0, None, "low"),
    ],
    "lineitem": [
        line(1, make_date(6, 28)),
        line(1, make_date(7, 5)),
        line(2, make_date(7, 2)),
        line(2, make_date(6, 1)),
        line(3, make_date(6, 28)),
        line(9, make_date(7, 1)),
    ],
    "monthly_targets": [
        (1, 1, 202407, 999),
        (2, 1, 202407, 2201),
        (3, 1, 202407, None),
        (4, 2, 202406, -30),
        (5, 2, 202413, 7),
    ],
    # July 15 is the month's tenth business day.
    "payments": [
        *[make_payment(1, 1, make_date(7, 15), 1000)] * 2,
        make_payment(2, 1, make_date(7, 16), 5000),
    ],
    "standing_orders": [
        (1, 1, make_date(5, 31), make_date(8, 31), 1, " Month ", 100),
        (2, 1, make_date(7, 1), make_date(7, 4), 3, "day", 7),
        (3, 2, make_date(7, 4), make_date(7, 4), 1, "week", 5),
        (4, 3, make_date(7, 1), None, 1, "day", 1),
    ],
    "branch_days": [
        (1, 1, "2024-07-03", "0", "0", "20240703"),
        (2, 1, "7/4/2024", "0", "0", "20240704"),
        (3, 1, "20240704", "0", "true", "20240704", "Fourth"),
        (4, 1, "2024-07-05", "0", "1", "20240507"),
        (5, 1, "2024-07-06", "1", "0", "20240706"),
        (6, 1, "2024-07-07", "0", "0", "20240707"),
        (7, 1, "2024-08-03", "1", "0", "20240803"),
        (8, 2, "2024-02-30", "0", "0", "20240230"),
    ],
}
EXPECTED = {
    "month_end_balances": [
        (1, 202406, make_date(6, 28), make_date(6, 27), 10, 1),
        (1, 202407, make_date(7, 31), make_date(6, 29), 40, 22),
        (1, 202408, make_date(8, 30), make_date(8, 2), 100, 20),
        (2, 202406, make_date(6, 28), None, None, None),
        (2, 202407, make_date(7, 31), make_date(7, 5), 8, 18),
    ],
    "average_daily_balance": [
        (1, 202406, 4, 25, 2, 10),
        (1, 202407, 31, 40, 22, 40),
        (1, 202408, 2, 70, 2, 70),
        (2, 202406, 1, 5, 0, None),
        (2, 202407, 5, 28 / 5, 4, 23 / 4),
    ],
    "missing_business_days": [
        (1, make_date(6, 28), make_date(8, 1), 24),
        (2, make_date(7, 1), make_date(7, 2), 2),
        (2, make_date(7, 4), make_date(7, 4), 1),
    ],
    "case_days_by_month": [
        (1, 202407, 3, 2, 1),
        (2, 202407, 7, 4, 1),
        (4, 202411, 4, 2, 1 / 2),
        (4, 202412, 3, 2, 1 / 2),
        (5, 202407, 2, 0, None),
    ],
    "case_deadline_report": [
        (202407, 1, 1, 0, 1, 0, 0),
        (202407, 2, 0, 0, 0, 1, 3),
        (202409, 1, 0, 1, 0, 0, 0),
        (202411, None, 1, 0, 0, 0, 0),
    ],
    "mask_change_impact": [
        (1, make_date(7, 4), make_date(7, 5), 1, True),
        (2, make_date(7, 4), make_date(7, 5), 1, False),
    ],
    "case_chain_due_dates": [
        (1, 1, 0, make_date(7, 5)),
        (2, 1, 1, make_date(7, 8)),
        (3, 1, 2, make_date(10, 1)),
        (4, None, None, None),
        (5, 5, 0, make_date(7, 8)),
    ],
    "case_aging_at_month_end": [
        (make_date(9, 30), "loan", 1, 0, 0, 0, 1),
        (make_date(10, 31), "loan", 0, 0, 1, 0, 23),
        (make_date(11, 29), "card", 1, 0, 0, 0, 1),
        (make_date(11, 29), "loan", 0, 0, 1, 0, 42),
        (make_date(12, 31), "loan", 0, 0, 0, 1, 63),
    ],
    "monthly_revenue_per_business_day": [
        (202406, 20, 2, 1, 120, 6),
        (202407, 22, 1, 1, 0, 0),
    ],
    "daily_orders_gap_filled": [
        (make_date(6, 28), False, False, 20, 1, 100),
        (make_date(6, 29), True, False, None, 1, 20),
        (make_date(6, 30), True, False, None, 0, 0),
        (make_date(7, 1), False, False, 1, 1, 0),
    ],
    "order_to_ship_business_days": [
        (202406, "high", 4, 1, approx(8 / 3), 2, 5),
        (202407, "low", 1, 1, None, None, None),
    ],
    "month_end_run_rate": [
        (1, 202407, 2201, 22, 1000, 2200, 6000, False),
        (2, 202406, -30, 20, 0, 0, 0, True),
    ],
    "standing_order_cash_plan": [
        (1, make_date(5, 31), 1, 0, 100),
        (1, make_date(7, 1), 2, 1, 107),
        (1, make_date(7, 5), 1, 1, 7),
        (1, make_date(7, 31), 1, 0, 100),
        (1, make_date(9, 3), 1, 1, 100),
        (2, make_date(7, 4), 1, 0, 5),
    ],
    "branch_calendar_audit": [
        (1, 7, 0, 1, 6, make_date(7, 3), make_date(8, 3), 26, 1, 1, 1),
        (2, 1, 1, 0, 0, None, None, 0, 0, 0, 0),
    ],
    "branch_calendar_diff": [
        (1, make_date(7, 5), "extra_closure", None, None),
        (1, make_date(7, 7), "extra_opening", None, None),
    ],
    "branch_mask_fit": [(1, 1 + 128, 1, 2, 1)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked-examples"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert collect_sorted_rows(JOBS[name](spark, data_dir)) == EXPECTED[name]


def test_backlog_changes_only_when_case_opens_becomes_overdue_or_closes(
    spark, data_dir
):
    daily_rows = collect_sorted_rows(
        JOBS["open_cases_by_business_day"](spark, data_dir)
    )
    assert len(daily_rows) == 20 + 22 + 20 + 22 + 19 + 21
    assert [next(group) for _, group in groupby(daily_rows, lambda row: row[1:])] == [
        (make_date(7, 3), 2, 0),
        (make_date(7, 5), 1, 0),
        (make_date(7, 8), 1, 1),
        (make_date(7, 9), 0, 0),
        (make_date(9, 27), 1, 0),
        (make_date(10, 2), 1, 1),
        (make_date(11, 27), 2, 1),
        (make_date(12, 3), 1, 1),
    ]


def test_target_allocation_preserves_total_and_floors_negative_amounts(spark, data_dir):
    daily_rows = collect_sorted_rows(JOBS["targets_by_business_day"](spark, data_dir))
    assert [row[3] for row in daily_rows] == [100] * 21 + [101] + [-2, -1] * 10
    assert (daily_rows[21], daily_rows[-1]) == (
        (1, make_date(7, 31), 22, 101, 2201),
        (2, make_date(6, 28), 20, -1, -30),
    )


def test_report_repeating_forward_filled_balance_leaves_averages_unchanged(
    spark, tmp_path
):
    reports = [*TABLES["balance_reports"], (10, 1, 20240717, 40)]
    averages = JOBS["average_daily_balance"](
        spark, write_tables(tmp_path, balance_reports=reports)
    )
    assert collect_sorted_rows(averages) == EXPECTED["average_daily_balance"]
