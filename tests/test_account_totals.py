"""Test that per-account running totals shuffle most payments once and stay correct under skew."""

from datetime import timedelta

import pytest

from daywright.plans.catalog import get_reference_sql
from daywright.plans.payments import jobs
from daywright.reports.accounts import rolling_business_day_totals
from daywright.sources.inputs import read_table
from tests.awkward import write_tables
from tests.by_hand import make_date, make_payment
from tests.compare import assert_matches_sql, rows_moved, collect_sorted_rows


@pytest.fixture(params=[jobs.period_to_date_totals, jobs.rolling_business_day_totals])
def job(request):
    return request.param


def day(offset):
    return make_date(12, 1, 2023) + timedelta(offset)


def make_edge_case_payments(account_id, start_id):
    """Build edge-case payments, with every row duplicated.

    Covers nulls, an out-of-range date, distinct payments with the same date and amount,
    a reversal and a non-business day.
    """
    bookings = [
        (None, 1),
        (make_date(12, 31, 1899), 2),
        (make_date(1, 1, 1900), 3),
        (make_date(12, 31, 2099), 4),
    ]
    bookings += [
        (make_date(7, 3), None),
        (make_date(7, 4), 50),
        (make_date(7, 4), 50),
        (make_date(7, 5), None),
        (make_date(7, 5), -7),
    ]
    rows = [
        make_payment(
            start_id + n, account_id, booked_on, cents, received=make_date(1, 1)
        )
        for n, (booked_on, cents) in enumerate(bookings)
    ]
    return rows * 2


def count_shuffled_rows(spark, job, data_dir):
    """Assert that the job's output matches its reference SQL and return the shuffled row count."""
    with rows_moved(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
    return metrics["shuffled"]


def test_unskewed_payments_are_shuffled_once(spark, tmp_path, job):
    rows = [make_payment(n, n % 100, day(n // 100 * 7), n) for n in range(6000)]
    assert count_shuffled_rows(
        spark, job, write_tables(tmp_path, payments=rows)
    ) < 1.1 * len(rows)


def test_heavily_duplicated_payments_are_deduplicated_before_shuffle(
    spark, tmp_path, job
):
    rows = [make_payment(1, 1, day(0), 5)] * 30_000 + [make_payment(2, 2, day(0), 7)]
    assert count_shuffled_rows(spark, job, write_tables(tmp_path, payments=rows)) < 100


def test_edge_case_rows_for_skewed_unskewed_and_null_accounts(spark, tmp_path, job):
    rows = [make_payment(100 + n, 1, day(n % 60), n) for n in range(30_000)]
    rows += (
        make_edge_case_payments(1, 10)
        + make_edge_case_payments(2, 20)
        + make_edge_case_payments(None, 30)
    )
    assert count_shuffled_rows(
        spark, job, write_tables(tmp_path, payments=rows)
    ) < 1.1 * len(rows)


def test_empty_input_shuffles_no_rows(spark, empty_dir, job):
    assert count_shuffled_rows(spark, job, empty_dir) == 0


def test_rolling_totals_for_days_without_a_business_date(spark, tmp_path, cal):
    booking_dates = [
        make_date(6, 1),
        make_date(6, 2),
        make_date(7, 1),
        make_date(7, 3),
        make_date(7, 4),
        make_date(7, 5),
        make_date(7, 6),
        make_date(7, 7),
    ]
    rows = [
        make_payment(n, 1, booked_on, 10**n)
        for n, booked_on in enumerate(booking_dates)
    ]
    payments = read_table(spark, write_tables(tmp_path, payments=rows), "payments")
    one_week_cal = cal.filter("YYYYMMDD BETWEEN 20240701 AND 20240707")
    assert collect_sorted_rows(
        rolling_business_day_totals(payments, one_week_cal, span=2)
    ) == [
        (1, make_date(7, 1), 100, 1, 100),
        (1, make_date(7, 3), 1000, 1, 1000),
        (1, make_date(7, 5), 110_000, 3, 111_000),
        (1, None, 11, 2, 11),
        (1, None, 11_000_000, 4, 11_110_000),
    ]
