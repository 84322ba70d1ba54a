"""Test jobs with no exact SQL equivalent against brute-force results or synthetic ground truth."""

import random
from collections import defaultdict
from datetime import date, datetime, time

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daywright import US_BANK, HolidayRule, RuleBook
from daywright.loads.account_sketches import (
    active_accounts_by_period,
    store_daily_sketches,
)
from daywright.models import lateness, regression, timing
from daywright.plans.branches.jobs import holiday_rule_discovery
from daywright.plans.modelling import jobs
from daywright.plans.payments.jobs import approx_active_accounts_by_period
from daywright.reports.payments import daily_counts
from daywright.sources.inputs import read_table
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows
from tests.plain_calendar import DAY, days_between, holiday_name, is_business_day


def read_booked_payments(data_dir):
    """Return (booking date, account ID, channel) for deduplicated payments booked in 1900-2099."""
    raw_rows = pq.read_table(f"{data_dir}/payments.parquet").to_pylist()
    rows_by_id = {row["payment_id"]: row for row in raw_rows if row["booked_at"]}
    rows_in_range = (
        row for row in rows_by_id.values() if 1900 <= row["booked_at"].year <= 2099
    )
    return [
        (row["booked_at"].date(), row["account_id"], row["channel"])
        for row in rows_in_range
    ]


def business_days_of_month(day):
    candidates = days_between(day.replace(day=1), day.replace(day=1) + 30 * DAY)
    return [
        d for d in candidates if d.month == day.month and is_business_day(d, US_BANK)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_calendar_effects_match_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    days = days_between(date(2020, 1, 1), date(2024, 12, 31))
    weekdays = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]
    design_matrix = pd.DataFrame(
        {
            "intercept": 1,
            "trend": (day - days[0]).days / 365.25,
            **{name: day.weekday() == index for index, name in enumerate(weekdays)},
            "holiday": day.weekday() < 5 and day not in business_days,
            "after_holiday": day in business_days
            and bool(holiday_name(day - DAY, US_BANK.rules)),
            "month_first": day == business_days[0],
            "month_last": day == business_days[-1],
        }
        for day, business_days in zip(days, map(business_days_of_month, days))
    )
    counts = defaultdict(lambda: np.zeros(len(days)))
    for day, _, channel in read_booked_payments(data_dir):
        if days[0] <= day <= days[-1]:
            counts[channel][(day - days[0]).days] += 1
    expected = {
        (channel, term): coef
        for channel, series in counts.items()
        for term, coef in zip(
            design_matrix, np.linalg.lstsq(design_matrix.to_numpy(float), series)[0]
        )
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.calendar_effects_fit(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-11)


def test_forecast_beats_weekday_mean_baseline_on_holdout_year(
    spark, cal, sample_dir, tmp_path
):
    result = (
        jobs.daily_volume_forecast(spark, sample_dir)
        .toPandas()
        .sort_values("CalendarDate")
    )
    counts = pd.Series(
        [day for day, _, _ in read_booked_payments(sample_dir)]
    ).value_counts()
    train_counts = counts.reindex(
        days_between(date(2020, 1, 1), date(2023, 12, 31)), fill_value=0
    )
    holdout_days = days_between(date(2024, 1, 1), date(2024, 12, 31))
    assert list(result.CalendarDate) == holdout_days
    assert list(result.actual) == list(counts.reindex(holdout_days, fill_value=0))
    assert list(result.is_business_day) == [
        is_business_day(day, US_BANK) for day in holdout_days
    ]
    weekday_means = train_counts.groupby(date.weekday).mean()
    assert list(result.baseline) == pytest.approx(
        [weekday_means[day.weekday()] for day in holdout_days]
    )
    abs_errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().sum()
    assert (
        result.forecast.min() >= 0 and abs_errors.forecast <= 0.8 * abs_errors.baseline
    )

    payments_df = read_table(spark, sample_dir, "payments")
    train_df = daily_counts(
        payments_df.where(F.year("booked_at") < 2024).repartition(5)
    )
    regression.train_volume_model(
        train_df, cal, "2020-01-01", "2023-12-31", str(tmp_path)
    )
    forecast_df = regression.forecast_volume(
        spark, str(tmp_path), cal, holdout_days[0], holdout_days[-1]
    )
    assert collect_sorted_rows(forecast_df) == list(zip(holdout_days, result.forecast))


def test_late_case_prediction_meets_auc_threshold_without_target_leakage(
    spark, cal, sample_dir, tmp_path
):
    scored_df = jobs.late_case_prediction(spark, sample_dir, str(tmp_path))
    result = scored_df.toPandas()
    is_late = result.is_late
    ranks = result.late_probability.rank()
    auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc >= 0.70
    assert result.late_probability.mean() == pytest.approx(is_late.mean(), abs=0.05)

    masked_df = read_table(spark, sample_dir, "service_cases").withColumn(
        "closed_at", F.lit(None)
    )
    cases_df = lateness.label_late_cases(masked_df, cal).where(F.year("due_on") == 2024)
    (model_path,) = tmp_path.glob("model-*")
    rescored_df = lateness.score_cases(cases_df, cal, str(model_path))
    columns = ["case_id", "late_probability"]
    assert collect_sorted_rows(rescored_df.select(columns)) == collect_sorted_rows(
        scored_df.select(columns)
    )


def test_cases_are_labeled_and_scored_without_training_data(spark, tmp_path):
    opened_at = datetime(2023, 12, 29, 9)
    cases = [
        (1, 1, None, opened_at, datetime(2024, 1, 2, 23), 1, None),
        (2, 1, "unseen", opened_at, datetime(2024, 1, 3), 1, None),
        (3, 1, "unseen", opened_at, None, 2, None),
        (4, 1, "unseen", opened_at, None, 0, None),
    ]
    scored_rows = collect_sorted_rows(
        jobs.late_case_prediction(spark, write_tables(tmp_path, service_cases=cases))
    )
    assert scored_rows == [
        (1, date(2024, 1, 2), False, 0.5),
        (2, date(2024, 1, 2), True, 0.5),
        (3, date(2024, 1, 3), True, 0.5),
    ]


def test_timing_shares_match_brute_force(spark, cal, awkward_dir):
    counts = defaultdict(lambda: np.zeros(5))
    for day, account, _ in read_booked_payments(awkward_dir):
        business_days = business_days_of_month(day)
        in_bucket = [
            day not in business_days,
            day in business_days[:3],
            day in business_days[-3:],
            day.weekday() == 4,
            True,
        ]
        counts[account][in_bucket.index(True)] += 1
    expected = sorted(
        (key, *(n / n.sum())) for key, n in counts.items() if key is not None
    )
    payments_df = read_table(spark, awkward_dir, "payments")
    assert collect_sorted_rows(timing.timing_shares(payments_df, cal)) == expected


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    clustered_df = jobs.account_timing_clusters(spark, sample_dir)
    result = clustered_df.toPandas()
    shares = result[list(timing.SHARE_COLUMNS)]
    centroids = shares.groupby(result.cluster_id).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    reclustered_df = timing.cluster_accounts(
        clustered_df.drop("cluster_id").repartition(7)
    )
    assert collect_sorted_rows(reclustered_df) == collect_sorted_rows(clustered_df)


@pytest.mark.parametrize("accounts", [0, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, accounts):
    identical_shares_df = spark.range(accounts).withColumns(
        dict.fromkeys(timing.SHARE_COLUMNS, F.lit(0.2))
    )
    assert (
        collect_sorted_rows(
            timing.cluster_accounts(identical_shares_df).select("cluster_id")
        )
        == [(0,)] * accounts
    )


def test_adjustment_removes_injected_seasonality_and_business_day_effect(
    spark, tmp_path
):
    days = days_between(date(2020, 1, 1), date(2023, 12, 31))
    bookings = [(1, day) for day in days if is_business_day(day, US_BANK)]
    bookings += [(1, day) for day in days if (day.month, day.day) == (12, 25)] * 24
    bookings += [(1, date(1900, 1, 1)), (None, days[0])]
    bookings += [(2, date(2024, 1, 6)), (2, date(2024, 4, 6))]
    payments = [
        (n, account, None, datetime.combine(day, time()), datetime(2025, 1, 1))
        for n, (account, day) in enumerate(bookings)
    ]
    result = jobs.seasonally_adjusted_volume(
        spark, write_tables(tmp_path, payments=payments * 2)
    )
    result = result.toPandas().sort_values(["account_id", "YYYYMM"])

    component_sum = (
        result.trend + result.season + result.business_day_effect + result.remainder
    )
    assert list(component_sum) == pytest.approx(list(result.payments))
    assert result.payments.sum() == len(bookings) - 1
    assert list(result[result.account_id == 2].payments) == [1, 0, 0, 1]
    seasonal_series = result[(result.account_id == 1) & (result.YYYYMM > 190001)]
    assert len(seasonal_series) == 48 and len(result) == 48 + 1 + 4
    assert list(seasonal_series.season) == pytest.approx(
        ([-2] * 11 + [22]) * 4, abs=0.2
    )
    assert seasonal_series.adjusted_payments.std() < 0.2


@pytest.fixture(scope="module")
def adjusted(spark, tmp_path_factory):
    """Return seasonally adjusted volumes for three synthetic accounts.

    Accounts 23 and 24 have 23 and 24 months of history, with a peak in June. Account 1 has a
    multi-year gap.
    """
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(24)]
    saturdays = [month + (5 - month.weekday()) % 7 * DAY for month in months]
    bookings = [
        (num_months, day)
        for num_months in (23, 24)
        for day in saturdays[:num_months]
        for _ in range(50 if day.month == 6 else 10)
    ]
    bookings += [(1, date(2020, 12, 5)), (1, date(2024, 1, 6))]
    bookings += [(1, date(1900, 1, 1)), (1, date(2099, 12, 31))]
    payments = [
        (n, account, None, datetime.combine(day, time()), datetime(2025, 1, 1))
        for n, (account, day) in enumerate(bookings)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("seasons"), payments=payments)
    return (
        jobs.seasonally_adjusted_volume(spark, data_dir)
        .toPandas()
        .sort_values("YYYYMM")
    )


def test_multi_year_gap_is_zero_filled_within_one_series(adjusted):
    series = adjusted[(adjusted.account_id == 1) & ~adjusted.is_placeholder]
    assert list(series.payments) == [1] + [0] * 36 + [1]


def test_placeholder_months_are_retained_and_flagged(adjusted):
    placeholders = adjusted[adjusted.is_placeholder]
    actual = placeholders[["YYYYMM", "payments", "season"]].values.tolist()
    assert actual == [[190001, 1, 0], [209912, 1, 0]]


def test_seasonal_component_is_similar_for_23_and_24_month_series(adjusted):
    june_seasonality = (
        adjusted[adjusted.YYYYMM == 202106].set_index("account_id").season
    )
    assert june_seasonality[24] == pytest.approx(50 - 160 / 12)
    assert june_seasonality[23] == pytest.approx(june_seasonality[24], rel=0.05)


def test_adjusted_volume_is_non_negative(spark, sample_dir):
    result = jobs.seasonally_adjusted_volume(spark, sample_dir).toPandas()
    component_sum = (
        result.trend + result.season + result.business_day_effect + result.remainder
    )
    assert (result.adjusted_payments >= 0).all() and np.allclose(
        component_sum, result.payments
    )
    assert result.adjusted_payments.sum() == pytest.approx(
        result.payments.sum(), rel=0.03
    )


def test_rule_discovery_finds_injected_rules_despite_random_closures(spark, tmp_path):
    injected_rules = [
        HolidayRule(1 << 28, 19, "Founders' Day", "fixed", m=6, dom=19),
        HolidayRule(1 << 29, 19, "Founders' Day", "sat_to_fri", m=6, dom=19),
        HolidayRule(1 << 30, 19, "Founders' Day", "sun_to_mon", m=6, dom=19),
        HolidayRule(1 << 31, 19, "Spring Fair", "nth_weekday", m=4, iso_dow=3, nth=2),
        HolidayRule(1 << 32, 19, "Harvest Friday", "last_weekday", m=9, iso_dow=5),
    ]
    rng = random.Random(0)
    rows = [(-1, 0, "not a date", "0", "1", None, None)]
    for branch in range(12):
        rules = US_BANK.with_custom_rules(
            RuleBook(injected_rules if branch < 3 else [])
        ).rules
        for day in days_between(date(2020, 1, 1), date(2024, 12, 31)):
            name = holiday_name(day, rules) or ("Snow" if rng.random() < 0.02 else None)
            rows.append((len(rows), branch, str(day), "0", str(bool(name)), None, name))
    discovered_rules = holiday_rule_discovery(
        spark, write_tables(tmp_path, branch_days=rows)
    ).collect()

    fields = ("kind", "m", "dom", "iso_dow", "nth", "holiday_name")
    new_rules = {
        tuple(row[name] for name in fields)
        for row in discovered_rules
        if row.status == "new"
    }
    assert new_rules == {
        tuple(getattr(rule, name) for name in fields) for rule in injected_rules
    }
    branch_count_by_bit = {
        row.known_bit: row.branches for row in discovered_rules if row.status == "known"
    }
    assert branch_count_by_bit[32] == branch_count_by_bit[128] == 12


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_account_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    accounts_by_group = defaultdict(set)
    for day, account, _ in read_booked_payments(data_dir):
        start_months = {
            "month": day.month,
            "quarter": day.month - (day.month - 1) % 3,
            "year": 1,
        }
        for grain, month in start_months.items():
            for day_type in (
                "any",
                "business" if is_business_day(day, US_BANK) else "closed",
            ):
                if account is not None:
                    accounts_by_group[grain, date(day.year, month, 1), day_type].add(
                        account
                    )
    estimates = collect_sorted_rows(approx_active_accounts_by_period(spark, data_dir))
    exact_counts = {key: len(accounts) for key, accounts in accounts_by_group.items()}
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_sketches_have_bounded_size_and_ignore_order_and_duplicates(
    spark, cal, tmp_path
):
    booking_date = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 300).cast("int"))
    payments_df = spark.range(200_000).select(
        F.col("id").alias("account_id"), booking_date.alias("booked_at")
    )
    full_load_df = store_daily_sketches(payments_df, f"{tmp_path}/once")
    store_daily_sketches(payments_df.where("account_id > 50000"), f"{tmp_path}/twice")
    incremental_df = store_daily_sketches(
        payments_df.where("account_id < 150000"), f"{tmp_path}/twice"
    )
    assert full_load_df.agg(F.max(F.length("accounts"))).first()[0] < 17_000
    estimates = collect_sorted_rows(active_accounts_by_period(full_load_df, cal))
    assert estimates == collect_sorted_rows(
        active_accounts_by_period(incremental_df.repartition(3), cal)
    )
    assert (
        "year",
        date(2024, 1, 1),
        "any",
        pytest.approx(200_000, rel=0.05),
    ) in estimates
