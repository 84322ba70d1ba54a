from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import daywright as dw
from daywright.operators.masks import roll_under_mask
from daywright.sources.inputs import read_table
from tests.awkward import CLOSING_RULES, INT_MAX, INT_MIN
from tests.compare import collect_sorted_rows
from tests.plain_calendar import DAY, days_between, holiday_name, is_business_day

DAYS = days_between(date(2021, 12, 18), date(2022, 1, 19))
HOLIDAYS = [
    day
    for day in days_between(date(2021, 1, 1), date(2022, 12, 31))
    if holiday_name(day, dw.US_BANK.rules)
]


def test_business_days_between_matches_numpy(spark, cal):
    pairs_df = spark.createDataFrame(
        [(a, b) for a in DAYS for b in DAYS], "a date, b date"
    )
    counts_df = dw.with_business_days_between(pairs_df, "a", "b", cal, "both")
    counts_df = dw.with_business_days_between(
        counts_df, "a", "b", cal, "after", count_start=False
    )
    for a, b, including_start, excluding_start in counts_df.collect():
        sign = 1 if a <= b else -1
        assert including_start == sign * np.busday_count(
            min(a, b), max(a, b) + DAY, holidays=HOLIDAYS
        )
        assert excluding_start == including_start - sign * np.is_busday(
            a, holidays=HOLIDAYS
        )


def test_business_days_between_handles_calendar_bounds_and_nulls(spark, cal):
    expected = [
        (date(1900, 1, 1), date(2099, 12, 31), 50179),
        (date(2024, 1, 2), None, None),
        (date(2099, 12, 31), date(2100, 1, 4), None),
        (None, date(2024, 1, 2), None),
    ]
    pairs_df = spark.createDataFrame([row[:2] for row in expected], "a date, b date")
    assert (
        collect_sorted_rows(dw.with_business_days_between(pairs_df, "a", "b", cal))
        == expected
    )


def test_add_business_days_matches_numpy(spark, cal):
    input_df = spark.createDataFrame(
        [(d, n) for d in DAYS for n in range(-9, 10)], "d date, n int"
    )
    for day, n, due_on in dw.add_business_days(input_df, "d", "n", cal).collect():
        roll = "backward" if n > 0 else "forward"
        assert due_on == (
            np.busday_offset(day, n, roll, holidays=HOLIDAYS).item() if n else day
        )


def test_add_business_days_returns_null_for_null_or_out_of_range_values(spark, cal):
    rows = [
        (DAYS[0], INT_MAX),
        (DAYS[0], INT_MIN),
        (DAYS[0], None),
        (None, 0),
        (date.max, 0),
    ]
    rows += [(date(2099, 12, 31), 1), (date(1900, 1, 2), -1), (date(1899, 12, 31), 1)]
    result_df = dw.add_business_days(
        spark.createDataFrame(rows, "d date, n int"), "d", "n", cal
    )
    assert collect_sorted_rows(result_df.select("due_on")) == [(None,)] * len(rows)


def test_roll_to_business_day_matches_numpy(spark, cal):
    conventions = ["following", "preceding", "modified_following"]
    spine_df = dw.date_spine(spark, DAYS[0], DAYS[-1])
    for day, *rolled_dates in dw.roll_to_business_day(
        spine_df, "CalendarDate", cal, conventions
    ).collect():
        numpy_rolls = (name.replace("_", "") for name in conventions)
        assert rolled_dates == [
            np.busday_offset(day, 0, roll, holidays=HOLIDAYS).item()
            for roll in numpy_rolls
        ]
    with pytest.raises(ValueError, match="nearest"):
        dw.roll_to_business_day(spine_df, "CalendarDate", cal, ["nearest"])


@pytest.mark.parametrize("forwards", [True, False])
def test_roll_under_mask_skips_five_week_closure(spark, forwards):
    rule_book = dw.RuleBook(dw.HolidayRule(*rule) for rule in CLOSING_RULES)
    masks = [0, 2, dw.US_BANK.mask, rule_book.known_bits]
    days = days_between(date(2024, 1, 27), date(2024, 3, 10))
    rows = [(day, mask) for day in days for mask in masks]
    input_df = spark.createDataFrame(rows, "day date, mask bigint")
    rolled_df = roll_under_mask(
        input_df, F.col("day"), F.col("mask"), rule_book, "rolled", forwards
    )
    for day, mask, result in rolled_df.collect():
        while not is_business_day(day, dw.Schedule(mask, rule_book)):
            day += DAY if forwards else -DAY
        assert result == day


def test_calendar_lookup_accepts_dates_timestamps_and_date_keys(spark, cal):
    rows = [
        (date(2024, 7, 5), datetime(2024, 7, 5, 23, 59, 59), 20240705),
        (None, None, 20230229),
    ]
    facts_df = spark.createDataFrame(rows, "day date, moment timestamp_ntz, key bigint")
    for column in facts_df.columns:
        facts_df = facts_df.transform(
            dw.with_business_day_number, column, cal, prefix=f"{column}_"
        )
    assert collect_sorted_rows(facts_df.select("day_BD", "moment_BD", "key_BD")) == [
        (4, 4, 4),
        (None, None, None),
    ]


def test_business_day_filter_and_its_inverse_are_complementary(spark, cal):
    days = [
        date(2024, 7, 4),
        date(2024, 7, 5),
        date(2024, 7, 5),
        date(2024, 7, 6),
        date.max,
        None,
    ]
    facts_df = spark.createDataFrame([(day,) for day in days], "day date")
    assert (
        collect_sorted_rows(dw.filter_business_days(facts_df, "day", cal))
        == [(days[1],)] * 2
    )
    excluded_df = dw.filter_business_days(facts_df, "day", cal, keep=False)
    assert collect_sorted_rows(excluded_df) == [
        (day,) for day in days if day != days[1]
    ]


def test_column_name_collision_check_is_case_insensitive(spark, cal):
    facts_df = spark.sql("SELECT DATE '2024-07-05' d, 1 bd")
    with pytest.raises(ValueError, match="prefix"):
        dw.with_date_parts(facts_df, "d")
    with pytest.raises(ValueError, match="prefix"):
        dw.with_business_day_number(facts_df, "d", cal)
    assert dw.with_date_parts(facts_df, "d", prefix="on_").first()[2:] == (
        2024,
        3,
        7,
        5,
    )


def test_date_ranges_are_split_at_month_boundaries(spark):
    start, end = date(2023, 12, 30), date(2024, 2, 29)
    ranges_df = spark.createDataFrame(
        [(start, end), (end, start), (start, None)], "a date, b date"
    )
    assert collect_sorted_rows(
        dw.split_by_month(ranges_df, "a", "b").drop("a", "b")
    ) == [
        (202312, start, date(2023, 12, 31), 2),
        (202401, date(2024, 1, 1), date(2024, 1, 31), 31),
        (202402, date(2024, 2, 1), end, 29),
    ]


def test_sample_tables_match_expected_totals(spark, cal, sample_dir):
    orders_df, line_items_df, events_df = (
        read_table(spark, sample_dir, name) for name in ("orders", "lineitem", "events")
    )
    assert dw.filter_business_days(orders_df, "o_orderdate", cal).count() == 10_281
    assert dw.filter_business_days(events_df, "ts", cal).count() == 6_690
    assert dw.with_holiday_flag(events_df, "ts", cal).filter("IsHoliday").count() == 681
    joined_df = line_items_df.join(
        orders_df, F.col("l_orderkey") == F.col("o_orderkey")
    )
    counts_df = dw.with_business_days_between(
        joined_df, "o_orderdate", "l_shipdate", cal, "days"
    )
    assert counts_df.agg(F.sum("days"), F.sum(F.abs("days"))).first() == (
        1_616_454,
        33_806_236,
    )
