from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daywright import (
    CALENDAR_SCHEMA,
    US_BANK,
    US_BANK_WITHOUT_JULY_4,
    HolidayRule,
    RuleBook,
    Schedule,
    build_calendar,
    conform_calendar,
    holiday_dates,
)
from daywright.functions.dates import FIRST_DAY, LAST_DAY
from daywright.sources.inputs import SCHEMAS
from tests.awkward import EDGE_CASE_RULES
from tests.compare import collect_sorted_rows
from tests.plain_calendar import calendar_rows

COMPANY_DAY = HolidayRule(1 << 28, 19, "Company Day", "fixed", m=1, dom=15)


@pytest.mark.parametrize(
    ("schedule", "holidays", "business_days"),
    [(US_BANK, 2226, 50179), (US_BANK_WITHOUT_JULY_4, 2026, 50322)],
)
def test_full_calendar_matches_reference(spark, schedule, holidays, business_days):
    cal = build_calendar(spark, schedule=schedule)
    assert cal.schema.simpleString() == CALENDAR_SCHEMA.simpleString()
    assert collect_sorted_rows(cal) == calendar_rows(FIRST_DAY, LAST_DAY, schedule)
    totals = cal.agg(F.count("*"), F.count("HolidayName"), F.count("BD")).first()
    assert totals == (73049, holidays, business_days)


def test_known_dates_have_expected_attributes(cal):
    expected = [
        (date(1900, 1, 1), 1, 2, None, 21, date(1900, 1, 31), "New Year's Day"),
        (date(1900, 2, 28), 9, 4, 19, 19, date(1900, 2, 28), None),
        (date(1999, 12, 31), 53, 6, None, 21, date(1999, 12, 30), "New Year's Day"),
        (date(2000, 1, 1), 1, 7, None, 20, date(2000, 1, 31), "New Year's Day"),
        (date(2000, 2, 29), 10, 3, 20, 20, date(2000, 2, 29), None),
        (date(2000, 12, 31), 54, 1, None, 20, date(2000, 12, 29), None),
        (date(2020, 7, 3), 27, 6, None, 22, date(2020, 7, 31), "Independence Day"),
        (date(2021, 5, 31), 23, 2, None, 20, date(2021, 5, 28), "Memorial Day"),
        (date(2021, 7, 5), 28, 2, None, 21, date(2021, 7, 30), "Independence Day"),
        (date(2021, 12, 24), 52, 6, None, 21, date(2021, 12, 30), "Christmas"),
        (date(2023, 11, 10), 45, 6, None, 20, date(2023, 11, 30), "Veterans Day"),
        (date(2024, 6, 19), 25, 4, 13, 20, date(2024, 6, 28), None),
        (date(2024, 7, 4), 27, 5, None, 22, date(2024, 7, 31), "Independence Day"),
        (date(2024, 11, 28), 48, 5, None, 19, date(2024, 11, 29), "Thanksgiving Day"),
        (date(2099, 12, 31), 53, 5, 22, 22, date(2099, 12, 31), None),
    ]
    columns = [
        "CalendarDate",
        "W",
        "DW",
        "BD",
        "BDM",
        "LastBusinessDayOfMonth",
        "HolidayName",
    ]
    known_dates_df = cal.filter(
        F.col("CalendarDate").isin([row[0] for row in expected])
    )
    assert collect_sorted_rows(known_dates_df.select(columns)) == expected


@st.composite
def schedules(draw):
    kinds = st.sampled_from(
        ["fixed", "sat_to_fri", "sun_to_mon", "nth_weekday", "last_weekday"]
    )
    months = st.sampled_from([1, 2, 3, 12])
    days = st.sampled_from([1, 2, 28, 29, 30, 31])
    definitions = st.tuples(kinds, months, days, st.integers(1, 7), st.integers(1, 5))
    rule_book = RuleBook(
        HolidayRule(1 << (28 + n), draw(st.integers(0, 2)), f"Custom {n}", *definition)
        for n, definition in enumerate(
            draw(st.lists(definitions, min_size=20, max_size=35))
        )
    )
    return Schedule(draw(st.integers(0, 2**28)) & US_BANK.mask).with_custom_rules(
        rule_book
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.dates(date(1500, 1, 1), date(2500, 1, 1)), st.integers(0, 12000), schedules())
def test_calendar_matches_reference_for_any_range_and_schedule(
    spark, start, offset_days, schedule
):
    end = start + timedelta(offset_days)
    cal = build_calendar(spark, start, end, schedule)
    assert collect_sorted_rows(cal) == calendar_rows(start, end, schedule)


def test_single_day_calendar_computes_attributes_over_full_periods(spark, cal):
    single_day_df = build_calendar(spark, "2024-07-05", "2024-07-05")
    assert collect_sorted_rows(single_day_df) == collect_sorted_rows(
        cal.filter(F.col("YYYYMMDD") == 20240705)
    )
    assert single_day_df.select("BD", "BDM", "FirstBusinessDayOfYear").first() == (
        4,
        22,
        date(2024, 1, 2),
    )


def test_zero_mask_makes_every_day_a_business_day(spark):
    cal = build_calendar(spark, "2024-02-01", "2024-02-29", Schedule(0))
    assert collect_sorted_rows(cal.select("BD", "BDM")) == [
        (day, 29) for day in range(1, 30)
    ]


def test_overlapping_rules_produce_two_holiday_rows_and_one_calendar_row(spark):
    schedule = US_BANK.with_custom_rules(RuleBook([COMPANY_DAY]))
    day = "2024-01-15"
    assert collect_sorted_rows(
        holiday_dates(spark, day, day, schedule).select("rule_bit")
    ) == [(32,), (2**28,)]
    holiday_names_df = build_calendar(spark, day, day, schedule).select("HolidayName")
    assert collect_sorted_rows(holiday_names_df) == [("Martin Luther King Jr. Day",)]


def test_observed_holiday_is_included_when_actual_date_is_out_of_range(spark):
    holidays_df = holiday_dates(spark, "2021-12-26", "2021-12-31")
    assert collect_sorted_rows(holidays_df) == [
        (date(2021, 12, 31), 8, "New Year's Day", "sat_to_fri", 2)
    ]
    assert holiday_dates(spark).count() == 2226


def test_build_calendar_rejects_reversed_range(spark):
    with pytest.raises(ValueError, match="reversed"):
        build_calendar(spark, "2024-01-02", "2024-01-01")


@pytest.mark.parametrize("mask", [4096, US_BANK.mask | 1 << 28, -1])
def test_schedule_rejects_invalid_mask(mask):
    with pytest.raises(ValueError, match=str(mask)):
        Schedule(mask)


def test_rule_book_skips_invalid_rows_and_sorts_rules(spark):
    rule_book = RuleBook.from_table(
        spark.createDataFrame(EDGE_CASE_RULES, SCHEMAS["holiday_rules"])
    )
    bit_positions = [rule.rule_bit.bit_length() - 1 for rule in rule_book.rules[18:]]
    assert bit_positions == [28, 32, 33, 29, 30, 31, 34, 35, 36, 37, 38, 62]


def test_rule_book_rejects_duplicate_and_reserved_bits():
    with pytest.raises(ValueError, match="share a bit"):
        RuleBook([COMPANY_DAY, COMPANY_DAY])
    with pytest.raises(ValueError, match="power of two"):
        RuleBook([HolidayRule(4096, 19, "Reserved", "fixed", m=1, dom=15)])


def test_conform_calendar_casts_reorders_and_fills_defaults(spark):
    input_df = spark.sql(
        "SELECT 2024L y, '7/5/2024' CalendarDate, 99999 BD, 'x' other, 1 id"
    )
    conformed_df = conform_calendar(input_df, keep=["id"])
    assert (
        conformed_df.drop("id").schema.simpleString() == CALENDAR_SCHEMA.simpleString()
    )
    row = conformed_df.first().asDict()
    non_null_values = {name: value for name, value in row.items() if value is not None}
    assert non_null_values == {
        "id": 1,
        "CalendarDate": date(2024, 7, 5),
        "IsWeekend": False,
        "IsHoliday": False,
        "Y": 2024,
    }
