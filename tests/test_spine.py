from datetime import date

import pytest

from daywright import date_spine, expand_ranges
from daywright.operators.spine import RangeColumns, rejected_ranges
from daywright.plans.planning import jobs
from daywright.sources.tables import FolderTable
from tests.awkward import INT_MAX
from tests.compare import collect_sorted_rows
from tests.plain_calendar import days_between

COLUMNS = RangeColumns("first", "last", "step", "unit")
RANGE_SCHEMA = "id int, first date, last date, step int, unit string"


@pytest.mark.parametrize(
    ("start", "end", "step", "unit", "expected"),
    [
        ("1900-02-28", "1900-03-01", 1, "day", "1900-02-28 1900-03-01"),
        ("2000-02-28", "2000-03-01", 1, "day", "2000-02-28 2000-02-29 2000-03-01"),
        ("2024-07-05", "2024-07-05", 1, "day", "2024-07-05"),
        ("2024-01-01", "2024-01-29", 2, "week", "2024-01-01 2024-01-15 2024-01-29"),
        (
            "2024-01-31",
            "2024-04-30",
            1,
            "month",
            "2024-01-31 2024-02-29 2024-03-31 2024-04-30",
        ),
        ("2024-01-31", "2024-07-30", 1, "quarter", "2024-01-31 2024-04-30"),
        ("2020-02-29", "2024-02-29", 2, "year", "2020-02-29 2022-02-28 2024-02-29"),
        ("2024-01-01", "2099-12-31", INT_MAX, "year", "2024-01-01"),
    ],
)
def test_date_spine_and_expand_ranges_return_expected_dates(
    spark, start, end, step, unit, expected
):
    days = [date.fromisoformat(day) for day in expected.split()]
    assert collect_sorted_rows(date_spine(spark, start, end, step, unit)) == [
        (day,) for day in days
    ]
    ranges_df = spark.createDataFrame(
        [(1, days[0], date.fromisoformat(end), step, unit)], RANGE_SCHEMA
    )
    expanded_df = expand_ranges(ranges_df, "id", COLUMNS).select(
        "step_no", "spine_date"
    )
    assert collect_sorted_rows(expanded_df) == list(enumerate(days))


def test_long_range_has_no_gaps_at_block_boundaries(spark):
    days = days_between(date(1900, 1, 1), date(2099, 12, 31))
    ranges_df = spark.createDataFrame(
        [(1, days[0], days[-1], 1, " Day ")], RANGE_SCHEMA
    )
    expanded_df = expand_ranges(ranges_df, "id", COLUMNS).select(
        "step_no", "spine_date"
    )
    assert collect_sorted_rows(expanded_df) == list(enumerate(days))


@pytest.mark.parametrize(
    ("end", "step", "unit", "complaint"),
    [
        ("2023-12-31", 1, "day", "reversed"),
        ("2024-01-03", 0, "day", "step"),
        ("2024-01-03", 1, "fortnight", "unit"),
    ],
)
def test_date_spine_rejects_invalid_range(spark, end, step, unit, complaint):
    with pytest.raises(ValueError, match=complaint):
        date_spine(spark, "2024-01-01", end, step, unit)


def test_rejected_ranges_include_reason(spark):
    start, end = date(2024, 1, 1), date(2024, 2, 1)
    invalid_ranges = {
        "missing_value": (start, None, 1, "day"),
        "out_of_range": (start, date.max, 1, "day"),
        "reversed": (end, start, 1, "day"),
        "bad_step": (start, end, 0, "day"),
        "bad_unit": (start, end, 1, "fortnight"),
    }
    ranges_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(invalid_ranges.values())], RANGE_SCHEMA
    )
    rejected_df = rejected_ranges(ranges_df, COLUMNS)
    assert collect_sorted_rows(rejected_df.select("id", "reason")) == list(
        enumerate(invalid_ranges)
    )


def test_every_standing_order_is_expanded_or_rejected(
    spark, awkward_dir, awkward_rows, tmp_path
):
    expanded_df = (
        jobs.date_spine(spark, awkward_dir, str(tmp_path)).select("plan_id").distinct()
    )
    rejected_df = FolderTable(spark, str(tmp_path)).read().select("plan_id")
    assert collect_sorted_rows(expanded_df.union(rejected_df)) == [
        row[:1] for row in awkward_rows["standing_orders"]
    ]
