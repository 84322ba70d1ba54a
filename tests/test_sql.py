"""Tests that the SQL functions match the DataFrame operators and also avoid shuffles."""

import re

import pytest
from pyspark.sql import functions as F

import daywright as dw
from daywright.sources.inputs import read_table
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles

QUERY = """
    SELECT
        case_id,
        holiday_name(opened_at),
        following_business_day(opened_at),
        preceding_business_day(opened_at),
        business_days_between(opened_at, closed_at),
        add_business_days(opened_at, allowed_days),
        is_business_day(opened_at)
    FROM {cases}
"""


@pytest.fixture(scope="module", autouse=True)
def registered(cal):
    dw.register_sql(cal)


def test_sql_functions_match_dataframe_operators(spark, cal, awkward_dir):
    cases_df = read_table(spark, awkward_dir, "service_cases")
    expected_df = (
        cases_df.transform(
            dw.attach_calendar, "opened_at", cal, ["HolidayName", "IsWeekend"]
        )
        .transform(
            dw.roll_to_business_day, "opened_at", cal, ["following", "preceding"]
        )
        .transform(dw.with_business_days_between, "opened_at", "closed_at", cal)
        .transform(dw.add_business_days, "opened_at", "allowed_days", cal)
        .withColumn("is_open", ~F.col("IsWeekend") & F.isnull("HolidayName"))
        .drop("IsWeekend", *cases_df.columns[1:])
    )
    assert collect_sorted_rows(
        spark.sql(QUERY, cases=cases_df).toDF(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_sql_functions_use_broadcast_joins(spark, awkward_dir):
    plan = get_physical_plan(
        spark.sql(QUERY, cases=read_table(spark, awkward_dir, "service_cases"))
    )
    assert (set(re.findall(r"\w+Join", plan)), count_shuffles(plan)) == (
        {"BroadcastHashJoin"},
        0,
    )


def test_business_days_between_matches_monthly_counts_in_calendar_view(spark):
    mismatch_expr = (
        "business_days_between(FirstDayOfMonth, LastDayOfMonth) IS DISTINCT FROM BDM"
    )
    assert spark.sql(
        f"SELECT count(*), count_if({mismatch_expr}) FROM calendar"
    ).first() == (73049, 0)
