"""Tests for column functions. All malformed input strings are synthetic."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from daywright.functions import dates, day_sets, text, zones
from tests.awkward import INT_MAX, INT_MIN, UNPARSEABLE_DATES
from tests.compare import collect_sorted_rows
from tests.plain_calendar import days_between


def assert_function_outputs(spark, column_fn, expected, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_parse_date(spark):
    leap_day = dict.fromkeys(
        ["2024-02-29", " 20240229 ", "2/29/2024"], date(2024, 2, 29)
    )
    boundaries = {"01/01/1900": date(1900, 1, 1), "12/31/2099": date(2099, 12, 31)}
    invalid = dict.fromkeys([*UNPARSEABLE_DATES, "1899-12-31", "21000101", "19000229"])
    assert_function_outputs(spark, text.parse_date, leap_day | boundaries | invalid)


def test_parse_flag(spark):
    true_cases = dict.fromkeys(["1", " tRuE "], True)
    false_cases = dict.fromkeys([None, "", "  ", "0", "FALSE"], False)
    invalid = dict.fromkeys(["yes", "2", "01", "falſe", "true\n", "\t"])
    assert_function_outputs(spark, text.parse_flag, true_cases | false_cases | invalid)


def test_parse_cents(spark):
    valid = {"-12.50": -1250, " 0.07 ": 7, "-0.00": 0, "9999999999999.99": 10**15 - 1}
    invalid = dict.fromkeys(
        [None, "1", "1.5", ".50", "+1.00", "1.000", "99999999999999.99"]
    )
    assert_function_outputs(spark, text.parse_cents, valid | invalid)


def test_keyword_lowercases_ascii_only(spark):
    non_ascii_keyword = "WEE\N{KELVIN SIGN}"
    assert_function_outputs(
        spark, text.keyword, {" WEEK ": "week", non_ascii_keyword: "wee\N{KELVIN SIGN}"}
    )


def test_day_from_key(spark):
    valid = {
        20000229: date(2000, 2, 29),
        99991231: date.max,
        10000101: date(1000, 1, 1),
    }
    invalid = [
        None,
        0,
        19000229,
        20241301,
        20240100,
        2024011,
        202401011,
        -2024010,
        INT_MAX,
        INT_MIN,
    ]
    assert_function_outputs(
        spark, dates.day_from_key, valid | dict.fromkeys(invalid), "int"
    )


def test_day_from_key_parses_only_valid_keys_over_two_years(spark):
    keys_df = spark.range(2023_00_00, 2025_00_00).union(
        spark.sql(f"SELECT {2**32 + 2024_01_01}")
    )
    parsed_df = keys_df.select(
        "id", dates.day_from_key(F.col("id")).alias("day")
    ).dropna()
    days = days_between(date(2023, 1, 1), date(2024, 12, 31))
    assert collect_sorted_rows(parsed_df) == [
        (int(f"{day:%Y%m%d}"), day) for day in days
    ]


def test_day_set_bounds_and_counts(spark):
    def summarize(day_set):
        counts = day_sets.size(day_set), day_sets.count_days_through(day_set, F.lit(3))
        return F.struct(day_sets.first(day_set), day_sets.last(day_set), *counts)

    expected = {0: (None, None, 0, 0), 0b10110: (2, 5, 3, 2), 2**31 - 1: (1, 31, 31, 3)}
    assert_function_outputs(spark, summarize, expected, "bigint")


def test_day_set_nth_member(spark):
    days_1_3_31 = F.lit(0b101 | 1 << 30).cast("bigint")
    expected = {1: 1, 2: 3, 3: 31} | dict.fromkeys([None, 0, 4])
    assert_function_outputs(
        spark, lambda n: day_sets.nth(days_1_3_31, n), expected, "int"
    )


def day_and_second(utc_ts, zone, common_zones=()):
    local_ts = zones.to_local_timestamp(
        zones.utc_to_instant(utc_ts), zone, common_zones
    )
    return F.struct(zones.local_date_of(local_ts), zones.second_of_day(local_ts))


@pytest.mark.parametrize("common_zones", [[], ["Asia/Kathmandu", "America/New_York"]])
def test_local_time_matches_zoneinfo_around_offset_transitions(spark, common_zones):
    def to_local_time(utc_ts):
        return day_and_second(utc_ts, F.lit("America/New_York"), common_zones)

    expected = {}
    for day in ("1900-01-01", "1969-12-31", "2011-12-30", "2024-03-10", "2024-11-03"):
        for hours in range(30):
            utc_ts = datetime.fromisoformat(day) + timedelta(
                hours=hours, microseconds=-1
            )
            local_ts = utc_ts.replace(tzinfo=UTC).astimezone(
                ZoneInfo("America/New_York")
            )
            expected[utc_ts] = (
                local_ts.date(),
                local_ts.hour * 3600 + local_ts.minute * 60 + local_ts.second,
            )
    assert_function_outputs(spark, to_local_time, expected, "timestamp_ntz")


def test_only_iana_zones_resolve_to_local_time(spark):
    def to_local_time(zone_name):
        utc_noon = F.expr("TIMESTAMP_NTZ '2024-07-01 12:00:00'")
        return day_and_second(utc_noon, zones.resolve_iana_zone(spark, zone_name))

    hour_by_zone = {
        "America/New_York": 8,
        "Etc/GMT+12": 0,
        "EST": 7,
        "ROC": 20,
        "UTC": 12,
    }
    valid = {
        name: (date(2024, 7, 1), hour * 3600) for name, hour in hour_by_zone.items()
    }
    invalid = [None, "", "utc", "PST", "+01:00", "Z", "SystemV/EST5", "Mars/Olympus"]
    assert_function_outputs(
        spark, to_local_time, valid | dict.fromkeys(invalid, (None, None))
    )
