"""Resolve holiday rules to dates.

These lookup tables list the dates each rule matches and are independent of any mask. Their size
depends only on the number of years, so one broadcast copy serves any number of masks.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.dimension.rules import (
    LAST_WEEKDAY,
    NTH_WEEKDAY,
    SAT_TO_FRI,
    SATURDAY_BIT,
    SUN_TO_MON,
    SUNDAY_BIT,
    US_BANK,
    HolidayRule,
    Schedule,
)
from daywright.functions import dates
from daywright.functions.columns import nested_literal
from daywright.functions.dates import FIRST_DAY, LAST_DAY, DateLike

_RULES_SCHEMA = (
    "array<struct<rule_bit: bigint, holiday_name: string, kind: string, priority: int, m: int,"
    " months: int, days: int, weekday: int, reach: int, shift: int>>"
)


@dataclass(frozen=True)
class _HolidaySearchSpec:
    """Parameters for resolving a rule's date in any year, normalized across all five rule kinds.

    Offset January 1 by ``months`` and ``days``, then advance to ``weekday`` if it is within
    ``reach`` days. The result is the holiday date, and the observed date is ``shift`` days later.
    """

    months: int
    days: int
    weekday: int | None = None
    reach: int = 0
    shift: int = 0


def _build_search_spec(rule: HolidayRule) -> _HolidaySearchSpec:
    if rule.kind == NTH_WEEKDAY:
        return _HolidaySearchSpec(rule.m - 1, 7 * (rule.nth - 1), rule.iso_dow, reach=6)
    if rule.kind == LAST_WEEKDAY:
        return _HolidaySearchSpec(rule.m, -7, rule.iso_dow, reach=6)
    # If the observed date crosses a year boundary, resolve the holiday in the adjacent year.
    if rule.kind == SAT_TO_FRI:
        month_offset = 12 if (rule.m, rule.dom) == (1, 1) else rule.m - 1
        return _HolidaySearchSpec(month_offset, rule.dom - 1, dates.SATURDAY, shift=-1)
    if rule.kind == SUN_TO_MON:
        month_offset = -1 if (rule.m, rule.dom) == (12, 31) else rule.m - 1
        return _HolidaySearchSpec(month_offset, rule.dom - 1, dates.SUNDAY, shift=1)
    return _HolidaySearchSpec(rule.m - 1, rule.dom - 1)


def _resolve_holiday_date(rule: Column, year_start: Column) -> Column:
    search_start = F.date_add(F.add_months(year_start, rule["months"]), rule["days"])
    days_to_weekday = F.coalesce(
        F.pmod(rule["weekday"] - dates.iso_weekday(search_start), 7), F.lit(0)
    )
    holiday_date = F.date_add(search_start, days_to_weekday)
    # Nonexistent dates (February 30, a missing fifth Friday) overflow the month and yield null.
    is_match = (days_to_weekday <= rule["reach"]) & (F.month(holiday_date) == rule["m"])
    return F.when(is_match, F.date_add(holiday_date, rule["shift"]))


def holidays_by_year(
    spark: SparkSession,
    rules: Sequence[HolidayRule],
    first_year: int = FIRST_DAY.year,
    last_year: int = LAST_DAY.year,
    num_partitions: int = 1,
) -> DataFrame:
    """Return one row per year ``Y``, with a ``holidays`` array in the order of ``rules``.

    Each entry has ``CalendarDate``, ``rule_bit``, ``holiday_name``, ``kind`` and ``priority``.
    """
    search_specs = [
        asdict(rule) | asdict(_build_search_spec(rule))
        for rule in rules
        if rule.is_complete
    ]

    def build_holiday_struct(rule: Column) -> Column:
        rule_fields = ("rule_bit", "holiday_name", "kind", "priority")
        holiday_date = _resolve_holiday_date(rule, F.col("new_year")).alias(
            "CalendarDate"
        )
        return F.struct(holiday_date, *(rule[name].alias(name) for name in rule_fields))

    matches = F.transform(
        nested_literal(search_specs, _RULES_SCHEMA), build_holiday_struct
    )
    holidays = F.filter(matches, lambda match: match["CalendarDate"].isNotNull())
    return (
        spark.range(first_year, last_year + 1, numPartitions=num_partitions)
        .withColumn(
            "new_year", F.make_date(F.col("id").cast("int"), F.lit(1), F.lit(1))
        )
        .select(F.col("id").alias("Y"), holidays.alias("holidays"))
    )


def holidays_by_month(
    spark: SparkSession,
    rules: Sequence[HolidayRule],
    first_year: int = FIRST_DAY.year,
    last_year: int = LAST_DAY.year,
    num_partitions: int = 1,
) -> DataFrame:
    """One row per month, keyed by ``FirstDayOfMonth``, with the ``holidays`` that fall in it.

    Each of the ``tasks`` makes whole years, and Spark knows that of the column ``holiday_year``.
    """
    month, year = F.col("M"), F.col("Y")
    month_holidays = F.filter(
        "holidays", lambda holiday: F.month(holiday["CalendarDate"]) == month
    )
    return (
        holidays_by_year(spark, rules, first_year, last_year, num_partitions)
        .withColumn("M", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            year.alias("holiday_year"),
            F.make_date(year.cast("int"), month, F.lit(1)).alias("FirstDayOfMonth"),
            month_holidays.alias("holidays"),
        )
    )


def closing_bits_by_day(spark: SparkSession, rules: Sequence[HolidayRule]) -> DataFrame:
    """Return each date in the standard range with ``closing_bits``, its weekend and holiday bits.

    A date is a business day under a mask if and only if ``mask & closing_bits`` is zero.
    """
    day = F.col("CalendarDate")
    month_start = F.col("FirstDayOfMonth")
    weekday = dates.iso_weekday(day)
    weekend_bit = (
        F.when(weekday == dates.SATURDAY, SATURDAY_BIT)
        .when(weekday == dates.SUNDAY, SUNDAY_BIT)
        .otherwise(0)
    )
    closing_bits = F.aggregate(
        F.filter("holidays", lambda holiday: holiday["CalendarDate"] == day),
        weekend_bit.cast("bigint"),
        lambda acc, holiday: acc.bitwiseOR(holiday["rule_bit"]),
    )
    return (
        holidays_by_month(spark, rules)
        .withColumn(
            "D", F.explode(F.sequence(F.lit(1), F.dayofmonth(F.last_day(month_start))))
        )
        .withColumn("CalendarDate", F.date_add(month_start, F.col("D") - 1))
        .select(day, closing_bits.alias("closing_bits"))
    )


def holiday_dates(
    spark: SparkSession,
    start: DateLike = FIRST_DAY,
    end: DateLike = LAST_DAY,
    schedule: Schedule = US_BANK,
) -> DataFrame:
    """Return one row per selected rule and matching date from ``start`` through ``end``."""
    start_date, end_date = dates.as_date_range(start, end)
    return (
        holidays_by_year(spark, schedule.rules, start_date.year, end_date.year)
        .select(F.inline("holidays"))
        .filter(dates.in_range(F.col("CalendarDate"), start_date, end_date))
    )
