"""Build the date dimension for a single date range or a table of ranges.

Business days are computed at month grain for full years. Daily rows are generated last and only
for the requested range, so a partial-year calendar matches the same slice of the full year.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daywright.dimension.holidays import holidays_by_month
from daywright.dimension.months import apply_mask, day_columns, explode_months
from daywright.dimension.rules import BUILT_IN_RULE_BOOK, US_BANK, RuleBook, Schedule
from daywright.dimension.schema import CALENDAR_COLUMNS, date_attributes
from daywright.functions import dates, day_sets
from daywright.functions.columns import inclusive_range
from daywright.functions.dates import FIRST_DAY, LAST_DAY, DateLike
from daywright.operators.skew import repartition_by_keys

_MONTH_LEVEL_COLUMNS = (
    "IsLeapYear",
    "Q",
    "M",
    "YYYYMM",
    "MonthName",
    "LastDayOfMonth",
    "FirstDayOfQuarter",
    "LastDayOfQuarter",
    "FirstDayOfYear",
    "LastDayOfYear",
)
_DAY_LEVEL_COLUMNS = ("IsWeekend", "W", "D", "DW", "YYYYMMDD", "DayName")
_YEARS_PER_TASK = 25


def _business_bounds(keys: Sequence[str]) -> dict[str, Column]:
    prev_month_end = F.date_sub("FirstDayOfMonth", 1)
    open_days = F.col("open_days")
    first_business_day = F.date_add(prev_month_end, day_sets.first(open_days))
    last_business_day = F.date_add(prev_month_end, day_sets.last(open_days))
    quarter_window = Window.partitionBy(*keys, "Y", "Q")
    year_window = Window.partitionBy(*keys, "Y")
    return {
        "FirstBusinessDayOfMonth": first_business_day,
        "LastBusinessDayOfMonth": last_business_day,
        "FirstBusinessDayOfQuarter": F.min(first_business_day).over(quarter_window),
        "LastBusinessDayOfQuarter": F.max(last_business_day).over(quarter_window),
        "FirstBusinessDayOfYear": F.min(first_business_day).over(year_window),
        "LastBusinessDayOfYear": F.max(last_business_day).over(year_window),
    }


def _days(
    months_df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Explode full years of month rows into daily dimension rows from ``start`` through ``end``."""
    day = F.col("CalendarDate")
    epoch_days = inclusive_range(
        F.unix_date(F.greatest("FirstDayOfMonth", start)),
        F.unix_date(F.least("LastDayOfMonth", end)),
    )
    return (
        months_df.withColumns(
            date_attributes(F.col("FirstDayOfMonth"), *_MONTH_LEVEL_COLUMNS)
        )
        .withColumns(_business_bounds(keys))
        .withColumn("_epoch_day", F.explode(epoch_days))
        .withColumn("CalendarDate", F.date_from_unix_date("_epoch_day"))
        .withColumns(date_attributes(day, *_DAY_LEVEL_COLUMNS) | day_columns(day))
        .select(*keys, *CALENDAR_COLUMNS)
    )


def build_calendar(
    spark: SparkSession,
    start: DateLike = FIRST_DAY,
    end: DateLike = LAST_DAY,
    schedule: Schedule = US_BANK,
    tasks: int | None = None,
) -> DataFrame:
    """Build the 29-column dimension with one row per day from ``start`` through ``end``.

    ``BD``, ``BDM`` and all bounds refer to full periods, even if the range covers only part of one.
    A period without business days has null business-day bounds.

    Years are split into ``tasks`` partitions (default: one per 25 years), with no join or shuffle.
    Use one partition for a broadcast-only calendar, so its running counts also avoid a shuffle.
    """
    start_date, end_date = dates.as_date_range(start, end)
    tasks = tasks or (end_date.year - start_date.year) // _YEARS_PER_TASK + 1
    months_df = holidays_by_month(
        spark, schedule.rules, start_date.year, end_date.year, tasks
    )
    months_df = apply_mask(months_df, F.lit(schedule.mask))
    months_df = months_df.withColumns(date_attributes(F.col("FirstDayOfMonth"), "Y"))
    days_df = _days(
        months_df,
        ["holiday_year"],
        dates.date_literal(start_date),
        dates.date_literal(end_date),
    )
    return days_df.drop("holiday_year")


@lru_cache(maxsize=8)
def bank_calendar(spark: SparkSession) -> DataFrame:
    """Return the standard US bank calendar for 1900 to 2099, in a single partition for lookups.

    Callers in the same session share the lazy plan. No rows are cached.
    """
    return build_calendar(spark, tasks=1)


def build_calendars(
    requests_df: DataFrame,
    rule_book: RuleBook = BUILT_IN_RULE_BOOK,
    key: str = "request_id",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build a calendar per request, in one table with ``key`` and ``carried`` as leading columns.

    Each request needs ``start_date``, ``end_date``, ``day_mask`` and a unique ``key``, and must be
    valid (see :mod:`daywright.dimension.requests`). The only shuffle moves one row per request and
    year, so a 200-year request is distributed across the cluster like 200 one-year requests.
    """
    year = F.col("Y")
    years = F.sequence(F.year("start_date"), F.year("end_date")).cast("array<smallint>")
    request_years_df = requests_df.select(
        key, *carried, "start_date", "end_date", "day_mask", F.explode(years).alias("Y")
    )
    january, december = (F.make_date(year, F.lit(month), F.lit(1)) for month in (1, 12))
    months_df = explode_months(
        repartition_by_keys(request_years_df, key, "Y"), january, december, rule_book
    )
    return _days(months_df, [key, *carried], F.col("start_date"), F.col("end_date"))
