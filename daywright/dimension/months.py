"""Month-grain calendars, the representation that masks are applied to.

A month row has ``FirstDayOfMonth``, the ``holidays`` selected by its mask, and two day bitsets (see
:mod:`daywright.functions.day_sets`): ``holiday_days``, and ``open_days`` for business days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.dimension.holidays import holidays_by_month
from daywright.dimension.rules import SATURDAY_BIT, SUNDAY_BIT, RuleBook
from daywright.functions import dates, day_sets
from daywright.functions.columns import has_any_bits


def apply_mask(months_df: DataFrame, mask: Column) -> DataFrame:
    """Filter ``holidays`` by ``mask`` and add the ``holiday_days`` and ``open_days`` bitsets."""
    month_start = F.col("FirstDayOfMonth")

    def get_closed_days(bit: int, weekday: int) -> Column:
        first_occurrence = F.dayofmonth(dates.weekday_on_or_after(month_start, weekday))
        return F.when(
            has_any_bits(mask, bit), day_sets.weekly_mask_from(first_occurrence)
        ).otherwise(0)

    selected_holidays = F.filter(
        "holidays", lambda holiday: has_any_bits(mask, holiday["rule_bit"])
    )
    holiday_days = F.aggregate(
        "holidays.CalendarDate",
        day_sets.empty(),
        lambda acc, day: acc.bitwiseOR(day_sets.single_day_mask(F.dayofmonth(day))),
    )
    closed_days = (
        F.col("holiday_days")
        .bitwiseOR(get_closed_days(SATURDAY_BIT, dates.SATURDAY))
        .bitwiseOR(get_closed_days(SUNDAY_BIT, dates.SUNDAY))
    )
    all_days = day_sets.through(F.dayofmonth(F.last_day(month_start)))
    return (
        months_df.withColumn("holidays", selected_holidays)
        .withColumn("holiday_days", holiday_days)
        .withColumn("open_days", day_sets.without(all_days, closed_days))
    )


def explode_months(
    df: DataFrame, start: Column, end: Column, rule_book: RuleBook
) -> DataFrame:
    """Explode each row into one row per month from ``start`` to ``end``, applying its ``day_mask``.

    Months outside the standard range produce no rows.
    """
    month_indexes = F.sequence(dates.month_index(start), dates.month_index(end))
    holidays_df = holidays_by_month(df.sparkSession, rule_book.rules).drop(
        "holiday_year"
    )
    months_df = (
        df.withColumn("_month", F.explode(month_indexes))
        .withColumn("FirstDayOfMonth", dates.month_start(F.col("_month")))
        .drop("_month")
        .join(F.broadcast(holidays_df), "FirstDayOfMonth")
    )
    return apply_mask(months_df, F.col("day_mask"))


def day_columns(day: Column) -> dict[str, Column]:
    """Derive ``IsHoliday``, ``HolidayName``, ``BD`` and ``BDM`` for a date from its month row."""
    dom = F.dayofmonth(day)
    open_days = F.col("open_days")
    is_holiday = day_sets.contains(F.col("holiday_days"), dom)
    first_match_pos = F.array_position("holidays.CalendarDate", day).cast("int")
    business_day_number = F.when(
        day_sets.contains(open_days, dom), day_sets.count_days_through(open_days, dom)
    )
    return {
        "IsHoliday": is_holiday,
        "HolidayName": F.when(
            is_holiday, F.get("holidays.holiday_name", first_match_pos - 1)
        ),
        "BD": business_day_number.cast("smallint"),
        "BDM": day_sets.size(open_days).cast("smallint"),
    }
