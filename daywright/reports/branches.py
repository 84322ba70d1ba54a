"""Validate manually maintained branch calendars and compare them with rule-based calendars.

See :mod:`daywright.dimension.branches` for the definitions of valid and current rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension import branches
from daywright.dimension.holidays import closing_bits_by_day
from daywright.dimension.rules import WEEKEND_BITS, RuleBook
from daywright.functions import dates
from daywright.functions.columns import has_any_bits, total
from daywright.operators.lookups import is_business_day, join_calendar


def audit_branches(raw_calendars: DataFrame) -> DataFrame:
    """Compute row counts and data quality metrics for each branch calendar.

    Current rows are checked for missing days, day keys that do not match their date, inconsistent
    holiday flags and names, and months without a business day.
    """
    day = F.col("CalendarDate")
    is_valid = F.isnotnull("day")
    has_key_mismatch = ~F.col("YYYYMMDD").eqNullSafe(dates.day_key(day))
    has_holiday_name = F.coalesce(F.trim("HolidayName") != "", F.lit(False))
    # All of a branch's invalid rows are grouped under a null day.
    daily_stats = (
        branches.conform_deliveries(raw_calendars)
        .groupBy("branch_id", F.when(branches.is_valid_row(), day).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.max_by(has_key_mismatch, "row_id").alias("wrong_key"),
            F.max_by(F.col("IsHoliday") != has_holiday_name, "row_id").alias(
                "name_mismatch"
            ),
            F.max_by(branches.is_open(), "row_id").alias("is_open"),
        )
    )
    monthly_stats = daily_stats.groupBy(
        "branch_id", F.trunc("day", "month").alias("month")
    ).agg(
        total("rows").alias("rows"),
        F.count("day").alias("days"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
        F.count_if(is_valid & F.col("wrong_key")).alias("wrong_keys"),
        F.count_if(is_valid & F.col("name_mismatch")).alias("name_mismatches"),
        F.bool_and(is_valid & ~F.col("is_open")).alias("closed"),
    )
    expected_days = F.datediff(F.max("latest"), F.min("earliest")) + 1
    return monthly_stats.groupBy("branch_id").agg(
        total("rows").alias("delivered_rows"),
        total("rows", F.isnull("month")).alias("unreadable_rows"),
        total(F.col("rows") - F.col("days"), F.isnotnull("month")).alias(
            "replaced_rows"
        ),
        total("days").alias("current_days"),
        F.min("earliest").alias("earliest_day"),
        F.max("latest").alias("latest_day"),
        (F.coalesce(expected_days, F.lit(0)) - total("days")).alias("missing_days"),
        total("wrong_keys").alias("wrong_keys"),
        total("name_mismatches").alias("name_mismatches"),
        F.count_if("closed").alias("closed_months"),
    )


def find_branch_mismatches(raw_calendars: DataFrame, cal: DataFrame) -> DataFrame:
    """Return the dates on which a branch's business-day status differs from ``cal``."""
    days = branches.current_days(raw_calendars).withColumnRenamed(
        "HolidayName", "branch_holiday_name"
    )
    difference = F.when(branches.is_open(), "extra_opening").otherwise("extra_closure")
    return (
        join_calendar(
            days,
            "CalendarDate",
            cal,
            expected=is_business_day(),
            HolidayName="HolidayName",
        )
        .filter(branches.is_open() != F.col("expected"))
        .withColumn("difference", difference)
        .select(
            "branch_id",
            "CalendarDate",
            "difference",
            "branch_holiday_name",
            "HolidayName",
        )
    )


def with_closing_bits(days: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Add ``closing_bits``, a bitmask of the weekend and holiday rules that match each date."""
    bits_by_day = closing_bits_by_day(days.sparkSession, rule_book.rules)
    return join_calendar(days, "CalendarDate", bits_by_day, closing_bits="closing_bits")


def fitted_mask() -> Column:
    """Return a window expression that infers each branch's bitmask.

    A bit is set if it matches at least one of the branch's days and every matching day has the
    corresponding weekend or holiday flag.
    """
    bits = F.col("closing_bits")
    branch_window = Window.partitionBy("branch_id")
    unflagged_weekend = F.when(F.col("IsWeekend"), 0).otherwise(WEEKEND_BITS)
    unflagged_holiday = F.when(F.col("IsHoliday"), 0).otherwise(~WEEKEND_BITS)
    conflicting_bits = bits.bitwiseAND(unflagged_weekend.bitwiseOR(unflagged_holiday))
    return (
        F.bit_or(bits)
        .over(branch_window)
        .bitwiseXOR(F.bit_or(conflicting_bits).over(branch_window))
    )


def fit_branch_masks(raw_calendars: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Infer each branch's bitmask and count the holidays that it does not explain.

    All rules are evaluated at once with bitwise operations, avoiding a row per day and rule.
    """
    mask = F.col("fitted_mask")
    is_holiday = F.col("IsHoliday")
    fitted_rule_bits = mask.bitwiseAND(~WEEKEND_BITS)
    is_unexplained = is_holiday & ~has_any_bits(F.col("closing_bits"), fitted_rule_bits)
    return (
        with_closing_bits(branches.current_days(raw_calendars), rule_book)
        .groupBy("branch_id", "closing_bits", "IsWeekend", "IsHoliday")
        .agg(F.count("*").alias("days"))
        .withColumn("fitted_mask", fitted_mask())
        .groupBy("branch_id", "fitted_mask")
        .agg(
            F.bit_count(fitted_rule_bits).alias("fitted_rules"),
            total("days", is_holiday).alias("holiday_days"),
            total("days", is_unexplained).alias("unexplained_days"),
        )
    )


def _infer_weekend_days() -> Column:
    """Infer each branch's weekend by majority vote, as a Monday-to-Sunday boolean array."""
    weekday = F.weekday("CalendarDate")
    vote = F.when(F.col("IsWeekend"), 1).otherwise(-1)
    vote_sums = (
        F.sum(F.when(weekday == day_index, vote).otherwise(0)) for day_index in range(7)
    )
    return F.array(
        *(vote_sum.over(Window.partitionBy("branch_id")) > 0 for vote_sum in vote_sums)
    )


def repair_branches(raw_calendars: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Fill the gaps in each branch's calendar and add its business-day columns.

    A missing day would otherwise count as closed and shift every later ``BD`` in its month. Values
    for ``filled`` days are inferred from the branch's ``delivered`` days, using the holiday rules
    it always observes and the days of the week (any of the seven) it usually flags as weekend.
    """
    day = F.col("CalendarDate")
    is_delivered = F.col("step") == 0
    next_day = F.lead(day).over(Window.partitionBy("branch_id").orderBy(day))
    date_spine = (
        with_closing_bits(branches.current_days(raw_calendars), rule_book)
        .withColumn("gap", F.zeroifnull(F.datediff(next_day, day) - 1))
        .withColumns({"mask": fitted_mask(), "weekend": _infer_weekend_days()})
        .withColumn("step", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumn("CalendarDate", F.date_add(day, "step"))
        .drop("closing_bits")
    )
    matched_bits = F.col("closing_bits").bitwiseAND(F.col("mask"))
    fill_values = {
        "IsWeekend": F.col("weekend")[F.weekday(day)],
        "IsHoliday": has_any_bits(matched_bits, ~WEEKEND_BITS),
        "HolidayName": rule_book.first_name(matched_bits),
    }
    repaired = with_closing_bits(date_spine, rule_book).select(
        "branch_id",
        day,
        F.when(is_delivered, "delivered").otherwise("filled").alias("origin"),
        *(
            F.when(is_delivered, F.col(name)).otherwise(value).alias(name)
            for name, value in fill_values.items()
        ),
    )
    return branches.backfill_business_days(repaired)
