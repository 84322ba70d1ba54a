"""Process tables of calendar requests: rows with ``start_date``, ``end_date`` and ``day_mask``.

Each row can have its own mask. To avoid building a calendar per mask, rows are joined to a single
broadcast table of holiday dates, and each row's mask is applied after the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.dimension.holidays import holidays_by_year
from daywright.dimension.months import explode_months
from daywright.dimension.rules import (
    BUILT_IN_RULE_BOOK,
    SATURDAY_BIT,
    SUNDAY_BIT,
    WEEKEND_BITS,
    RuleBook,
)
from daywright.functions import dates, day_sets
from daywright.functions.columns import has_any_bits
from daywright.operators.skew import repartition_by_keys


def request_status(rule_book: RuleBook = BUILT_IN_RULE_BOOK) -> Column:
    """Return ``ok`` or the first error: ``missing_value``, ``out_of_range``, ``reversed``, ``bad_mask``."""
    start = F.col("start_date")
    end = F.col("end_date")
    mask = F.col("day_mask")
    return (
        F.when(start.isNull() | end.isNull() | mask.isNull(), "missing_value")
        .when(~dates.in_range(start) | ~dates.in_range(end), "out_of_range")
        .when(start > end, "reversed")
        .when(~rule_book.is_valid_mask(mask), "bad_mask")
        .otherwise("ok")
    )


def get_valid_requests(
    requests_df: DataFrame, rule_book: RuleBook = BUILT_IN_RULE_BOOK
) -> DataFrame:
    """Return the requests that pass validation."""
    return requests_df.filter(request_status(rule_book) == "ok")


def get_rejected_requests(
    requests_df: DataFrame, rule_book: RuleBook = BUILT_IN_RULE_BOOK
) -> DataFrame:
    """Return the requests that fail validation, each with a rejection ``reason``."""
    return requests_df.withColumn("reason", request_status(rule_book)).filter(
        F.col("reason") != "ok"
    )


def check_requests(
    requests_df: DataFrame,
    rule_book: RuleBook = BUILT_IN_RULE_BOOK,
    key: str = "request_id",
) -> DataFrame:
    """Return each request's status and decoded mask. Null or negative masks decode to nulls."""
    mask = F.when(F.col("day_mask") >= 0, F.col("day_mask"))
    return requests_df.select(
        key,
        request_status(rule_book).alias("status"),
        mask.bitwiseAND(~rule_book.known_bits).alias("unknown_bits"),
        mask.bitwiseAND(~WEEKEND_BITS).alias("holiday_mask"),
        has_any_bits(mask, SATURDAY_BIT).alias("closes_saturday"),
        has_any_bits(mask, SUNDAY_BIT).alias("closes_sunday"),
        F.bit_count(mask.bitwiseAND(rule_book.rule_bits)).alias("rule_count"),
    )


def get_request_holidays(
    requests_df: DataFrame,
    rule_book: RuleBook = BUILT_IN_RULE_BOOK,
    key: str = "request_id",
) -> DataFrame:
    """Return one row per valid request, rule selected by its mask, and matching date."""
    valid_df = get_valid_requests(requests_df, rule_book)
    holidays_df = holidays_by_year(requests_df.sparkSession, rule_book.rules)
    years = F.sequence(F.year("start_date"), F.year("end_date"))
    return (
        repartition_by_keys(
            valid_df.select(key, "start_date", "end_date", "day_mask"), key
        )
        .withColumn("Y", F.explode(years))
        .join(F.broadcast(holidays_df), "Y")
        .select("*", F.inline("holidays"))
        .filter(has_any_bits(F.col("day_mask"), F.col("rule_bit")))
        .filter(F.col("CalendarDate").between(F.col("start_date"), F.col("end_date")))
        .select(key, "CalendarDate", "rule_bit", "holiday_name", "kind", "priority")
    )


def count_request_days(
    requests_df: DataFrame,
    rule_book: RuleBook = BUILT_IN_RULE_BOOK,
    key: str = "request_id",
) -> DataFrame:
    """Count calendar, holiday, closed weekend and business days in each request's inclusive range.

    A reversed range yields negated counts, and any other validation error yields nulls. Days are
    counted per month and partially aggregated before the shuffle.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    min_date = F.least(start, end)
    max_date = F.greatest(start, end)
    is_countable = request_status(rule_book).isin(
        "ok", "reversed"
    ) & rule_book.is_valid_mask(F.col("day_mask"))
    requests_df = requests_df.select(key, start, end, "day_mask")

    month_start = F.col("FirstDayOfMonth")
    requested_days = day_sets.without(
        day_sets.through(F.dayofmonth(F.least(max_date, F.last_day(month_start)))),
        day_sets.through(F.dayofmonth(F.greatest(min_date, month_start)) - 1),
    )
    holiday_days = F.col("holiday_days")
    open_days = F.col("open_days")
    days_by_category = {
        "calendar_days": requested_days,
        "holidays": requested_days.bitwiseAND(holiday_days),
        "closed_weekend_days": day_sets.without(
            requested_days, holiday_days.bitwiseOR(open_days)
        ),
        "business_days": requested_days.bitwiseAND(open_days),
    }
    sign = F.when(start > end, -1).otherwise(1)
    count_exprs = [
        F.sum(sign * day_sets.size(days)).cast("int").alias(name)
        for name, days in days_by_category.items()
    ]
    months_df = explode_months(
        repartition_by_keys(requests_df.filter(is_countable), key),
        min_date,
        max_date,
        rule_book,
    )
    invalid_df = requests_df.filter(~is_countable).select(key)
    return (
        months_df.groupBy(key)
        .agg(*count_exprs)
        .unionByName(invalid_df, allowMissingColumns=True)
    )
