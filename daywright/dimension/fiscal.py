"""A 4-4-5 fiscal calendar with 52 or 53 full weeks per year.

A fiscal year ends on the Saturday nearest to January 31 of the following year. Week 53 belongs to
period 12.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import ColumnOrName, div, require_new_columns

FISCAL_COLUMNS = (
    "fiscal_year",
    "fiscal_period",
    "fiscal_week",
    "period_start",
    "period_end",
)


def _fiscal_year_start(fiscal_year: Column) -> Column:
    return dates.weekday_on_or_after(
        F.make_date(fiscal_year, F.lit(1), F.lit(29)), dates.SUNDAY
    )


def _date_after_periods(fiscal_year: Column, periods: Column) -> Column:
    weeks = 4 * periods + div(periods, 3)
    return F.date_add(_fiscal_year_start(fiscal_year), (7 * weeks).cast("int"))


def with_fiscal_periods(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Add the fiscal year, period and week of ``date_col``, and the period start and end dates."""
    require_new_columns(df, FISCAL_COLUMNS)
    day = dates.to_calendar_date(date_col)
    year, period, week = map(F.col, FISCAL_COLUMNS[:3])
    year_expr = F.year(day) - (day < _fiscal_year_start(F.year(day))).cast("int")
    weeks_before = week - 1 - (week > 52).cast("int")
    period_expr = (
        3 * div(weeks_before, 13) + F.least(div(weeks_before % 13, 4), F.lit(2)) + 1
    )
    next_start = F.when(period == 12, _fiscal_year_start(year + 1)).otherwise(
        _date_after_periods(year, period)
    )
    return (
        df.withColumn("fiscal_year", year_expr.cast("smallint"))
        .withColumn(
            "fiscal_week",
            (div(F.datediff(day, _fiscal_year_start(year)), 7) + 1).cast("smallint"),
        )
        .withColumn("fiscal_period", period_expr.cast("smallint"))
        .withColumn("period_start", _date_after_periods(year, period - 1))
        .withColumn("period_end", F.date_sub(next_start, 1))
        .select(*df.columns, *FISCAL_COLUMNS)
    )
