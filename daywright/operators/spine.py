"""Generate date spines from date ranges and step intervals.

Each date is an offset from the start date, clamped to the last day of shorter months. Monthly
steps from January 31 therefore give February 28 or 29, March 31 and April 30.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.functions import dates, text
from daywright.functions.columns import div, require_new_columns
from daywright.functions.dates import DateLike
from daywright.operators.skew import repartition_by_keys

DAYS_PER_UNIT = {"day": 1, "week": 7}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = DAYS_PER_UNIT | MONTHS_PER_UNIT

_STEPS_PER_BLOCK = 1024


def date_spine(
    spark: SparkSession,
    start: DateLike,
    end: DateLike,
    step: int = 1,
    unit: str = "day",
    output_col: str = "CalendarDate",
) -> DataFrame:
    """Generate one row every ``step`` units from ``start`` to ``end``, inclusive."""
    first, last = dates.as_date_range(start, end)
    if step < 1:
        raise ValueError(f"step must be at least 1, not {step}")
    if unit in DAYS_PER_UNIT:
        span, add_offset = (last - first).days, F.date_add
    elif unit in MONTHS_PER_UNIT:
        span = (last.year - first.year) * 12 + last.month - first.month
        add_offset = F.add_months
    else:
        raise ValueError(f"unit must be one of {list(UNITS)}, not {unit!r}")
    date_col = add_offset(dates.date_literal(first), F.col("id").cast("int"))
    offsets = spark.range(0, span + 1, min(step * UNITS[unit], span + 1))
    return offsets.filter(date_col <= dates.date_literal(last)).select(
        date_col.alias(output_col)
    )


@dataclass(frozen=True)
class RangeColumns:
    """Column names for a date range and its step. Unit values ignore case and padding."""

    start: str = "start_date"
    end: str = "end_date"
    step: str = "step_size"
    unit: str = "step_unit"

    def fault(self) -> Column:
        """Return the rejection reason for a row's range, or null if it is valid."""
        start, end, step, unit = map(
            F.col, (self.start, self.end, self.step, self.unit)
        )
        return (
            F.when(
                start.isNull() | end.isNull() | step.isNull() | unit.isNull(),
                "missing_value",
            )
            .when(~dates.in_range(start) | ~dates.in_range(end), "out_of_range")
            .when(start > end, "reversed")
            .when(step < 1, "bad_step")
            .when(~text.keyword(unit).isin(*UNITS), "bad_unit")
        )


def rejected_ranges(df: DataFrame, columns: RangeColumns = RangeColumns()) -> DataFrame:
    """Return the invalid rows that :func:`expand_ranges` drops, each with a ``reason``."""
    require_new_columns(df, ["reason"])
    return df.withColumn("reason", columns.fault()).filter(F.col("reason").isNotNull())


def expand_ranges(
    df: DataFrame, key: str, columns: RangeColumns = RangeColumns()
) -> DataFrame:
    """Explode each range into one row per date, adding a 0-based ``step_no`` and ``spine_date``.

    Ranges are split into blocks and repartitioned by block and the unique column ``key`` before
    the dates are generated, so a few very long ranges do not cause straggler tasks.
    """
    require_new_columns(df, ["step_no", "spine_date"])
    start = F.col(columns.start)
    end = F.col(columns.end)
    unit = F.col("_unit")
    unit_length = F.create_map(
        *(F.lit(item) for pair in UNITS.items() for item in pair)
    )[unit]
    by_month = F.col("_by_month")
    stride = F.col("_stride")
    last_step = F.col("_last_step")

    months = dates.month_index(end) - dates.month_index(start)
    whole_months = months - (F.add_months(start, months) > end).cast("int")
    span = F.when(by_month, whole_months).otherwise(F.datediff(end, start))
    blocks = (
        df.filter(columns.fault().isNull())
        .withColumn("_unit", text.keyword(F.col(columns.unit)))
        .withColumn("_by_month", unit.isin(*MONTHS_PER_UNIT))
        .withColumn("_stride", F.col(columns.step).cast("bigint") * unit_length)
        .withColumn("_last_step", div(span, stride).cast("int"))
        .withColumn(
            "_block",
            F.explode(F.sequence(F.lit(0), last_step, F.lit(_STEPS_PER_BLOCK))),
        )
    )

    block_end = F.least(F.col("_block") + (_STEPS_PER_BLOCK - 1), last_step)
    offset = (F.col("step_no") * stride).cast("int")
    date_col = F.when(by_month, F.add_months(start, offset)).otherwise(
        F.date_add(start, offset)
    )
    return (
        repartition_by_keys(blocks, key, "_block")
        .withColumn("step_no", F.explode(F.sequence("_block", block_end)))
        .withColumn("spine_date", date_col)
        .drop("_unit", "_by_month", "_stride", "_last_step", "_block")
    )
