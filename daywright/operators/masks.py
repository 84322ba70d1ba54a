"""Roll dates to business days using a per-row day mask."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension.holidays import closing_bits_by_day
from daywright.dimension.rules import RuleBook
from daywright.functions import dates
from daywright.functions.columns import require_new_columns
from daywright.operators.arithmetic import cumulative_window
from daywright.operators.lookups import join_calendar


def roll_under_mask(
    df: DataFrame,
    day: Column,
    mask: Column,
    rule_book: RuleBook,
    output_col: str,
    forwards: bool = True,
) -> DataFrame:
    """Add ``day`` rolled to a business day under ``mask``, backwards if ``forwards`` is false.

    The result is null if an input is null or either date is outside the standard range.

    A single broadcast lookup serves all masks. For each day that some mask can close, it stores the
    closing bits from that day up to the next day that is open under every mask. Each rule matches
    one day a year, so these arrays are short. The first entry that shares no bits with the mask
    gives the rolled date.
    """
    require_new_columns(df, [output_col])
    direction = 1 if forwards else -1
    epoch_day = F.unix_date("CalendarDate")
    closable_days = (
        closing_bits_by_day(df.sparkSession, rule_book.rules)
        .filter(F.col("closing_bits") != 0)
        .withColumn("run", epoch_day - F.count("*").over(cumulative_window()))
    )
    lookahead_window = (
        Window.partitionBy("run")
        .orderBy(epoch_day * direction)
        .rowsBetween(0, Window.unboundedFollowing)
    )
    lookahead_bits = F.array_append(
        F.collect_list("closing_bits").over(lookahead_window), 0
    )

    masked_bits = F.transform("_ahead", lambda bits: bits.bitwiseAND(mask))
    offset_days = F.coalesce(F.array_position(masked_bits, 0) - 1, F.lit(0)).cast("int")
    rolled_date = F.date_add(day, F.col("_wait") * direction)
    return (
        join_calendar(df, day, closable_days, _ahead=lookahead_bits)
        .withColumn(
            "_wait", F.when(mask.isNotNull() & dates.in_range(day), offset_days)
        )
        .withColumn(output_col, F.when(dates.in_range(rolled_date), rolled_date))
        .drop("_ahead", "_wait")
    )
