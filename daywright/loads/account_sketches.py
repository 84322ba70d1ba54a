"""Estimate distinct paying accounts for any period from small, persisted daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.operators.arithmetic import with_periods
from daywright.operators.lookups import is_business_day, join_calendar
from daywright.reports.payments import filter_booked_in_range
from daywright.sources.tables import FolderTable

# 2^14 HyperLogLog registers: at most 16 KiB per day, and a standard error of about 0.8%.
_REGISTER_BITS = 14


def store_daily_sketches(payments: DataFrame, path: str) -> DataFrame:
    """Merge paying accounts into the stored sketch for each booking day and return all sketches.

    ``payments`` may be an incremental batch. Reprocessing a payment is idempotent.
    """
    sketches = (
        filter_booked_in_range(payments)
        .filter(F.isnotnull("account_id"))
        .groupBy("booked_on")
        .agg(F.hll_sketch_agg("account_id", _REGISTER_BITS).alias("accounts"))
    )
    table = FolderTable(payments.sparkSession, path)
    if table.exists():
        sketches_by_day = table.read().unionByName(sketches).groupBy("booked_on")
        sketches = sketches_by_day.agg(F.hll_union_agg("accounts").alias("accounts"))
    table.replace(sketches)
    return table.read()


def active_accounts_by_period(sketches: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month, quarter and year for business, closed and all days."""
    day_kind = F.when(is_business_day(), "business").otherwise("closed")
    daily_df = join_calendar(sketches, "booked_on", calendar_df, own_kind=day_kind)
    merged_df = (
        with_periods(daily_df, "booked_on")
        .withColumn("day_kind", F.explode(F.array("own_kind", F.lit("any"))))
        .groupBy("period_level", "period_start", "day_kind")
        .agg(F.hll_union_agg("accounts").alias("accounts"))
    )
    # A self-union removes the sketch's dependence on input order, so the estimate is deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("accounts", "accounts"))
    return merged_df.withColumn("approx_accounts", estimate).drop("accounts")
