"""Payment activity per account.

Payments can be heavily skewed towards a single account. Such hot keys are always pre-aggregated by
day or month before any window or join, which limits them to at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daywright.functions import dates
from daywright.functions.columns import total
from daywright.operators.arithmetic import (
    PERIOD_LEVELS,
    business_days_before,
    business_days_through,
    following,
    with_periods,
)
from daywright.operators.lookups import is_business_day, join_calendar
from daywright.operators.skew import split_heavy_keys
from daywright.reports.payments import booked_payments, compute_daily_totals


def _drop_null_accounts(payments: DataFrame) -> DataFrame:
    return payments.filter(F.isnotnull("account_id"))


def _entries_by_account(payments: DataFrame) -> DataFrame:
    """Return rows that sum to :func:`compute_daily_totals`, partitioned by ``account_id``.

    Most payments are shuffled only once, by account, which also co-locates duplicates. A hot key
    would overload a single task, so its payments are first aggregated by day across all tasks.
    """
    # Each task buffers its rows twice, to deduplicate and to sort, so double the partition count.
    num_partitions = 2 * int(
        payments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed, non_skewed = split_heavy_keys(
        _drop_null_accounts(payments), "account_id", num_partitions
    )
    # Truncate timestamps to dates to reduce the shuffle size.
    truncated = non_skewed.withColumn("booked_at", dates.to_calendar_date("booked_at"))
    booked = booked_payments(
        truncated.repartition(num_partitions, "account_id"),
        "account_id",
        "amount_cents",
    )
    unaggregated = booked.select(
        "account_id",
        F.col("booked_on").alias("CalendarDate"),
        F.lit(1).cast("bigint").alias("payments"),
        F.zeroifnull("amount_cents").alias("amount_cents"),
    )
    return unaggregated.unionByName(
        compute_daily_totals(skewed, "account_id").repartition(
            num_partitions, "account_id"
        )
    )


def _sum_tied_rows(df: DataFrame, window: WindowSpec, *columns: str) -> DataFrame:
    """Collapse rows that tie in the ``window`` ordering into one row, summing ``columns``.

    Unlike ``groupBy``, this needs no hash table, and downstream windows reuse its sort.
    """
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {name: F.sum(name).over(peer_window) for name in columns}
    is_first = F.row_number().over(window) == F.rank().over(window)
    return df.withColumns({**sums, "_first": is_first}).filter("_first").drop("_first")


def period_rollup(
    payments: DataFrame, accounts: DataFrame, cal: DataFrame
) -> DataFrame:
    """Roll up payments and exact distinct accounts by segment for each month, quarter and year.

    Payments from null or unknown accounts are grouped under the null segment.
    """
    sums = [total(name).alias(name) for name in ("payments", "amount_cents")]
    monthly = (
        booked_payments(payments, "account_id", "amount_cents")
        .groupBy("account_id", F.trunc("booked_on", "month").alias("month"))
        .agg(
            F.count("*").alias("payments"), total("amount_cents").alias("amount_cents")
        )
    )
    # Count each account only in its first active month of a period, so that counts are additive.
    previous_month = F.lag("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    new_account_counts = {
        level: F.count(
            F.when(F.trunc("month", level) > F.col("previous"), F.col("account_id"))
        )
        for level in PERIOD_LEVELS
    }
    # Each account has at most one row per month, so the join and window can share a plain shuffle.
    by_segment = (
        monthly.join(accounts.select("account_id", "segment"), "account_id", "left")
        .withColumn(
            "previous", F.coalesce(previous_month, dates.date_literal(date.min))
        )
        .groupBy("month", "segment")
        .agg(
            *sums,
            *(
                count.alias(f"new_in_{level}")
                for level, count in new_account_counts.items()
            ),
        )
    )

    period_keys = ["period_level", "period_start"]
    level = F.col("period_level")
    new_in_period = (
        F.when(level == name, F.col(f"new_in_{name}")) for name in PERIOD_LEVELS
    )
    business_day_counts = (
        with_periods(cal.select("FirstDayOfMonth", "BDM").distinct(), "FirstDayOfMonth")
        .groupBy(*period_keys)
        .agg(F.sum("BDM").cast("int").alias("business_days"))
    )
    return (
        with_periods(by_segment, "month")
        .groupBy(*period_keys, "segment")
        .agg(*sums, total(F.coalesce(*new_in_period)).alias("paying_accounts"))
        .join(F.broadcast(business_day_counts), period_keys, "left")
        .select(
            *period_keys,
            "segment",
            "payments",
            "paying_accounts",
            "amount_cents",
            "business_days",
        )
        .withColumn(
            "cents_per_business_day", F.try_divide("amount_cents", "business_days")
        )
    )


def period_to_date_totals(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Compute month-, quarter- and year-to-date totals for each account and booking date."""
    day = F.col("CalendarDate")
    entries = _entries_by_account(payments).select(
        "account_id",
        day,
        F.col("amount_cents").alias("day_cents"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
    )
    # Each window partitions by a prefix of these keys and orders by the rest, so they share a sort.
    sort_keys = ["account_id", "year", "quarter", "month", "CalendarDate"]
    daily = _sum_tied_rows(
        entries, Window.partitionBy(*sort_keys[:2]).orderBy(*sort_keys[2:]), "day_cents"
    )
    for name, prefix_len in (("ytd_cents", 2), ("qtd_cents", 3), ("mtd_cents", 4)):
        period_window = Window.partitionBy(*sort_keys[:prefix_len]).orderBy(
            *sort_keys[prefix_len:]
        )
        daily = daily.withColumn(name, F.sum("day_cents").over(period_window))
    totals = daily.select(
        "account_id", day, "day_cents", "mtd_cents", "qtd_cents", "ytd_cents"
    )
    ytd_business_days = F.count("BD").over(Window.partitionBy("Y").orderBy(day))
    return join_calendar(
        totals, day, cal, ytd_business_days=ytd_business_days.cast("int")
    )


def rolling_business_day_totals(
    payments: DataFrame, cal: DataFrame, span: int = 20
) -> DataFrame:
    """Compute rolling totals over ``span`` business days for each account and date with payments.

    Payments booked on non-business days roll forward to the next business day.
    """
    calendar_cols = {"business_on": following(), "number": business_days_before()}
    entries = join_calendar(
        _entries_by_account(payments), "CalendarDate", cal, **calendar_cols
    )
    account_window = Window.partitionBy("account_id").orderBy("number")
    trailing_window = account_window.rangeBetween(1 - span, 0)
    return _sum_tied_rows(entries, account_window, "payments", "amount_cents").select(
        "account_id",
        "business_on",
        F.col("amount_cents").alias("day_cents"),
        F.sum("payments").over(trailing_window).alias("trailing_payments"),
        F.sum("amount_cents").over(trailing_window).alias("trailing_cents"),
    )


def business_day_streaks(payments: DataFrame, cal: DataFrame) -> DataFrame:
    """Find each account's longest streak of business days with payments and longest inactivity gap.

    Non-business days neither extend nor break a streak. Ties resolve to the earliest streak.
    """
    day_number = F.col("number")
    payment_days = _drop_null_accounts(payments).select(
        "account_id", dates.to_calendar_date("booked_at").alias("day")
    )
    active_days = (
        join_calendar(
            payment_days,
            "day",
            cal.filter(is_business_day()),
            number=business_days_through(),
        )
        .filter(day_number.isNotNull())
        .distinct()
    )
    account_window = Window.partitionBy("account_id").orderBy(day_number)
    length = F.col("length")
    # Rank by longest, then earliest. Pack both into a bigint because a struct would force a sort.
    rank_key = F.shiftleft(length.cast("bigint"), 32) - F.unix_date("start")
    return (
        active_days.withColumns(
            {
                "streak": day_number - F.row_number().over(account_window),
                "silence": day_number - F.lag(day_number).over(account_window) - 1,
            }
        )
        .groupBy("account_id", "streak")
        .agg(
            F.count("*").cast("int").alias("length"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
            F.max("silence").alias("silence"),
        )
        .groupBy("account_id")
        .agg(
            F.sum(length).cast("int").alias("active_days"),
            F.count("*").cast("int").alias("streaks"),
            F.max(length).alias("longest_streak"),
            F.max_by("start", rank_key).alias("streak_start"),
            F.max_by("end", rank_key).alias("streak_end"),
            F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence"),
        )
    )
