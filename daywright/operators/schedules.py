"""Apply per-account business schedules to fact rows.

``accounts`` maps a unique ``account_id`` to a ``schedule_id``. ``schedules`` maps that to a
``day_mask`` and, for time-of-day logic, to ``zone_name``, ``open_minute`` and ``close_minute``.
An account has no schedule if either row is missing or the mask is invalid; its rows get nulls.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.dimension.months import day_columns, explode_months
from daywright.dimension.rules import BUILT_IN_RULE_BOOK, RuleBook
from daywright.functions import dates, day_sets, zones
from daywright.functions.columns import (
    ColumnOrName,
    as_column,
    div,
    require_new_columns,
    total,
)
from daywright.functions.dates import FIRST_DAY, LAST_DAY
from daywright.operators.arithmetic import offset_business_day_number
from daywright.operators.masks import roll_under_mask
from daywright.operators.skew import (
    lookup_join,
    measure_table_size,
    replicated_join,
    row_bytes,
    repartition_by_keys,
)

_YEARS = LAST_DAY.year - FIRST_DAY.year + 1
_MONTH_ROW_BYTES = 64
_HOLIDAY_ENTRY_BYTES = 80
_DAYS_PER_BLOCK = 32
_COMMON_ZONES = 16
_MINUTES_PER_DAY = 24 * 60


class AccountSchedules:
    """Lookup for joining account schedules to fact tables.

    The constructor eagerly measures the size of both tables. The tables and the per-mask calendars
    are broadcast if they fit the broadcast budget, and otherwise use a salted shuffle join.
    """

    def __init__(
        self,
        accounts: DataFrame,
        schedules: DataFrame,
        rule_book: RuleBook = BUILT_IN_RULE_BOOK,
    ):
        self.book = rule_book
        self._accounts = accounts.select("account_id", "schedule_id")
        self._schedules = schedules.filter(rule_book.is_valid_mask(F.col("day_mask")))
        self._accounts_size = measure_table_size(self._accounts)
        stats = self._schedules.agg(
            total(row_bytes(self._schedules)), F.count_distinct("day_mask")
        )
        self._schedules_bytes, self._masks = stats.first()

    def attach(
        self,
        df: DataFrame,
        columns: Sequence[str] = ("schedule_id", "day_mask"),
        account_col: str = "account_id",
        prefix: str = "",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``columns`` from each account's schedule. Invalid IANA time zones become null.

        See :func:`~daywright.operators.skew.lookup_join` for ``keys_from``.
        """
        schedule_cols = {prefix + name: F.col(name) for name in columns}
        require_new_columns(df, schedule_cols)
        if "zone_name" in columns:
            schedule_cols[prefix + "zone_name"] = self._zone
        schedules = self._schedules.select(
            F.col("schedule_id").alias("_schedule"),
            *(expr.alias(name) for name, expr in schedule_cols.items()),
        )
        accounts = self._accounts.toDF(account_col, "_schedule")
        with_schedule_id = lookup_join(
            df, accounts, [account_col], self._accounts_size.bytes, keys_from
        )
        joined = replicated_join(
            with_schedule_id, schedules, ["_schedule"], self._schedules_bytes
        )
        return joined.select(*df.columns, *schedule_cols)

    def with_calendar_columns(self, df: DataFrame, date_col: ColumnOrName) -> DataFrame:
        """Add ``IsHoliday``, ``HolidayName``, ``BD`` and ``BDM`` using the attached ``day_mask``."""
        day = dates.to_calendar_date(date_col)
        columns = day_columns(day)
        require_new_columns(df, columns)
        month_cols = ["holidays", "holiday_days", "open_days"]
        return (
            self._with_month(df, day, month_cols).withColumns(columns).drop(*month_cols)
        )

    def with_position(
        self, df: DataFrame, date_col: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the struct ``output_col`` of running business day counts for the row's ``day_mask``.

        ``before`` and ``through`` count from the start of the standard range, excluding and
        including the date respectively. ``total`` counts the whole range. All three are null for a
        date outside it.
        """
        require_new_columns(df, [output_col])
        day = dates.to_calendar_date(date_col)
        day_of_month = F.dayofmonth(day)
        open_days = F.col("open_days")
        earlier_days = F.col("earlier_days")
        position = F.struct(
            (
                earlier_days + day_sets.count_days_through(open_days, day_of_month - 1)
            ).alias("before"),
            (earlier_days + day_sets.count_days_through(open_days, day_of_month)).alias(
                "through"
            ),
            F.col("all_days").alias("total"),
        )
        month_cols = ["open_days", "earlier_days", "all_days"]
        return (
            self._with_month(df, day, month_cols)
            .withColumn(output_col, position)
            .drop(*month_cols)
        )

    def add_business_days(
        self,
        df: DataFrame,
        date_col: ColumnOrName,
        days_col: ColumnOrName,
        output_col: str = "due_on",
    ) -> DataFrame:
        """Add the date offset by ``days_col`` business days, using the attached ``day_mask``.

        The start date is excluded, and an offset of 0 returns it unchanged. The result is null if
        the mask is null or either date is outside the standard range.
        """
        require_new_columns(df, [output_col])
        days = as_column(days_col)
        target_number = F.col("_number")
        month = F.col("_month")

        def contains_target(candidate: Column) -> Column:
            number_in_month = target_number - candidate["earlier_days"]
            return number_in_month.between(1, day_sets.size(candidate["open_days"]))

        with_target = (
            self.with_position(df, date_col, "_at")
            .withColumn(
                "_number",
                offset_business_day_number(
                    F.col("_at.before"), F.col("_at.through"), days
                ),
            )
            .withColumn("_block", div(target_number, _DAYS_PER_BLOCK))
        )
        # A month has fewer days than a block, so it spans at most two blocks.
        max_bytes = 2 * self._masks * _YEARS * 12 * _MONTH_ROW_BYTES
        day_of_month = day_sets.nth(
            month["open_days"], target_number - month["earlier_days"]
        )
        target_date = F.date_add(month["FirstDayOfMonth"], day_of_month - 1)
        is_unchanged = (days == 0) & F.isnotnull("_at.through")
        return (
            replicated_join(
                with_target, self._months_by_block(), ["day_mask", "_block"], max_bytes
            )
            .withColumn("_month", F.get(F.filter("_months", contains_target), 0))
            .select(
                *df.columns,
                F.when(is_unchanged, dates.to_calendar_date(date_col))
                .otherwise(target_date)
                .alias(output_col),
            )
        )

    def with_local_clock(
        self, df: DataFrame, utc_col: str, output_col: str
    ) -> DataFrame:
        """Add the local time in the attached ``zone_name``, or null if the input is out of range.

        See :mod:`daywright.functions.zones` for how to interpret the result.
        """
        require_new_columns(df, [output_col])
        instant = F.when(
            dates.in_range(dates.to_calendar_date(utc_col)),
            zones.utc_to_instant(F.col(utc_col)),
        )
        local_ts = zones.to_local_timestamp(
            F.col(output_col), F.col("zone_name"), self._common_zones
        )
        return df.withColumn(output_col, instant).withColumn(output_col, local_ts)

    @cached_property
    def _zone(self) -> Column:
        return zones.resolve_iana_zone(self._schedules.sparkSession, F.col("zone_name"))

    @cached_property
    def _common_zones(self) -> list[str]:
        """The most frequent schedule time zones. These only affect performance, never results."""
        counts = self._schedules.groupBy(self._zone.alias("zone")).count().dropna()
        return [
            row.zone
            for row in counts.orderBy(F.desc("count"), "zone").take(_COMMON_ZONES)
        ]

    def _months_by_block(self) -> DataFrame:
        """Collect the few ``_months`` that overlap each block of business day numbers, per mask."""
        earlier_days = F.col("earlier_days")
        day_count = day_sets.size(F.col("open_days"))
        blocks = F.sequence(
            div(earlier_days + 1, _DAYS_PER_BLOCK),
            div(earlier_days + day_count, _DAYS_PER_BLOCK),
        )
        month = F.struct("FirstDayOfMonth", "open_days", earlier_days)
        return (
            self._months.filter(day_count > 0)
            .withColumn("_block", F.explode(blocks))
            .groupBy("day_mask", "_block")
            .agg(F.collect_list(month).alias("_months"))
        )

    @cached_property
    def _months(self) -> DataFrame:
        """One row per distinct mask and month, with running counts of business days."""
        masks = repartition_by_keys(
            self._schedules.select("day_mask"), "day_mask"
        ).distinct()
        first_day = dates.date_literal(FIRST_DAY)
        last_day = dates.date_literal(LAST_DAY)
        day_count = day_sets.size(F.col("open_days"))
        running_window = Window.partitionBy("day_mask").orderBy("FirstDayOfMonth")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return explode_months(masks, first_day, last_day, self.book).withColumns(
            {
                "earlier_days": F.sum(day_count).over(running_window) - day_count,
                "all_days": F.sum(day_count).over(full_window),
            }
        )

    def _with_month(
        self, df: DataFrame, day: Column, columns: Sequence[str]
    ) -> DataFrame:
        require_new_columns(df, columns)
        year_bytes = 12 * _MONTH_ROW_BYTES
        if "holidays" in columns:
            names = (rule.holiday_name.encode() for rule in self.book.rules)
            year_bytes += sum(_HOLIDAY_ENTRY_BYTES + len(name) for name in names)
        max_bytes = self._masks * _YEARS * year_bytes
        months = self._months.select(
            "day_mask", F.col("FirstDayOfMonth").alias("_month"), *columns
        )
        keyed = df.withColumn("_month", F.trunc(day, "month"))
        joined = replicated_join(keyed, months, ["day_mask", "_month"], max_bytes)
        return joined.select(*df.columns, *columns)


def with_local_business_date(
    df: DataFrame,
    utc_col: str,
    schedules: AccountSchedules,
    account_col: str = "account_id",
) -> DataFrame:
    """Add ``local_on``, the date in the account's time zone, and the business date ``business_on``.

    Timestamps at or after closing time, or on a non-business day, roll to the next business day.
    """
    require_new_columns(df, ["local_on"])
    schedule_cols = ["day_mask", "zone_name", "close_minute"]
    local_ts = F.col("_clock")
    close_second = F.col("close_minute").cast("bigint") * 60
    local_day = zones.local_date_of(local_ts)
    localized = (
        schedules.attach(df, schedule_cols, account_col)
        .transform(schedules.with_local_clock, utc_col, "_clock")
        .withColumn(
            "local_on",
            F.when(close_second.isNotNull() & dates.in_range(local_day), local_day),
        )
    )
    earliest_date = F.date_add(
        "local_on", (zones.second_of_day(local_ts) >= close_second).cast("int")
    )
    localized = localized.withColumn("_earliest", earliest_date)
    mask = F.col("day_mask")
    rule_book = schedules.book
    rolled = roll_under_mask(
        localized, F.col("_earliest"), mask, rule_book, "business_on"
    )
    return rolled.drop(*schedule_cols, "_clock", "_earliest")


def with_joint_business_day(
    df: DataFrame,
    day: Column,
    account_cols: Sequence[str],
    schedules: AccountSchedules,
    output_col: str = "joint_on",
) -> DataFrame:
    """Add the first business day on or after ``day`` shared by all accounts in ``account_cols``.

    The accounts' masks are combined with a bitwise OR, which avoids joining their calendars.
    """
    joined, combined_mask = df, F.lit(0)
    for name in account_cols:
        joined = schedules.attach(
            joined, ["day_mask"], name, prefix=f"_{name}_", keys_from=df
        )
        combined_mask = combined_mask.bitwiseOR(F.col(f"_{name}_day_mask"))
    return roll_under_mask(
        joined, day, combined_mask, schedules.book, output_col
    ).select(*df.columns, output_col)


def with_working_seconds(
    df: DataFrame,
    start_col: str,
    end_col: str,
    schedules: AccountSchedules,
    account_col: str = "account_id",
    output_col: str = "working_seconds",
) -> DataFrame:
    """Add the whole seconds between two UTC timestamps that fall in the account's working hours.

    Uses local wall-clock time, so every day has 86,400 seconds. The result is null if the working
    hours are invalid, either date is outside the standard range, or the interval is reversed.
    """
    require_new_columns(df, [output_col])
    open_minute = F.col("open_minute").cast("bigint")
    close_minute = F.col("close_minute").cast("bigint")

    def count_seconds_until(local_col: str) -> Column:
        position = F.col(f"{local_col}_position")
        second_of_day = zones.second_of_day(F.col(local_col))
        intraday_seconds = (
            F.least(F.greatest(second_of_day, open_minute * 60), close_minute * 60)
            - open_minute * 60
        )
        is_open = position["through"] - position["before"]
        return (
            position["before"] * (close_minute - open_minute) * 60
            + is_open * intraday_seconds
        )

    enriched = schedules.attach(
        df, ["day_mask", "zone_name", "open_minute", "close_minute"], account_col
    )
    for local_col, utc_col in (("_start", start_col), ("_end", end_col)):
        enriched = schedules.with_local_clock(enriched, utc_col, local_col)
        enriched = schedules.with_position(
            enriched, zones.local_date_of(F.col(local_col)), f"{local_col}_position"
        )

    has_valid_hours = (
        (open_minute >= 0)
        & (open_minute <= close_minute)
        & (close_minute <= _MINUTES_PER_DAY)
    )
    is_ordered = F.col("_start") <= F.col("_end")
    seconds = F.when(
        has_valid_hours & is_ordered,
        count_seconds_until("_end") - count_seconds_until("_start"),
    )
    return enriched.select(*df.columns, seconds.alias(output_col))
