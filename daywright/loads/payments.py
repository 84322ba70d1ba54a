"""Payment tables enriched with calendar columns and partitioned by booking month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daywright.dimension.publish import FIRST_VERSION, read_calendar
from daywright.loads.merging import collect_month_keys
from daywright.operators.lookups import attach_calendar, join_calendar
from daywright.operators.skew import (
    fits_broadcast,
    rebalance_partitions,
    measure_table_size,
)
from daywright.operators.updates import get_latest_rows
from daywright.reports.payments import deduplicate_payments, with_booking_day
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import cached, materialize, new_run_folder

_RESTATED_COLUMNS = ("account_id", "booked_on", "settled_on", "amount_cents")
_CALENDAR_COLUMNS = ("YYYYMM", "BD", "IsHoliday")
_STORED, _REMOVED, _CHANGED = range(3)


def publish_enriched_payments(
    payments: DataFrame,
    calendar_path: str,
    path: str,
    calendar_version: str = FIRST_VERSION,
) -> DataFrame:
    """Publish deduplicated payments with calendar columns for booking, value and settlement dates.

    The stored calendar must match ``calendar_version``, which is saved as a table property. Payments
    without a valid booking date go to the null partition. Returns the published rows.
    """
    spark = payments.sparkSession
    cal = read_calendar(spark, calendar_path, version=calendar_version)
    date_roles = {
        "booked_on": (
            "booked_",
            ["CalendarDate", "YYYYMM", "BD", "BDM", "HolidayName"],
        ),
        "value_key": ("value_", ["CalendarDate", "BD", "HolidayName"]),
        "settled_on": ("settled_", ["CalendarDate", "BD", "HolidayName"]),
    }
    df = deduplicate_payments(
        with_booking_day(payments), "account_id", "amount_cents", *date_roles
    )
    # Shuffle by month while the rows are narrow, before adding the eleven calendar columns.
    df = rebalance_partitions(
        join_calendar(df, "booked_on", cal, month="YYYYMM"), "month"
    ).drop("month")
    for join_key, (prefix, columns) in date_roles.items():
        df = attach_calendar(df, join_key, cal, columns, prefix)
    table = FolderTable(spark, path, partition_by="booked_YYYYMM")
    table.replace(df.drop(*date_roles), {"calendar_version": calendar_version})
    return table.read()


def _ids(df: DataFrame, use_broadcast: bool) -> DataFrame:
    """Select the payment ids from ``df``, with a broadcast hint if ``use_broadcast`` is set."""
    ids = df.select("payment_id")
    return F.broadcast(ids) if use_broadcast else ids


def apply_changes(
    stored: DataFrame, changes: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` and return the result partitioned for writing by month.

    Each change replaces the payment's row in ``old_month``. With ``use_broadcast``, the changed ids
    are broadcast to avoid shuffling the stored rows. Otherwise stored rows, deletes and upserts go
    through a single shuffle, range-partitioned by month and id to split skewed months.
    """
    upserts = changes.drop("old_month")
    if use_broadcast:
        unchanged = stored.join(_ids(changes, use_broadcast), "payment_id", "left_anti")
        return unchanged.unionByName(rebalance_partitions(upserts, "YYYYMM"))
    merge_keys = ["YYYYMM", "payment_id"]
    deletes = changes.select("payment_id", F.col("old_month").alias("YYYYMM"))
    latest_first = Window.partitionBy(*merge_keys).orderBy(F.desc("step"))
    return (
        stored.withColumn("step", F.lit(_STORED))
        .unionByName(
            deletes.withColumn("step", F.lit(_REMOVED)), allowMissingColumns=True
        )
        .unionByName(upserts.withColumn("step", F.lit(_CHANGED)))
        .repartitionByRange(*merge_keys)
        .withColumn("rank", F.row_number().over(latest_first))
        .filter((F.col("rank") == 1) & (F.col("step") != _REMOVED))
        .drop("rank", "step")
    )


class PaymentLedger:
    """A stored payment table that supports upserting late-arriving fixes.

    Each row records the last fix applied to it, and cancelled payments are kept as tombstones. A fix
    applies only if it is newer than the recorded one, so merges are idempotent and independent of
    arrival order and batching.
    """

    def __init__(self, spark: SparkSession, path: str, cal: DataFrame):
        self._table = FolderTable(spark, path, partition_by="YYYYMM")
        self._cal = cal

    def store(self, payments: DataFrame) -> None:
        """Insert ``payments`` that are not yet in the ledger. Existing rows keep their fixes.

        A row created by a fix is marked ``updated``, as if the original payment had arrived first.
        """
        merge_defaults = {
            "merge_state": F.lit("kept"),
            "cancelled": F.lit(False),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "fix_id": F.lit(None).cast("bigint"),
        }
        incoming = deduplicate_payments(
            with_booking_day(payments), *_RESTATED_COLUMNS
        ).withColumns(merge_defaults)
        if self._table.recover().exists():
            inserted_by_fix = self._table.read().filter(
                F.col("merge_state") == "inserted"
            )
            state_update = {
                "merge_state": F.lit("updated"),
                "old_month": F.col("YYYYMM"),
            }
            matched = inserted_by_fix.join(
                incoming, "payment_id", "left_semi"
            ).withColumns(state_update)
            self._apply(matched, self._are_few(inserted_by_fix))
            incoming = incoming.join(self._table.read(), "payment_id", "left_anti")
        self._table.append(
            rebalance_partitions(self._with_calendar(incoming), "YYYYMM")
        )

    def merge(self, fixes: DataFrame) -> None:
        """Apply each payment's latest fix, rewriting only its old and new month partitions.

        A fix replaces the payment in full, inserts it if it is missing, or cancels it.
        """
        self._table.recover()
        use_broadcast = self._are_few(fixes)
        self._apply(self._changes(fixes, use_broadcast), use_broadcast)

    def refresh_calendar(self) -> DataFrame:
        """Recompute stale calendar columns using this ledger's calendar.

        Only partitions with a changed payment are rewritten, and no payments are shuffled. Returns
        the changed payments, with their previous calendar columns prefixed with ``old_``.
        """
        outdated = self._outdated(self._table.recover().read())
        outdated = materialize(
            outdated, new_run_folder(outdated.sparkSession, "outdated")
        )
        if months := collect_month_keys(outdated, "YYYYMM", "old_YYYYMM"):
            refreshed = self._with_calendar(
                self._table.read(months).drop(*_CALENDAR_COLUMNS)
            )
            self._table.replace_partitions(refreshed, months)
        return outdated.filter(~F.col("cancelled"))

    def read(self) -> DataFrame:
        """Read non-cancelled payments. ``merge_state`` is ``kept``, ``updated`` or ``inserted``."""
        active = self._table.read().filter(~F.col("cancelled"))
        return active.select(
            "payment_id", "merge_state", *_RESTATED_COLUMNS, *_CALENDAR_COLUMNS
        )

    @staticmethod
    def _are_few(df: DataFrame) -> bool:
        return fits_broadcast(
            df.sparkSession, measure_table_size(df.select("payment_id")).bytes
        )

    def _apply(self, changes: DataFrame, use_broadcast: bool) -> None:
        with cached(changes):
            if months := collect_month_keys(changes, "YYYYMM", "old_month"):
                merged = apply_changes(self._table.read(months), changes, use_broadcast)
                self._table.replace_partitions(merged, months)

    def _with_calendar(self, df: DataFrame) -> DataFrame:
        return attach_calendar(df, "booked_on", self._cal, _CALENDAR_COLUMNS)

    def _outdated(self, stored: DataFrame) -> DataFrame:
        rename_map = {name: f"old_{name}" for name in _CALENDAR_COLUMNS}
        joined = self._with_calendar(stored.withColumnsRenamed(rename_map))
        return joined.filter(F.struct(*rename_map.values()) != F.struct(*rename_map))

    def _changes(self, fixes: DataFrame, use_broadcast: bool) -> DataFrame:
        """Build the upsert row, including ``old_month``, for each payment changed by a fix."""
        order_cols = ["issued_at", "fix_id"]
        restated = with_booking_day(fixes).select(
            "payment_id", *_RESTATED_COLUMNS, "cancelled", *order_cols
        )
        latest_fixes = get_latest_rows(restated, ["payment_id"], order_cols)
        matched = self._table.read().join(
            _ids(latest_fixes, use_broadcast), "payment_id", "left_semi"
        )
        stored = matched.select(
            "payment_id",
            F.col("merge_state").alias("old_state"),
            F.col("YYYYMM").alias("old_month"),
            F.struct(*order_cols).alias("old_fix"),
        )
        is_new = F.isnull("old_state")
        state = F.when(F.col("old_state").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        old_month = F.when(is_new, F.col("YYYYMM")).otherwise(F.col("old_month"))
        return (
            self._with_calendar(latest_fixes.join(stored, "payment_id", "left"))
            .filter(
                F.isnull("old_fix.fix_id") | (F.struct(*order_cols) > F.col("old_fix"))
            )
            .withColumns({"merge_state": state, "old_month": old_month})
            .drop("old_state", "old_fix")
        )
