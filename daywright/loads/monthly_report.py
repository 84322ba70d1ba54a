"""A materialized monthly business-day report, refreshed incrementally with each load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.functions.columns import total
from daywright.loads.merging import merge_months
from daywright.operators.lookups import attach_calendar, is_business_day
from daywright.reports.payments import compute_daily_totals
from daywright.sources.tables import FolderTable

log = logging.getLogger(__name__)

_ADDITIVE_COLUMNS = ("payments", "business_day_payments", "amount_cents")


class MonthlyReport:
    """Payment totals per booking month, updated without rereading earlier loads.

    Load names are committed together with their totals, so applying a load is idempotent: it is
    counted exactly once no matter how often it is submitted.
    """

    def __init__(self, spark: SparkSession, path: str, cal: DataFrame):
        self._table = FolderTable(spark, path, partition_by="YYYYMM")
        self._cal = cal

    def applied_loads(self) -> list[str]:
        """Return the names of the loads included in the report, in the order they were applied."""
        return list(self._table.properties().get("loads", []))

    def apply(self, load_name: str, payments: DataFrame) -> bool:
        """Merge a load into the affected months. Return ``False`` if it was already applied.

        Payments are deduplicated within a load, but must not be repeated across loads.
        """
        self._table.recover()
        loads = self.applied_loads()
        if load_name in loads:
            log.info("load %s is already part of %s", load_name, self._table)
            return False
        load_number = F.lit(len(loads) + 1)
        daily_totals = compute_daily_totals(payments)
        added = (
            attach_calendar(
                daily_totals, "CalendarDate", self._cal, ["YYYYMM", "BD", "BDM"]
            )
            .groupBy("YYYYMM")
            .agg(
                total("payments").alias("payments"),
                total("payments", is_business_day()).alias("business_day_payments"),
                total("amount_cents").alias("amount_cents"),
                F.max("BDM").alias("BDM"),
                total("payments").alias("last_added"),
                load_number.alias("first_load"),
                load_number.alias("last_load"),
            )
        )
        merge_months(
            self._table, added, _merge_monthly_totals, {"loads": [*loads, load_name]}
        )
        return True

    def read(self) -> DataFrame:
        """Read the report. ``refresh_state`` and ``added_payments`` reflect the latest load."""
        latest_load = len(self.applied_loads())
        in_latest_load = F.col("last_load") == latest_load
        state = F.when(F.col("first_load") == latest_load, "inserted").when(
            in_latest_load, "updated"
        )
        return self._table.read().select(
            "YYYYMM",
            state.otherwise("kept").alias("refresh_state"),
            "payments",
            "business_day_payments",
            F.when(in_latest_load, F.col("last_added"))
            .otherwise(0)
            .alias("added_payments"),
            "amount_cents",
            "BDM",
            F.try_divide("amount_cents", "BDM").alias("cents_per_business_day"),
        )


def _merge_monthly_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy("YYYYMM")
        .agg(
            *(total(name).alias(name) for name in _ADDITIVE_COLUMNS),
            *(
                F.max_by(name, "last_load").alias(name)
                for name in ("BDM", "last_added")
            ),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
