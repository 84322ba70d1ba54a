"""Load correspondents' payment feeds: text lines of the form ``reference|date|amount|note``."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.errors import ConstraintViolation
from daywright.functions import text
from daywright.functions.columns import add_pushdown_barrier
from daywright.operators.lookups import attach_calendar
from daywright.operators.skew import rebalance_partitions
from daywright.sources.tables import FolderTable

log = logging.getLogger(__name__)

_EXPECTED_FIELD_COUNT = 4


class FeedLoadResult(NamedTuple):
    """Output tables of :func:`load_payment_feed`."""

    loaded: DataFrame
    quarantine: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``feed_ref``, ``CalendarDate``, ``amount_cents`` and ``fault``.

    ``fault`` is the first failed check (``bad_fields``, ``bad_date``, ``bad_amount``), or null. The
    format has no quoting, so every pipe character is a field delimiter.
    """
    fields = F.col("_fields")
    is_well_formed = (F.array_size(fields) == _EXPECTED_FIELD_COUNT) & (
        F.col("feed_ref") != ""
    )
    error_code = (
        F.when(fields.isNull() | ~is_well_formed, "bad_fields")
        .when(F.isnull("CalendarDate"), "bad_date")
        .when(F.isnull("amount_cents"), "bad_amount")
    )
    parsed_cols = {
        "feed_ref": F.trim(F.get(fields, 0)),
        "CalendarDate": text.parse_date(F.get(fields, 1)),
        "amount_cents": text.parse_cents(F.get(fields, 2)),
    }
    return (
        lines.withColumn("_fields", F.split("raw_line", r"\|"))
        .withColumns(parsed_cols)
        .withColumn("fault", error_code)
        .drop("_fields")
    )


def load_payment_feed(
    lines: DataFrame, calendar_df: DataFrame, target: str
) -> FeedLoadResult:
    """Load the first valid line per reference into ``<target>/loaded``, partitioned by month.

    All other lines go to ``<target>/quarantine``, with ``status`` set to their error code or to
    ``repeat`` for duplicates. Deduplication uses an aggregation and the join key is the unique
    ``line_id``, so a heavily duplicated reference does not cause skew.
    """
    spark = lines.sparkSession
    loaded_table = FolderTable(spark, f"{target}/loaded", partition_by="YYYYMM")
    quarantine_table = FolderTable(spark, f"{target}/quarantine")

    deduplicated_df = (
        add_pushdown_barrier(parse_lines(lines).drop("file_name", "raw_line"))
        .filter(F.isnull("fault"))
        .groupBy("feed_ref")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("CalendarDate", "line_id").alias("CalendarDate"),
            F.min_by("amount_cents", "line_id").alias("amount_cents"),
        )
    )
    enriched_df = attach_calendar(
        deduplicated_df, "CalendarDate", calendar_df, ["YYYYMM", "BD", "HolidayName"]
    )
    loaded_table.replace(rebalance_partitions(enriched_df, "YYYYMM"))
    loaded_df = loaded_table.read()

    def reconcile_counts(rejected_df: DataFrame) -> None:
        n_loaded = loaded_df.count()
        n_rejected = rejected_df.count()
        if n_missing := lines.count() - n_loaded - n_rejected:
            raise ConstraintViolation(
                "the feed load", {"lines not accounted for": n_missing}
            )
        log.info("loaded %d lines and quarantined %d", n_loaded, n_rejected)

    quarantine_df = parse_lines(lines.join(loaded_df, "line_id", "left_anti"))
    status = F.coalesce("fault", F.lit("repeat")).alias("status")
    quarantine_table.replace(
        quarantine_df.select("line_id", "file_name", "raw_line", status),
        audit=reconcile_counts,
    )
    return FeedLoadResult(loaded_df, quarantine_table.read())
