"""Audit how many rows of each date column the standard date dimension covers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from daywright.functions import dates
from daywright.functions.columns import total

_COVERAGE_COLUMNS = (
    "null_rows",
    "invalid_rows",
    "early_rows",
    "late_rows",
    "covered_rows",
)


def _count_rows_by_day(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and day in one scan. Every column gets a row even if ``df`` is empty."""
    is_key_flags = [isinstance(field.dataType, IntegralType) for field in df.schema]
    encoded_dates = [
        F.col(name) if is_key else F.unix_date(dates.to_calendar_date(name))
        for name, is_key in zip(df.columns, is_key_flags)
    ]
    unpivoted = df.select(
        F.posexplode(F.array(*encoded_dates)).alias("position", "number")
    )
    counts = unpivoted.groupBy("position", "number").agg(F.count("*").alias("rows"))

    position = F.col("position")
    encoded_date = F.col("number")
    date_from_epoch = F.date_from_unix_date(encoded_date.try_cast("int"))
    day = F.when(
        F.lit(is_key_flags)[position], dates.day_from_key(encoded_date)
    ).otherwise(date_from_epoch)
    positions = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "position"
    )
    return counts.unionByName(positions, allowMissingColumns=True).select(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns)[position].alias("column_name"),
        encoded_date.isNull().alias("is_null"),
        day.alias("day"),
        "rows",
    )


def audit_date_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of ``tables``, which must contain only the columns to audit.

    Columns are dates, timestamps or integer YYYYMMDD keys. Each value is counted as null, invalid
    (a key that is not a valid date), early, late or covered. ``covered_days``, ``earliest_day``
    and ``latest_day`` summarize the covered values.
    """
    day, is_null = F.col("day"), F.col("is_null")
    is_covered = dates.in_range(day)
    conditions = (
        is_null,
        ~is_null & day.isNull(),
        day < dates.date_literal(dates.FIRST_DAY),
        day > dates.date_literal(dates.LAST_DAY),
        is_covered,
    )
    daily_counts = reduce(
        DataFrame.unionByName, (_count_rows_by_day(*table) for table in tables.items())
    )
    return daily_counts.groupBy("table_name", "column_name").agg(
        *(
            total("rows", condition).alias(name)
            for name, condition in zip(_COVERAGE_COLUMNS, conditions)
        ),
        F.count_if(is_covered).alias("covered_days"),
        F.min(F.when(is_covered, day)).alias("earliest_day"),
        F.max(F.when(is_covered, day)).alias("latest_day"),
    )
