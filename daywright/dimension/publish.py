"""Publish, install, upgrade and read the date dimension.

The target is a folder (``path``) or a catalog table (``table``). Rows, descriptions and the version
are committed atomically, and only after the written rows pass the dimension's constraint checks.
An interrupted run leaves the target unchanged and is safe to retry.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.dimension import schema
from daywright.dimension.build import build_calendar
from daywright.dimension.rules import US_BANK_WITHOUT_JULY_4, Schedule
from daywright.dimension.schema import CALENDAR_COLUMNS, CALENDAR_SCHEMA
from daywright.errors import (
    AlreadyInstalled,
    ConstraintViolation,
    InstallFailed,
    TargetExists,
    VersionMismatch,
)
from daywright.functions.columns import nested_literal
from daywright.operators.lookups import attach_calendar
from daywright.operators.updates import upsert
from daywright.sources.tables import Table, open_table
from daywright.sources.workspace import materialize, new_run_folder

log = logging.getLogger(__name__)

FIRST_VERSION = "01.00.00"
DESCRIPTION = (
    "Date dimension: a row per day with its periods, holidays and business-day counters"
)

_COLUMN_METADATA_SCHEMA = (
    "array<struct<column_name: string, ordinal: int, data_type: string, is_required: boolean,"
    " is_unique: boolean, max_length: int, filled_rows: bigint, table_version: string,"
    " description: string, table_description: string>>"
)


def validate_calendar(cal: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if a not-null, uniqueness or max-length check fails."""
    checks = {
        f"not_null {name}": F.count_if(F.isnull(name))
        for name in schema.REQUIRED_COLUMNS
    }
    for name, max_length in schema.MAX_LENGTHS.items():
        checks[f"max_length {name}"] = F.count_if(F.length(name) > max_length)
    for name in schema.UNIQUE_COLUMNS:
        # A key has at most one value per day, so the collected set stays small.
        checks[f"unique {name}"] = F.count(name) - F.size(F.collect_set(name))
    violation_counts = zip(checks, cal.agg(*checks.values()).first())
    if failed_checks := {check: count for check, count in violation_counts if count}:
        raise ConstraintViolation("the calendar", failed_checks)


def _publish(target: Table, cal: DataFrame, version: str, description: str) -> None:
    # One row per day stays small regardless of fact table size, so write one file sorted by date.
    output_df = (
        cal.repartition(1).sortWithinPartitions("CalendarDate").to(CALENDAR_SCHEMA)
    )
    target.replace(
        output_df, {"version": version, "description": description}, validate_calendar
    )
    log.info("published calendar version %s at %s", version, target)


def _require_version(target: Table, *accepted: str) -> None:
    current_version = target.properties().get("version")
    if current_version not in accepted:
        found = f"version {current_version}" if current_version else "no version stamp"
        raise VersionMismatch(
            f"{target} has {found}, but {' or '.join(accepted)} is needed"
        )


def write_calendar(
    cal: DataFrame,
    path: str | None = None,
    table: str | None = None,
    mode: str = "errorifexists",
    version: str = FIRST_VERSION,
    description: str = DESCRIPTION,
) -> None:
    """Publish ``cal``. Replacing an existing target requires ``mode="overwrite"``."""
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    target = open_table(cal.sparkSession, path, table)
    if mode != "overwrite" and target.exists():
        raise TargetExists(
            f"{target} already holds a table; ask for it to be overwritten"
        )
    _publish(target, cal, version, description)


def read_calendar(
    spark: SparkSession,
    path: str | None = None,
    table: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Read the published calendar. Raise ``VersionMismatch`` if ``version`` is set and differs."""
    target = open_table(spark, path, table)
    cal = target.read()
    if version is not None:
        _require_version(target, version)
    return cal


def install_calendar(
    spark: SparkSession,
    path: str | None = None,
    table: str | None = None,
    schedule: Schedule = US_BANK_WITHOUT_JULY_4,
) -> DataFrame:
    """Build and publish version 01.00.00 for 1900 to 2099, and return the stored calendar.

    An existing unversioned table is replaced. A versioned target is never modified: the same
    version raises ``AlreadyInstalled`` and any other version raises ``VersionMismatch``.
    """
    target = open_table(spark, path, table)
    current_version = target.properties().get("version")
    if current_version == FIRST_VERSION:
        raise AlreadyInstalled(
            f"version {current_version} is already installed at {target}"
        )
    if current_version is not None:
        raise VersionMismatch(
            f"{target} holds version {current_version}; upgrade it instead of installing"
        )
    try:
        _publish(
            target, build_calendar(spark, schedule=schedule), FIRST_VERSION, DESCRIPTION
        )
    except Exception as error:
        raise InstallFailed(
            f"no calendar was installed at {target}: {error}"
        ) from error
    return target.read()


def diff_calendars(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of ``new_df`` that are new or changed compared with ``old_df``.

    ``change_kind`` is ``inserted`` or ``updated``. Previous values use the column prefix ``old_``.
    """
    old_row = F.struct(*(F.col(f"old_{name}").alias(name) for name in CALENDAR_COLUMNS))
    change_kind = F.when(F.isnull("old_CalendarDate"), "inserted").otherwise("updated")
    joined_df = attach_calendar(new_df, "CalendarDate", old_df, prefix="old_")
    return joined_df.filter(old_row != F.struct(*CALENDAR_COLUMNS)).withColumn(
        "change_kind", change_kind
    )


def upgrade_calendar(
    cal: DataFrame,
    to_version: str,
    path: str | None = None,
    table: str | None = None,
    from_version: str = FIRST_VERSION,
) -> DataFrame:
    """Upsert ``cal`` into the published calendar, and return the inserted and updated rows.

    The target must be at ``from_version``, or at ``to_version`` when the upgrade is rerun.
    Descriptions and existing dates not in ``cal`` are preserved. If the result violates a
    constraint, ``ConstraintViolation`` is raised and the target is unchanged.
    """
    target = open_table(cal.sparkSession, path, table)
    old_df = target.read()
    _require_version(target, from_version, to_version)
    description = target.properties()["description"]
    changes_df = materialize(
        diff_calendars(old_df, cal), new_run_folder(cal.sparkSession, "changes")
    )
    upgraded_df = upsert(old_df, changes_df.select(*CALENDAR_COLUMNS), ["CalendarDate"])
    _publish(target, upgraded_df, to_version, description)
    return changes_df


def describe_calendar(
    spark: SparkSession, path: str | None = None, table: str | None = None
) -> DataFrame:
    """Return one row per column of a published calendar, using only stored data and metadata."""
    target = open_table(spark, path, table)
    cal = target.read()
    properties = target.properties()
    column_metadata = [
        {
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "is_required": field.metadata.get("required"),
            "is_unique": field.metadata.get("unique"),
            "max_length": field.metadata.get("max_length"),
            "table_version": properties.get("version"),
            "description": field.metadata.get("comment"),
            "table_description": properties.get("description"),
        }
        for ordinal, field in enumerate(cal.schema, start=1)
    ]
    return (
        cal.agg(F.array(*map(F.count, cal.columns)).alias("counts"))
        .select(
            "counts", F.inline(nested_literal(column_metadata, _COLUMN_METADATA_SCHEMA))
        )
        .withColumn("filled_rows", F.element_at("counts", F.col("ordinal")))
        .drop("counts")
    )
