"""Resolve the business-day calendar used by the built-in jobs.

The session config specifies a published calendar and its expected version. An upgrade therefore
never changes a report silently: jobs reject the new version until the setting is updated.
"""

from pyspark.sql import DataFrame, SparkSession

from daywright.dimension.build import bank_calendar
from daywright.dimension.publish import FIRST_VERSION, read_calendar, write_calendar
from daywright.errors import ConstraintViolation
from daywright.functions import dates
from daywright.sources.tables import FolderTable

CALENDAR_SETTING = "spark.daywright.calendar"
VERSION_SETTING = "spark.daywright.calendarVersion"


def get_expected_version(spark: SparkSession) -> str:
    """Return the calendar version that the session is configured to read."""
    return spark.conf.get(VERSION_SETTING, FIRST_VERSION)


def resolve_calendar_path(spark: SparkSession, fallback_path: str) -> str:
    """Return the configured calendar path, or ``fallback_path`` if none is set.

    When falling back, the bank calendar is written there unless a table already exists.
    """
    if path := spark.conf.get(CALENDAR_SETTING, None):
        return path
    if not FolderTable(spark, fallback_path).exists():
        write_calendar(bank_calendar(spark), fallback_path)
    return fallback_path


def get_reporting_calendar(
    spark: SparkSession, otherwise: DataFrame | None = None
) -> DataFrame:
    """Return the configured calendar for 1900 to 2099.

    If none is configured, fall back to ``otherwise`` or the bank calendar. A configured calendar
    with missing dates in that range is rejected, as reports would treat them as non-business days.
    """
    path = spark.conf.get(CALENDAR_SETTING, None)
    if not path:
        return bank_calendar(spark) if otherwise is None else otherwise
    stored_df = read_calendar(spark, path, version=get_expected_version(spark))
    cal = stored_df.filter(
        dates.in_range(dates.to_calendar_date("CalendarDate"))
    ).coalesce(1)
    if missing_days := (dates.LAST_DAY - dates.FIRST_DAY).days + 1 - cal.count():
        raise ConstraintViolation(
            f"the calendar at {path}", {"missing days": missing_days}
        )
    return cal
