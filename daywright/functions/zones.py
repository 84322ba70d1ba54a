"""Local time conversion for per-row time zones.

A local timestamp is wall-clock seconds since 1970-01-01 00:00, with 86,400 seconds in every day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daywright.functions.columns import nested_literal

_DAY_SECONDS = 24 * 60 * 60

# IANA aliases missing from Java's zone list, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def resolve_iana_zone(spark: SparkSession, name: Column) -> Column:
    """Resolve ``name`` to a zone ID for :func:`to_local_timestamp`, or null if not an IANA zone.

    A single unknown zone fails the whole Spark job, so names are first validated against the time
    zone database of the JVM that does the conversion. Bare offsets such as ``+01:00`` return null.
    """
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_map = {
        zone: zone for zone in zone_ids if not zone.startswith("SystemV/")
    } | _ZONE_ALIASES
    return F.try_element_at(nested_literal(zone_map, "map<string, string>"), name)


def utc_to_instant(utc_timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a zoned timestamp, truncated to whole seconds.

    A plain cast would interpret the value in the session time zone.
    """
    elapsed_seconds = (utc_timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast(
        "bigint"
    )
    return F.timestamp_seconds(
        elapsed_seconds - (date(1970, 1, 1) - date.min).days * _DAY_SECONDS
    )


def to_local_timestamp(
    instant: Column, zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    """Convert the zoned timestamp ``instant`` to a local timestamp (in seconds) in ``zone``.

    Spark re-parses the zone name for every row unless it is a literal. Zones in ``common_zones``
    are passed as literals, which gives the same result several times faster.
    """
    fast_paths = (
        F.when(zone == tz, F.from_utc_timestamp(instant, tz)) for tz in common_zones
    )
    return F.unix_seconds(F.coalesce(*fast_paths, F.from_utc_timestamp(instant, zone)))


def local_date_of(local_timestamp: Column) -> Column:
    """Return the date of a local timestamp."""
    return F.date_from_unix_date(F.floor(local_timestamp / _DAY_SECONDS).cast("int"))


def second_of_day(local_timestamp: Column) -> Column:
    """Return the whole seconds since local midnight."""
    return F.pmod(local_timestamp, _DAY_SECONDS)
