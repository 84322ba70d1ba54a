"""Enrich an event stream with calendar columns. The job is stateless and never drops late data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daywright.operators.lookups import attach_calendar
from daywright.streaming.sinks import StreamTarget

_ENRICHED_SCHEMA = (
    "event_id bigint, CalendarDate date, IsWeekend boolean, IsHoliday boolean, HolidayName string,"
    " BD smallint, BDM smallint"
)


def start_enrichment(
    events: DataFrame, cal: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append each event with the calendar columns for its date, using the batch lookup logic."""
    columns = ["CalendarDate", "IsWeekend", "IsHoliday", "HolidayName", "BD", "BDM"]
    return target.append(
        attach_calendar(events, "ts", cal, columns).select("event_id", *columns)
    )


def enriched_events(target: StreamTarget) -> DataFrame:
    """Read the events written so far by :func:`start_enrichment`."""
    return target.appended(_ENRICHED_SCHEMA)
