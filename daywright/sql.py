"""Expose a calendar and its business-day arithmetic to Spark SQL.

The functions are SQL UDFs over a view. Spark inlines each call as a broadcast join, so they cost
about as much as the equivalent DataFrame operators and need no Python on executors.
"""

from pyspark.sql import DataFrame

from daywright.operators import arithmetic

_CALENDAR_VIEW = "daywright_days"


def _calendar_lookup_sql(column: str, date_expr: str = "day") -> str:
    return f"(SELECT /*+ BROADCAST */ {column} FROM {_CALENDAR_VIEW} WHERE CalendarDate = {date_expr})"


# Maps signatures to bodies, in dependency order: a function may call those defined above it.
_FUNCTIONS = {
    "is_business_day(day DATE) RETURNS BOOLEAN": _calendar_lookup_sql("BD IS NOT NULL"),
    "holiday_name(day DATE) RETURNS STRING": _calendar_lookup_sql("HolidayName"),
    "following_business_day(day DATE) RETURNS DATE": _calendar_lookup_sql(
        "following_on"
    ),
    "preceding_business_day(day DATE) RETURNS DATE": _calendar_lookup_sql(
        "preceding_on"
    ),
    "business_days_before(day DATE) RETURNS INT": _calendar_lookup_sql("days_before"),
    "business_days_through(day DATE) RETURNS INT": _calendar_lookup_sql("days_through"),
    "nth_business_day(number BIGINT) RETURNS DATE": f"""(
        SELECT /*+ BROADCAST */ CalendarDate FROM {_CALENDAR_VIEW}
        WHERE BD IS NOT NULL AND days_through = number
    )""",
    "business_days_between(start_day DATE, end_day DATE) RETURNS INT": """
        if(start_day <= end_day, 1, -1) * (
            business_days_through(if(start_day <= end_day, end_day, start_day))
            - business_days_before(if(start_day <= end_day, start_day, end_day))
        )""",
    "add_business_days(day DATE, days BIGINT) RETURNS DATE": """
        CASE
            WHEN days <> 0 THEN nth_business_day(
                days + if(days > 0, business_days_through(day), business_days_before(day) + 1)
            )
            WHEN days = 0 AND business_days_through(day) IS NOT NULL THEN day
        END""",
}


def register_sql(cal: DataFrame, view: str = "calendar") -> None:
    """Register ``cal`` as a temporary ``view``, along with business-day SQL functions based on it.

    These are ``is_business_day(day)``, ``holiday_name(day)``, ``following_business_day(day)``,
    ``preceding_business_day(day)``, ``business_days_between(start_day, end_day)`` and
    ``add_business_days(day, days)``. The helper functions ``business_days_before(day)``,
    ``business_days_through(day)`` and ``nth_business_day(number)`` count from the start of the
    calendar. All return null for a date that is null or outside the calendar.

    A session has one set of functions, so registering another calendar replaces them.
    """
    cal.createOrReplaceTempView(view)
    cal.select(
        "CalendarDate",
        "BD",
        "HolidayName",
        arithmetic.business_days_before().alias("days_before"),
        arithmetic.business_days_through().alias("days_through"),
        arithmetic.following().alias("following_on"),
        arithmetic.preceding().alias("preceding_on"),
    ).createOrReplaceTempView(_CALENDAR_VIEW)
    for signature, body in _FUNCTIONS.items():
        cal.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}"
        )
