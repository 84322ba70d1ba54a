"""Date dimensions and business-day analytics on Spark."""

from daywright.dimension.build import bank_calendar, build_calendar, build_calendars
from daywright.dimension.fiscal import with_fiscal_periods
from daywright.dimension.holidays import holiday_dates
from daywright.dimension.publish import (
    describe_calendar,
    install_calendar,
    read_calendar,
    upgrade_calendar,
    validate_calendar,
    write_calendar,
)
from daywright.dimension.rules import (
    US_BANK,
    US_BANK_WITHOUT_JULY_4,
    HolidayRule,
    RuleBook,
    Schedule,
)
from daywright.dimension.schema import CALENDAR_SCHEMA, conform_calendar
from daywright.operators.arithmetic import (
    add_business_days,
    roll_to_business_day,
    split_by_month,
    with_business_days_between,
)
from daywright.operators.attributes import (
    with_date_keys,
    with_date_names,
    with_date_parts,
    with_leap_year_flag,
    with_month_bounds,
    with_quarter_bounds,
    with_week_parts,
    with_weekend_flag,
    with_year_bounds,
)
from daywright.operators.constraints import check_constraints
from daywright.operators.lookups import (
    attach_calendar,
    filter_business_days,
    with_business_day_number,
    with_business_days_in_month,
    with_business_month_bounds,
    with_business_quarter_bounds,
    with_business_year_bounds,
    with_holiday_flag,
    with_holiday_name,
)
from daywright.operators.schedules import (
    AccountSchedules,
    with_joint_business_day,
    with_local_business_date,
    with_working_seconds,
)
from daywright.operators.spine import date_spine, expand_ranges
from daywright.operators.updates import update_from
from daywright.sql import register_sql

__all__ = [
    "AccountSchedules",
    "CALENDAR_SCHEMA",
    "HolidayRule",
    "RuleBook",
    "Schedule",
    "US_BANK",
    "US_BANK_WITHOUT_JULY_4",
    "add_business_days",
    "attach_calendar",
    "bank_calendar",
    "build_calendar",
    "build_calendars",
    "check_constraints",
    "conform_calendar",
    "date_spine",
    "describe_calendar",
    "expand_ranges",
    "filter_business_days",
    "holiday_dates",
    "install_calendar",
    "read_calendar",
    "register_sql",
    "roll_to_business_day",
    "split_by_month",
    "update_from",
    "upgrade_calendar",
    "validate_calendar",
    "with_business_day_number",
    "with_business_days_between",
    "with_business_days_in_month",
    "with_business_month_bounds",
    "with_business_quarter_bounds",
    "with_business_year_bounds",
    "with_date_keys",
    "with_date_names",
    "with_date_parts",
    "with_fiscal_periods",
    "with_holiday_flag",
    "with_holiday_name",
    "with_joint_business_day",
    "with_leap_year_flag",
    "with_local_business_date",
    "with_month_bounds",
    "with_quarter_bounds",
    "with_week_parts",
    "with_weekend_flag",
    "with_working_seconds",
    "with_year_bounds",
    "write_calendar",
]
