"""Pure Python reference for the date dimension, checking each day against each holiday rule."""

import calendar
from collections import defaultdict
from datetime import date, timedelta

from daywright import HolidayRule, Schedule

DAY = timedelta(days=1)


def days_between(start: date, end: date) -> list[date]:
    return [start + n * DAY for n in range((end - start).days + 1)]


def matches(rule: HolidayRule, day: date) -> bool:
    def is_rule_date(candidate: date) -> bool:
        return (candidate.month, candidate.day) == (rule.m, rule.dom)

    matches_month_and_weekday = (day.month, day.isoweekday()) == (rule.m, rule.iso_dow)
    match rule.kind:
        case "fixed":
            return is_rule_date(day)
        case "sat_to_fri":
            return day.isoweekday() == 5 and is_rule_date(day + DAY)
        case "sun_to_mon":
            return day.isoweekday() == 1 and is_rule_date(day - DAY)
        case "nth_weekday":
            return matches_month_and_weekday and (day.day - 1) // 7 + 1 == rule.nth
        case "last_weekday":
            return matches_month_and_weekday and (day + 7 * DAY).month != day.month
    return False


def holiday_name(day: date, rules: tuple[HolidayRule, ...]) -> str | None:
    return next((rule.holiday_name for rule in rules if matches(rule, day)), None)


def _is_closed_weekend(day: date, weekend_mask: int) -> bool:
    return bool(weekend_mask & {6: 1, 7: 2}.get(day.isoweekday(), 0))


def is_business_day(day: date, schedule: Schedule) -> bool:
    return (
        not _is_closed_weekend(day, schedule.mask)
        and holiday_name(day, schedule.rules) is None
    )


def _periods(day: date) -> list[tuple]:
    return [("month", day.month), ("quarter", (day.month + 2) // 3), ("year", day.year)]


def year_rows(year: int, schedule: Schedule) -> list[tuple]:
    """Return a 29-column date dimension row for each day of the year."""
    days = days_between(date(year, 1, 1), date(year, 12, 31))
    rules = schedule.rules
    holiday_names = {day: holiday_name(day, rules) for day in days}
    days_by_period = defaultdict(list)
    business_days_by_period = defaultdict(list)
    for day in days:
        for period in _periods(day):
            days_by_period[period].append(day)
            if holiday_names[day] is None and not _is_closed_weekend(
                day, schedule.mask
            ):
                business_days_by_period[period].append(day)

    rows, week = [], 0
    for day in days:
        week += day == days[0] or day.isoweekday() == 7
        month_business_days = business_days_by_period["month", day.month]
        flags = (
            day.isoweekday() > 5,
            holiday_names[day] is not None,
            calendar.isleap(year),
        )
        date_parts = (
            year,
            (day.month + 2) // 3,
            day.month,
            week,
            day.day,
            day.isoweekday() % 7 + 1,
        )
        counters = (
            month_business_days.index(day) + 1 if day in month_business_days else None
        ), len(month_business_days)
        labels = int(f"{day:%Y%m}"), int(f"{day:%Y%m%d}"), f"{day:%B}", f"{day:%A}"
        bounds = []
        for period in _periods(day):
            business_days = business_days_by_period[period] or [None]
            bounds += [
                days_by_period[period][0],
                days_by_period[period][-1],
                business_days[0],
                business_days[-1],
            ]
        rows.append(
            (day, *flags, *date_parts, *counters, *labels, *bounds, holiday_names[day])
        )
    return rows


def calendar_rows(start: date, end: date, schedule: Schedule) -> list[tuple]:
    years = range(start.year, end.year + 1)
    return [
        row
        for year in years
        for row in year_rows(year, schedule)
        if start <= row[0] <= end
    ]
