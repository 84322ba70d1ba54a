SELECT
    branch_id,
    CalendarDate,
    CASE WHEN open_day IS NULL THEN 'extra_closure' ELSE 'extra_opening' END AS difference,
    holiday_name AS branch_holiday_name,
    HolidayName
FROM current_days JOIN bank ON CalendarDate = day
WHERE (open_day IS NULL) <> (BD IS NULL)
