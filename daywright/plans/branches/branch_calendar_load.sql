SELECT *, min(BDM) OVER (PARTITION BY branch_id) > 0 AS publishable
FROM (
    SELECT
        branch_id,
        day AS CalendarDate,
        weekend AS IsWeekend,
        holiday AS IsHoliday,
        holiday_name AS HolidayName,
        if(open_day = day, count(open_day) OVER (monthly ORDER BY day), NULL)::SMALLINT AS BD,
        (count(open_day) OVER monthly)::SMALLINT AS BDM,
        min(open_day) OVER monthly AS FirstBusinessDayOfMonth,
        max(open_day) OVER monthly AS LastBusinessDayOfMonth,
        min(open_day) OVER quarterly AS FirstBusinessDayOfQuarter,
        max(open_day) OVER quarterly AS LastBusinessDayOfQuarter,
        min(open_day) OVER yearly AS FirstBusinessDayOfYear,
        max(open_day) OVER yearly AS LastBusinessDayOfYear
    FROM current_days
    WINDOW
        monthly AS (PARTITION BY branch_id, year(day), month(day)),
        quarterly AS (PARTITION BY branch_id, year(day), quarter(day)),
        yearly AS (PARTITION BY branch_id, year(day))
)
