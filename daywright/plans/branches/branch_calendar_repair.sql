WITH fitting AS (
    SELECT branch_id, rule_bit
    FROM current_days JOIN rule_days USING (day)
    GROUP BY ALL
    HAVING bool_and(holiday)
),
weekends AS (
    SELECT branch_id, isodow(day) AS closed_weekday
    FROM current_days
    GROUP BY ALL
    HAVING avg(weekend::INT) > 0.5
),
missing AS (
    SELECT branch_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM current_days
    GROUP BY branch_id
    EXCEPT
    SELECT branch_id, day FROM current_days
),
holidays AS (
    SELECT branch_id, day, arg_min(holiday_name, precedence) AS holiday_name
    FROM missing JOIN rule_days USING (day) JOIN fitting USING (branch_id, rule_bit)
    GROUP BY branch_id, day
),
repaired AS (
    SELECT branch_id, day, 'delivered' AS origin, weekend, holiday, holiday_name FROM current_days
    UNION ALL
    SELECT
        missing.branch_id,
        day,
        'filled',
        closed_weekday IS NOT NULL,
        holiday_name IS NOT NULL,
        holiday_name
    FROM missing
    LEFT JOIN holidays USING (branch_id, day)
    LEFT JOIN weekends ON weekends.branch_id = missing.branch_id AND closed_weekday = isodow(day)
)
SELECT
    branch_id,
    day AS CalendarDate,
    origin,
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
FROM (SELECT *, if(weekend OR holiday, NULL, day) AS open_day FROM repaired)
WINDOW
    monthly AS (PARTITION BY branch_id, year(day), month(day)),
    quarterly AS (PARTITION BY branch_id, year(day), quarter(day)),
    yearly AS (PARTITION BY branch_id, year(day))
