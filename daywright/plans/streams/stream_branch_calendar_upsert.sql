SELECT
    branch_id,
    strftime(day, '%Y%m')::INT AS YYYYMM,
    count(*)::INT AS known_days,
    count_if(holiday)::INT AS holidays,
    count(open_day)::SMALLINT AS BDM,
    min(open_day) AS FirstBusinessDayOfMonth,
    max(open_day) AS LastBusinessDayOfMonth
FROM current_days
GROUP BY ALL
