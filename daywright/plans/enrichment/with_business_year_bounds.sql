SELECT case_id, FirstBusinessDayOfYear, LastBusinessDayOfYear
FROM service_cases LEFT JOIN bank ON CalendarDate = closed_at::DATE
