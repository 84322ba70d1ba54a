SELECT case_id, FirstBusinessDayOfQuarter, LastBusinessDayOfQuarter
FROM service_cases LEFT JOIN bank ON CalendarDate = opened_at::DATE
