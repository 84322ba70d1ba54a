SELECT case_id, monthname(closed_at) AS MonthName, dayname(closed_at) AS DayName FROM service_cases
