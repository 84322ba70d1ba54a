SELECT
    day AS CalendarDate,
    count(*) FILTER (closed_on IS NULL OR closed_on > day) AS open_cases,
    count(*) FILTER ((closed_on IS NULL OR closed_on > day) AND due_on < day) AS overdue_cases
FROM bank_days JOIN due_cases ON opened_on <= day
WHERE day <= DATE '2024-12-31'
GROUP BY day
