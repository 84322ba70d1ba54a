WITH numbered AS (
    SELECT
        case_id,
        opened_on,
        CASE
            WHEN allowed_days > 0 THEN next_day.number + allowed_days - 1
            WHEN allowed_days < 0 THEN previous_day.number + allowed_days + 1
        END AS number
    FROM opened_cases
    ASOF LEFT JOIN bank_days AS next_day ON opened_on < next_day.day
    ASOF LEFT JOIN bank_days AS previous_day ON opened_on > previous_day.day
)
SELECT case_id, CASE WHEN allowed_days = 0 THEN opened_on ELSE day END AS due_on
FROM service_cases LEFT JOIN numbered USING (case_id) LEFT JOIN bank_days USING (number)
