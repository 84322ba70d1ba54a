WITH scheduled AS (
    SELECT opened_cases.*, schedule_id FROM opened_cases JOIN own_schedules USING (account_id)
),
numbered AS (
    SELECT
        case_id,
        opened_on,
        CASE
            WHEN allowed_days > 0 THEN next_day.number + allowed_days - 1
            WHEN allowed_days < 0 THEN previous_day.number + allowed_days + 1
        END AS number
    FROM scheduled
    ASOF LEFT JOIN schedule_days AS next_day
        ON scheduled.schedule_id = next_day.schedule_id AND opened_on < next_day.day
    ASOF LEFT JOIN schedule_days AS previous_day
        ON scheduled.schedule_id = previous_day.schedule_id AND opened_on > previous_day.day
)
SELECT case_id, schedule_id, CASE WHEN allowed_days = 0 THEN opened_on ELSE day END AS due_on
FROM service_cases
LEFT JOIN own_schedules USING (account_id)
LEFT JOIN numbered USING (case_id)
LEFT JOIN schedule_days USING (schedule_id, number)
