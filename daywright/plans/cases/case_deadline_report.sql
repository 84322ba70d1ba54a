WITH scheduled AS (
    SELECT opened_cases.*, schedule_id FROM opened_cases LEFT JOIN own_schedules USING (account_id)
),
judged AS (
    SELECT
        strftime(opened_on, '%Y%m')::INT AS YYYYMM,
        scheduled.schedule_id,
        CASE
            WHEN due.day IS NULL OR allowed_days < 1 THEN 'unrated'
            WHEN closed_on < opened_on OR year(closed_on) > 2099 THEN 'unrated'
            WHEN closed_on IS NULL THEN 'still_open'
            WHEN closed_on <= due.day THEN 'met'
            ELSE 'late'
        END AS verdict,
        closing.number - due.number AS overrun
    FROM scheduled
    ASOF LEFT JOIN schedule_days AS next_day
        ON scheduled.schedule_id = next_day.schedule_id AND opened_on < next_day.day
    ASOF LEFT JOIN schedule_days AS closing
        ON scheduled.schedule_id = closing.schedule_id AND closed_on >= closing.day
    LEFT JOIN schedule_days AS due
        ON due.schedule_id = scheduled.schedule_id
        AND due.number = next_day.number + allowed_days - 1
)
SELECT
    YYYYMM,
    schedule_id,
    count(*) FILTER (verdict = 'unrated') AS unrated,
    count(*) FILTER (verdict = 'still_open') AS still_open,
    count(*) FILTER (verdict = 'met') AS met,
    count(*) FILTER (verdict = 'late') AS late,
    coalesce(sum(overrun) FILTER (verdict = 'late'), 0)::BIGINT AS late_business_days
FROM judged
GROUP BY YYYYMM, schedule_id
