WITH spans AS (
    SELECT
        case_id,
        schedule_id,
        open_minute,
        close_minute,
        timezone(zone, timezone('UTC', date_trunc('second', opened_at))) AS starts,
        timezone(zone, timezone('UTC', date_trunc('second', closed_at))) AS ends
    FROM opened_cases JOIN own_schedules USING (account_id)
    WHERE year(closed_on) BETWEEN 1900 AND 2099
        AND 0 <= open_minute AND open_minute <= close_minute AND close_minute <= 1440
),
span_days AS (
    SELECT *, unnest(generate_series(starts::DATE, ends::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM spans
    WHERE starts <= ends AND year(starts) >= 1900 AND year(ends) <= 2099
),
worked AS (
    SELECT
        case_id,
        greatest(starts, day + to_minutes(open_minute)) AS work_starts,
        least(ends, day + to_minutes(close_minute)) AS work_ends,
        if(number IS NULL, 0, greatest(date_diff('second', work_starts, work_ends), 0)) AS seconds
    FROM span_days LEFT JOIN schedule_days USING (schedule_id, day)
)
SELECT case_id, sum(seconds)::BIGINT AS working_seconds
FROM service_cases LEFT JOIN worked USING (case_id)
GROUP BY case_id
