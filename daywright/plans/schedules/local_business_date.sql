WITH local_times AS (
    SELECT
        payment_id,
        schedule_id,
        timezone(zone, timezone('UTC', booked_at)) AS clock,
        clock::DATE AS local_on,
        CASE WHEN clock < local_on + to_minutes(close_minute) THEN local_on ELSE local_on + 1 END
            AS earliest
    FROM booked JOIN own_schedules USING (account_id)
    WHERE close_minute IS NOT NULL AND year(clock) BETWEEN 1900 AND 2099
),
dated AS (
    SELECT payment_id, local_on, day AS business_on
    FROM local_times
    ASOF LEFT JOIN schedule_days
        ON local_times.schedule_id = schedule_days.schedule_id AND earliest <= day
)
SELECT payment_id, local_on, business_on FROM distinct_payments LEFT JOIN dated USING (payment_id)
