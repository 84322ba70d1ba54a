WITH covered AS (
    SELECT
        account_id,
        unnest(generate_series(min(reported_on), max(reported_on), INTERVAL 1 DAY))::DATE AS day
    FROM current_balances
    GROUP BY account_id
),
missing AS (
    SELECT account_id, day, number - row_number() OVER (PARTITION BY account_id ORDER BY day) AS gap
    FROM (SELECT * FROM covered EXCEPT SELECT account_id, reported_on FROM current_balances)
    JOIN own_schedules USING (account_id)
    JOIN schedule_days USING (schedule_id, day)
)
SELECT account_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY account_id, gap
