WITH due AS (
    SELECT account_id, amount_cents, settled_on, bank_days.day AS due_on, number
    FROM distinct_payments
    JOIN days ON day_key = value_key
    ASOF JOIN bank_days ON days.day <= bank_days.day
)
SELECT
    YYYYMM,
    segment,
    BDM,
    count(*) FILTER (settled.day IS NULL) AS unsettled,
    count(*) FILTER (settled.day < due_on) AS early,
    count(*) FILTER (settled.day = due_on) AS on_time,
    count(*) FILTER (settled.day > due_on) AS late,
    coalesce(sum(passed - number) FILTER (settled.day > due_on), 0)::BIGINT AS late_business_days,
    coalesce(sum(amount_cents) FILTER (settled.day > due_on), 0)::BIGINT AS late_cents,
    count(*) FILTER (settled.day > LastBusinessDayOfMonth) AS slipped
FROM due
JOIN bank ON CalendarDate = due_on
LEFT JOIN bank_counts AS settled ON settled.day = settled_on
LEFT JOIN accounts USING (account_id)
GROUP BY ALL
