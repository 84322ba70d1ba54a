WITH daily AS (
    SELECT account_id, booked_on AS day, coalesce(sum(amount_cents), 0)::BIGINT AS cents
    FROM booked
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
elapsed AS (
    SELECT paid.day, count_if(bank_days.day <= paid.day)::INT AS ytd_business_days
    FROM (SELECT DISTINCT day FROM daily) AS paid
    JOIN bank_days ON year(bank_days.day) = year(paid.day)
    GROUP BY paid.day
)
SELECT
    today.account_id,
    today.day AS CalendarDate,
    today.cents AS day_cents,
    (sum(earlier.cents) FILTER (month(earlier.day) = month(today.day)))::BIGINT AS mtd_cents,
    (sum(earlier.cents) FILTER (quarter(earlier.day) = quarter(today.day)))::BIGINT AS qtd_cents,
    sum(earlier.cents)::BIGINT AS ytd_cents,
    ytd_business_days
FROM daily AS today
JOIN elapsed USING (day)
JOIN daily AS earlier
    ON earlier.account_id = today.account_id
    AND year(earlier.day) = year(today.day) AND earlier.day <= today.day
GROUP BY today.account_id, today.day, today.cents, ytd_business_days
