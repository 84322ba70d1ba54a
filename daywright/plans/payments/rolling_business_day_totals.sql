WITH daily AS (
    SELECT account_id, day, number, count(*) AS payments, coalesce(sum(amount_cents), 0) AS cents
    FROM booked ASOF JOIN bank_days ON booked_on <= day
    WHERE account_id IS NOT NULL
    GROUP BY account_id, day, number
)
SELECT
    today.account_id,
    today.day AS business_on,
    today.cents::BIGINT AS day_cents,
    sum(earlier.payments)::BIGINT AS trailing_payments,
    sum(earlier.cents)::BIGINT AS trailing_cents
FROM daily AS today
JOIN daily AS earlier
    ON earlier.account_id = today.account_id
    AND earlier.number BETWEEN today.number - 19 AND today.number
GROUP BY today.account_id, today.day, today.cents
