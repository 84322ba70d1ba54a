SELECT
    day AS business_on,
    channel,
    count(*) AS payments,
    count(*) FILTER (booked_on < day) AS carried_payments,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM booked ASOF JOIN bank_days ON booked_on <= day
GROUP BY day, channel
