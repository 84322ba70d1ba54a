SELECT
    Y,
    W,
    min(CalendarDate) AS week_start,
    max(CalendarDate) AS week_end,
    (count(DISTINCT CalendarDate) FILTER (BD IS NOT NULL))::INT AS business_days,
    count(payment_id) AS payments,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
    count(payment_id) / nullif(business_days, 0) AS payments_per_business_day
FROM bank LEFT JOIN booked ON booked_on = CalendarDate
GROUP BY Y, W
HAVING count(payment_id) > 0
