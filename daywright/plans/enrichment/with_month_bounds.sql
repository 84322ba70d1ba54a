SELECT
    payment_id,
    date_trunc('month', settled_on)::DATE AS FirstDayOfMonth,
    last_day(settled_on) AS LastDayOfMonth
FROM payments
