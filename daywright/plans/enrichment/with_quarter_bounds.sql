SELECT
    payment_id,
    date_trunc('quarter', booked_at)::DATE AS FirstDayOfQuarter,
    (FirstDayOfQuarter + INTERVAL 3 MONTH)::DATE - 1 AS LastDayOfQuarter
FROM payments
