SELECT
    payment_id,
    CASE WHEN CalendarDate IS NULL THEN 'reject' WHEN BD IS NULL THEN 'hold' ELSE 'now' END
        AS route,
    day AS release_on,
    CASE WHEN route = 'hold' THEN coalesce(HolidayName, 'weekend') END AS hold_reason,
    amount_cents
FROM distinct_payments
LEFT JOIN (SELECT * FROM bank ASOF JOIN bank_days ON CalendarDate <= day)
    ON CalendarDate = booked_on
