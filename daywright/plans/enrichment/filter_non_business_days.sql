SELECT
    payment_id,
    account_id,
    booked_at::DATE AS booked_on,
    amount_cents,
    CASE
        WHEN booked_at IS NULL THEN 'no_date'
        WHEN CalendarDate IS NULL THEN 'out_of_range'
        WHEN IsHoliday THEN 'holiday'
        ELSE 'weekend'
    END AS reason
FROM payments LEFT JOIN bank ON CalendarDate = booked_at::DATE
WHERE BD IS NULL
