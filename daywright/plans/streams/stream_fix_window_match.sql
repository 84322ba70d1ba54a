SELECT
    fix_id,
    payment_id,
    cancelled,
    second_day.day AS deadline_on,
    (issued_at::DATE >= first_day.day)::INT + (issued_at::DATE >= second_day.day)::INT
        AS business_days_used
FROM booked
ASOF JOIN bank_days AS first_day ON booked_on < first_day.day
JOIN bank_days AS second_day ON second_day.number = first_day.number + 1
JOIN payment_fixes USING (payment_id)
WHERE issued_at >= booked.booked_at AND issued_at::DATE <= second_day.day
