SELECT dimensions.* EXCLUDE (purpose, day_mask), coalesce(payments, 0) AS booked_payments
FROM dimensions
LEFT JOIN (SELECT booked_on, count(*) AS payments FROM booked GROUP BY ALL)
    ON booked_on = CalendarDate
WHERE purpose = 'installed'
