SELECT payment_id, HolidayName
FROM payments LEFT JOIN bank ON CalendarDate = booked_at::DATE
