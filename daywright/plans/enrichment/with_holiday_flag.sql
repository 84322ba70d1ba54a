SELECT payment_id, IsHoliday
FROM payments LEFT JOIN bank ON CalendarDate = booked_at::DATE
