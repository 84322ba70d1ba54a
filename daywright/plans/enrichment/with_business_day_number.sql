SELECT payment_id, BD
FROM payments LEFT JOIN bank ON CalendarDate = booked_at::DATE
