SELECT payment_id, dayname(booked_at) IN ('Saturday', 'Sunday') AS IsWeekend FROM payments
