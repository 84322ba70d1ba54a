SELECT payment_id, account_id, day AS booked_on, amount_cents
FROM payments JOIN bank_days ON day = booked_at::DATE
