WITH spans AS (
    SELECT
        booked_on,
        settled_on,
        (count(day) * CASE WHEN settled_on < booked_on THEN -1 ELSE 1 END)::INT AS BusinessDays
    FROM (
        SELECT DISTINCT booked_on, settled_on
        FROM booked
        WHERE year(settled_on) BETWEEN 1900 AND 2099
    )
    LEFT JOIN bank_days
        ON day BETWEEN least(booked_on, settled_on) AND greatest(booked_on, settled_on)
    GROUP BY booked_on, settled_on
)
SELECT payment_id, BusinessDays
FROM payments
LEFT JOIN spans ON booked_on = booked_at::DATE AND spans.settled_on = payments.settled_on
