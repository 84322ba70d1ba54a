WITH judged AS (
    SELECT booked.*, CalendarDate AS close_on, coalesce(received_at::DATE > close_on, false) AS late
    FROM booked
    LEFT JOIN (SELECT * FROM bank WHERE BD = 3) ON FirstDayOfMonth = last_day(booked_on) + 1
)
SELECT
    booked_month AS YYYYMM,
    close_on,
    count(*) AS payments,
    count(*) FILTER (late) AS late_payments,
    coalesce(sum(amount_cents) FILTER (NOT late), 0)::BIGINT AS closed_cents,
    coalesce(sum(amount_cents) FILTER (late), 0)::BIGINT AS late_cents,
    max(received_at::DATE) FILTER (late) AS last_arrival_on
FROM judged
GROUP BY booked_month, close_on
