WITH daily AS (
    SELECT CalendarDate, HolidayName, 12 * Y + M AS month_no, BD IS NULL AS closed,
        count(payment_id) AS payments
    FROM dimensions LEFT JOIN booked ON booked_on = CalendarDate
    WHERE purpose = 'installed'
    GROUP BY ALL
),
rates AS (
    SELECT month_no + shift AS centre, closed, median(payments) + 0.5 AS rate
    FROM daily, generate_series(-2, 2) AS shifts (shift)
    GROUP BY ALL
)
SELECT
    CalendarDate,
    HolidayName,
    if(daily.closed, 'looks_open', 'looks_closed') AS finding,
    payments,
    if(daily.closed, other.rate, own.rate) AS business_day_rate,
    if(daily.closed, own.rate, other.rate) AS closed_day_rate,
    (payments * ln(other.rate) - other.rate) - (payments * ln(own.rate) - own.rate) AS log_odds
FROM daily
JOIN rates AS own ON own.centre = daily.month_no AND own.closed = daily.closed
JOIN rates AS other ON other.centre = daily.month_no AND other.closed <> daily.closed
WHERE business_day_rate > closed_day_rate AND log_odds >= ln(1000)
