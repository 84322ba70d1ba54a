WITH daily AS (
    SELECT CalendarDate, YYYYMM, HolidayName, IsWeekend, BD, count(payment_id) AS payments
    FROM bank LEFT JOIN booked ON booked_on = CalendarDate
    GROUP BY ALL
),
open_days AS (SELECT * FROM daily WHERE BD IS NOT NULL),
holidays AS (
    SELECT *
    FROM daily
    JOIN (SELECT YYYYMM, sum(payments) / count(*) AS usual FROM open_days GROUP BY ALL)
        USING (YYYYMM)
    WHERE HolidayName IS NOT NULL AND NOT IsWeekend AND YYYYMM IN (SELECT booked_month FROM booked)
)
SELECT
    holidays.CalendarDate,
    holidays.HolidayName,
    holidays.payments AS holiday_payments,
    earlier.payments AS before_payments,
    later.payments AS after_payments,
    usual AS usual_payments,
    later.payments / nullif(usual, 0) AS rebound
FROM holidays
ASOF LEFT JOIN open_days AS earlier ON holidays.CalendarDate > earlier.CalendarDate
ASOF LEFT JOIN open_days AS later ON holidays.CalendarDate < later.CalendarDate
