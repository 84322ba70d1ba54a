WITH to_date AS (
    SELECT
        CalendarDate,
        FirstDayOfMonth,
        BD,
        BDM,
        coalesce(sum(amount_cents) FILTER (booked_on <= CalendarDate), 0)::BIGINT AS cents
    FROM bank JOIN booked ON booked_month = YYYYMM
    WHERE BD IS NOT NULL
    GROUP BY CalendarDate, FirstDayOfMonth, BD, BDM
)
SELECT
    today.CalendarDate,
    today.BD,
    today.cents AS mtd_cents,
    last_month.cents AS prior_month_cents,
    last_year.cents AS prior_year_cents
FROM to_date AS today
LEFT JOIN to_date AS last_month
    ON last_month.FirstDayOfMonth = today.FirstDayOfMonth - INTERVAL 1 MONTH
    AND last_month.BD = least(today.BD, last_month.BDM)
LEFT JOIN to_date AS last_year
    ON last_year.FirstDayOfMonth = today.FirstDayOfMonth - INTERVAL 12 MONTH
    AND last_year.BD = least(today.BD, last_year.BDM)
