WITH lags AS (
    SELECT
        booked_month AS YYYYMM,
        channel,
        count(*) AS payments,
        list_sort(list((settlement.passed - booking.passed)::INT)) AS sorted
    FROM booked
    JOIN bank_counts AS booking ON booking.day = booked_on
    JOIN bank_counts AS settlement ON settlement.day = settled_on
    WHERE settled_on >= booked_on
    GROUP BY booked_month, channel
)
SELECT
    YYYYMM,
    channel,
    payments,
    sorted[(50 * payments + 99) // 100] AS p50_days,
    sorted[(90 * payments + 99) // 100] AS p90_days,
    sorted[(99 * payments + 99) // 100] AS p99_days
FROM lags
