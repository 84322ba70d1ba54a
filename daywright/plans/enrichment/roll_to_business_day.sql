WITH rolled AS (
    SELECT day_key, days.day AS value_on, later.day AS following_on, earlier.day AS preceding_on
    FROM days
    ASOF LEFT JOIN bank_days AS later ON days.day <= later.day
    ASOF LEFT JOIN bank_days AS earlier ON days.day >= earlier.day
)
SELECT
    payment_id,
    value_on,
    following_on,
    preceding_on,
    CASE WHEN following_on <= last_day(value_on) THEN following_on ELSE preceding_on END
        AS modified_following_on
FROM payments LEFT JOIN rolled ON day_key = value_key
