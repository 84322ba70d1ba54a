WITH shares AS (
    SELECT
        account_id,
        YYYYMM,
        CalendarDate,
        BD,
        target_cents::HUGEINT * BD AS product,
        ((product - (product % BDM + BDM) % BDM) // BDM)::BIGINT AS to_date_cents
    FROM current_targets JOIN bank ON YYYYMM = month_key
    WHERE BD IS NOT NULL
)
SELECT
    account_id,
    CalendarDate,
    BD,
    to_date_cents - lag(to_date_cents, 1, 0) OVER (PARTITION BY account_id, YYYYMM ORDER BY BD)
        AS day_cents,
    to_date_cents
FROM shares
