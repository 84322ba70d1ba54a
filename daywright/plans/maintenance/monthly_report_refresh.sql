SELECT
    YYYYMM,
    CASE
        WHEN max(received_at) < TIMESTAMP '2024-07-01' THEN 'kept'
        WHEN min(received_at) >= TIMESTAMP '2024-07-01' THEN 'inserted'
        ELSE 'updated'
    END AS refresh_state,
    count(*) AS payments,
    count(BD) AS business_day_payments,
    count(*) FILTER (received_at >= TIMESTAMP '2024-07-01') AS added_payments,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
    BDM,
    coalesce(sum(amount_cents), 0)::DOUBLE / BDM AS cents_per_business_day
FROM booked JOIN bank ON CalendarDate = booked_on
GROUP BY YYYYMM, BDM
