WITH covered AS (
    SELECT
        account_id,
        unnest(generate_series(min(reported_on), max(reported_on), INTERVAL 1 DAY))::DATE AS day
    FROM current_balances
    GROUP BY account_id
)
SELECT
    covered.account_id,
    YYYYMM,
    count(*)::INT AS covered_days,
    avg(balance_cents) AS mean_cents,
    count(BD)::INT AS business_days,
    avg(balance_cents) FILTER (BD IS NOT NULL) AS business_mean_cents
FROM covered
ASOF JOIN current_balances
    ON covered.account_id = current_balances.account_id AND day >= reported_on
JOIN bank ON CalendarDate = day
GROUP BY covered.account_id, YYYYMM
