WITH months AS (
    SELECT account_id, YYYYMM, LastBusinessDayOfMonth
    FROM (
        SELECT account_id, min(reported_on) AS first_on, max(reported_on) AS last_on
        FROM current_balances
        GROUP BY account_id
    )
    JOIN bank ON LastDayOfMonth >= first_on AND FirstDayOfMonth <= last_on
    WHERE D = 1
)
SELECT months.*, reported_on, balance_cents, (month_end.passed - report.passed)::INT AS stale_days
FROM months
ASOF LEFT JOIN current_balances
    ON months.account_id = current_balances.account_id AND LastBusinessDayOfMonth >= reported_on
JOIN bank_counts AS month_end ON month_end.day = LastBusinessDayOfMonth
LEFT JOIN bank_counts AS report ON report.day = reported_on
