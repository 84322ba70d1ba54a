WITH levels AS (SELECT unnest(['month', 'quarter', 'year']) AS period_level),
lengths AS (
    SELECT
        period_level,
        date_trunc(period_level, day)::DATE AS period_start,
        count(*)::INT AS business_days
    FROM levels, bank_days
    GROUP BY ALL
),
totals AS (
    SELECT
        period_level,
        date_trunc(period_level, booked_on)::DATE AS period_start,
        segment,
        count(*) AS payments,
        count(DISTINCT account_id) AS paying_accounts,
        coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM levels, booked LEFT JOIN accounts USING (account_id)
    GROUP BY ALL
)
SELECT totals.*, business_days, amount_cents / business_days AS cents_per_business_day
FROM totals JOIN lengths USING (period_level, period_start)
