WITH day_keys (table_name, column_name, day_key) AS (
    SELECT 'payments', 'value_key', value_key FROM payments
    UNION ALL SELECT 'balance_reports', 'date_key', date_key FROM balance_reports
),
plain_days (table_name, column_name, day) AS (
    SELECT 'payments', 'booked_at', booked_at::DATE FROM payments
    UNION ALL SELECT 'payments', 'settled_on', settled_on FROM payments
    UNION ALL SELECT 'service_cases', 'opened_at', opened_at::DATE FROM service_cases
    UNION ALL SELECT 'service_cases', 'closed_at', closed_at::DATE FROM service_cases
    UNION ALL SELECT 'accounts', 'opened_on', opened_on FROM accounts
    UNION ALL SELECT 'accounts', 'closed_on', closed_on FROM accounts
),
cells AS (
    SELECT *, day IS NULL AS is_null FROM plain_days
    UNION ALL
    SELECT
        table_name,
        column_name,
        CASE WHEN day_key BETWEEN 10000000 AND 99999999
            THEN try(make_date(day_key // 10000, day_key // 100 % 100, day_key % 100))
        END,
        day_key IS NULL
    FROM day_keys
),
audited (table_name, column_name) AS (
    VALUES
        ('payments', 'booked_at'), ('payments', 'value_key'), ('payments', 'settled_on'),
        ('balance_reports', 'date_key'),
        ('service_cases', 'opened_at'), ('service_cases', 'closed_at'),
        ('accounts', 'opened_on'), ('accounts', 'closed_on')
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (NOT is_null AND cells.day IS NULL) AS invalid_rows,
    count(*) FILTER (year(cells.day) < 1900) AS early_rows,
    count(*) FILTER (year(cells.day) > 2099) AS late_rows,
    count(days.day) AS covered_rows,
    count(DISTINCT days.day) AS covered_days,
    min(days.day) AS earliest_day,
    max(days.day) AS latest_day
FROM audited
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN days ON days.day = cells.day
GROUP BY table_name, column_name
