SELECT
    'branch_days' AS table_name,
    'not_null' AS check_name,
    'calendar_date' AS column_name,
    count(*) - count(calendar_date) AS violations
FROM branch_days
UNION ALL SELECT 'branch_days', 'not_null', 'yyyymmdd', count(*) - count(yyyymmdd) FROM branch_days
UNION ALL
SELECT 'branch_days', 'unique', 'branch_id,calendar_date',
    count(*) - count(DISTINCT (branch_id, calendar_date))
FROM branch_days
UNION ALL
SELECT 'branch_days', 'unique', 'branch_id,yyyymmdd',
    count(*) - count(DISTINCT (branch_id, yyyymmdd))
FROM branch_days
UNION ALL
SELECT 'branch_days', 'max_length', 'holiday_name', count(*)
FROM branch_days
WHERE length(holiday_name) > 100
UNION ALL SELECT 'payments', 'not_null', 'account_id', count(*) - count(account_id) FROM payments
UNION ALL SELECT 'payments', 'not_null', 'booked_at', count(*) - count(booked_at) FROM payments
UNION ALL SELECT 'payments', 'not_null', 'value_key', count(*) - count(value_key) FROM payments
UNION ALL SELECT 'payments', 'not_null', 'settled_on', count(*) - count(settled_on) FROM payments
UNION ALL
SELECT 'payments', 'unique', 'payment_id', count(*) - count(DISTINCT payment_id) FROM payments
UNION ALL
SELECT 'payments', 'max_length', 'channel', count(*) FROM payments WHERE length(channel) > 15
UNION ALL SELECT 'payments', 'max_length', 'memo', count(*) FROM payments WHERE length(memo) > 100
UNION ALL SELECT 'lineitem', 'not_null', 'l_shipdate', count(*) - count(l_shipdate) FROM lineitem
UNION ALL
SELECT 'lineitem', 'unique', 'l_orderkey,l_linenumber',
    count(*) - count(DISTINCT (l_orderkey, l_linenumber))
FROM lineitem
