SELECT
    o_orderkey,
    date_trunc('year', o_orderdate)::DATE AS FirstDayOfYear,
    (FirstDayOfYear + INTERVAL 1 YEAR)::DATE - 1 AS LastDayOfYear
FROM orders
