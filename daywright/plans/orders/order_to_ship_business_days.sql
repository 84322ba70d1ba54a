WITH pairs AS (
    SELECT
        strftime(ordered_on, '%Y%m')::INT AS YYYYMM,
        o_orderpriority,
        CASE WHEN shipped.day >= ordered_on THEN shipped.passed - coalesce(eve.passed, 0) END::INT
            AS lead_time
    FROM lineitem
    JOIN dated_orders ON o_orderkey = l_orderkey
    JOIN bank_counts AS shipped ON shipped.day = l_shipdate::DATE
    LEFT JOIN bank_counts AS eve ON eve.day = ordered_on - 1
)
SELECT
    YYYYMM,
    o_orderpriority,
    count(*) AS line_count,
    count(*) - count(lead_time) AS reversed_lines,
    avg(lead_time) AS mean_days,
    list(lead_time ORDER BY lead_time NULLS LAST)[(count(lead_time) + 1) // 2] AS median_days,
    max(lead_time) AS max_days
FROM pairs
GROUP BY YYYYMM, o_orderpriority
