WITH fitting AS (
    SELECT branch_id, rule_bit
    FROM current_days JOIN rule_days USING (day)
    GROUP BY ALL
    HAVING bool_and(holiday)
    UNION ALL
    SELECT branch_id, isodow(day) - 5
    FROM current_days
    WHERE isodow(day) > 5
    GROUP BY ALL
    HAVING bool_and(weekend)
),
masks AS (
    SELECT branch_id, bit_or(rule_bit) AS mask, count_if(rule_bit > 2) AS rule_count
    FROM fitting
    GROUP BY branch_id
),
explained AS (
    SELECT DISTINCT branch_id, day, true AS is_explained
    FROM fitting JOIN rule_days USING (rule_bit)
)
SELECT
    branch_id,
    coalesce(mask, 0) AS fitted_mask,
    coalesce(rule_count, 0)::INT AS fitted_rules,
    count(*) FILTER (holiday) AS holiday_days,
    count(*) FILTER (holiday AND is_explained IS NULL) AS unexplained_days
FROM current_days LEFT JOIN masks USING (branch_id) LEFT JOIN explained USING (branch_id, day)
GROUP BY branch_id, mask, rule_count
