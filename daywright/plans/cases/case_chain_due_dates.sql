WITH RECURSIVE tasks AS (
    SELECT case_id, waits_for, day AS opened_on, greatest(coalesce(allowed_days, 1), 1) AS allowed
    FROM service_cases LEFT JOIN days ON day = opened_at::DATE
),
counts AS MATERIALIZED (SELECT * FROM bank_counts),
numbers AS MATERIALIZED (SELECT * FROM bank_days),
walked AS (
    SELECT case_id, case_id AS root_id, 0 AS chain_depth, numbers.day AS due_on
    FROM tasks
    LEFT JOIN counts ON counts.day = opened_on
    LEFT JOIN numbers ON number = passed + allowed
    WHERE waits_for IS NULL OR waits_for NOT IN (SELECT case_id FROM service_cases)
    UNION ALL
    SELECT tasks.case_id, root_id, chain_depth + 1, numbers.day
    FROM walked
    JOIN tasks ON waits_for = walked.case_id
    LEFT JOIN counts
        ON counts.day = CASE due_on > opened_on WHEN true THEN due_on WHEN false THEN opened_on END
    LEFT JOIN numbers ON number = passed + allowed
)
SELECT case_id, root_id, chain_depth, due_on FROM service_cases LEFT JOIN walked USING (case_id)
