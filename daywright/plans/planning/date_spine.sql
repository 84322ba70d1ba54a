WITH offsets AS (
    SELECT *, unnest(range(end_date - start_date + 1))::INT AS step_no
    FROM stepped_orders
    WHERE year(end_date) <= 2099
)
SELECT
    plan_id,
    step_no,
    coalesce(
        try(start_date + to_days((step_no * step_days)::INT)),
        try(start_date + to_months((step_no * step_months)::INT))
    )::DATE AS spine_date
FROM offsets
WHERE step_no * coalesce(step_days, step_months) <= end_date - start_date AND spine_date <= end_date
