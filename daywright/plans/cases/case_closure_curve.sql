WITH timed AS (
    SELECT
        year(opened_on)::SMALLINT AS Y,
        topic,
        coalesce(closed_on <= DATE '2024-12-31', false) AS is_closed,
        (ends.passed - opened_cases.passed)::INT AS business_days
    FROM opened_cases
    JOIN bank_counts AS ends
        ON ends.day = if(closed_on <= DATE '2024-12-31', closed_on, DATE '2024-12-31')
    WHERE opened_on <= ends.day
),
steps AS (
    SELECT
        step.Y,
        step.topic,
        step.business_days,
        count(*) AS at_risk,
        count(*) FILTER (timed.business_days = step.business_days AND is_closed) AS closed_cases,
        count(*) FILTER (timed.business_days = step.business_days AND NOT is_closed)
            AS pending_cases
    FROM (SELECT DISTINCT Y, topic, business_days FROM timed) AS step
    JOIN timed
        ON timed.Y = step.Y
        AND timed.topic IS NOT DISTINCT FROM step.topic
        AND timed.business_days >= step.business_days
    GROUP BY ALL
)
SELECT
    *,
    product(1 - closed_cases / at_risk) OVER (PARTITION BY Y, topic ORDER BY business_days)
        AS open_share
FROM steps
