WITH edges AS (
    SELECT
        year(min(day)) AS Y,
        period_level,
        edge,
        if(edge = 'first', min(day), max(day)) AS edge_on
    FROM
        bank_days,
        (SELECT unnest(['month', 'quarter', 'year']) AS period_level),
        (SELECT unnest(['first', 'last']) AS edge)
    GROUP BY period_level, edge, date_trunc(period_level, day)
),
years AS (
    SELECT year(day) AS Y, count(payment_id) / count(DISTINCT day) AS usual
    FROM bank_days LEFT JOIN booked ON booked_on = day
    GROUP BY ALL
)
SELECT
    Y::SMALLINT AS Y,
    period_level,
    edge,
    count(DISTINCT edge_on)::INT AS edge_days,
    count(payment_id) AS payments,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents,
    count(payment_id) / edge_days / nullif(usual, 0) AS lift
FROM edges JOIN years USING (Y) LEFT JOIN booked ON booked_on = edge_on
WHERE Y IN (SELECT year(booked_on) FROM booked)
GROUP BY Y, period_level, edge, usual
