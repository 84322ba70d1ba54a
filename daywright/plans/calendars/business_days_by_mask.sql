WITH countable AS (
    SELECT calendar_requests.*, CASE WHEN start_date > end_date THEN -1 ELSE 1 END AS direction
    FROM calendar_requests, known
    WHERE year(start_date) BETWEEN 1900 AND 2099 AND year(end_date) BETWEEN 1900 AND 2099
        AND day_mask >= 0 AND day_mask & ~known.bits = 0
),
counted AS (
    SELECT
        request_id,
        (direction * count(*))::INT AS calendar_days,
        (direction * count_if(rule_bits & day_mask <> 0))::INT AS holidays,
        (direction * count_if(rule_bits & day_mask = 0 AND weekend_bit & day_mask <> 0))::INT
            AS closed_weekend_days,
        (direction * count_if(closing_bits & day_mask = 0))::INT AS business_days
    FROM countable
    JOIN day_bits ON day BETWEEN least(start_date, end_date) AND greatest(start_date, end_date)
    GROUP BY request_id, direction
)
SELECT request_id, counted.* EXCLUDE (request_id)
FROM calendar_requests LEFT JOIN counted USING (request_id)
