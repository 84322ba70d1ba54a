WITH snapshots AS (
    SELECT max(day) AS snapshot_on, max(number) AS number
    FROM bank_days
    WHERE year(day) <= 2024
    GROUP BY last_day(day)
)
SELECT
    snapshot_on,
    topic,
    count(*) FILTER (number - passed <= 5) AS age_0_5,
    count(*) FILTER (number - passed BETWEEN 6 AND 20) AS age_6_20,
    count(*) FILTER (number - passed BETWEEN 21 AND 60) AS age_21_60,
    count(*) FILTER (number - passed > 60) AS age_over_60,
    max(number - passed)::INT AS oldest_age
FROM snapshots JOIN opened_cases ON opened_on <= snapshot_on
WHERE closed_on IS NULL OR closed_on > snapshot_on
GROUP BY snapshot_on, topic
