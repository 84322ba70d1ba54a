WITH delivered AS (
    SELECT branch_id, count(*) AS delivered_rows, count(*) FILTER (readable) AS readable_rows
    FROM branch_rows
    GROUP BY branch_id
)
SELECT
    branch_id,
    delivered_rows,
    delivered_rows - readable_rows AS unreadable_rows,
    readable_rows - count(day) AS replaced_rows,
    count(day) AS current_days,
    min(day) AS earliest_day,
    max(day) AS latest_day,
    coalesce(max(day) - min(day) + 1 - count(day), 0) AS missing_days,
    count(day) FILTER (trim(yyyymmdd, ' ') IS DISTINCT FROM strftime(day, '%Y%m%d')) AS wrong_keys,
    count(day) FILTER (holiday <> (trim(coalesce(holiday_name, ''), ' ') <> '')) AS name_mismatches,
    count(DISTINCT last_day(day)) - count(DISTINCT last_day(open_day)) AS closed_months
FROM delivered LEFT JOIN current_days USING (branch_id)
GROUP BY branch_id, delivered_rows, readable_rows
