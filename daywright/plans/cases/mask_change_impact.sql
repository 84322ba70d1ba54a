WITH old_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number
    FROM day_bits
    WHERE closing_bits & 260108159 = 0 AND year(day) <= 2099
)
SELECT
    case_id,
    old_due.day AS old_due_on,
    due_on AS new_due_on,
    (due_on - old_due.day)::INT AS days_moved,
    coalesce(closed_on > old_due.day AND closed_on <= due_on, false) AS no_longer_late
FROM due_cases
ASOF JOIN old_days AS next_day ON opened_on < next_day.day
JOIN old_days AS old_due ON old_due.number = next_day.number + allowed_days - 1
WHERE due_on <> old_due.day
