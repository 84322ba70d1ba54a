WITH offsets AS (
    SELECT *, unnest(range(0, last_on - start_date + 1, coalesce(step_days, step_months)))::INT AS n
    FROM (
        SELECT *, least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') AS last_on
        FROM stepped_orders JOIN own_schedules USING (account_id)
    )
),
nominal AS (
    SELECT
        schedule_id,
        amount_cents,
        (start_date + if(step_days IS NULL, to_months(n), to_days(n)))::DATE AS nominal_on
    FROM offsets
    WHERE nominal_on <= last_on
)
SELECT
    nominal.schedule_id,
    day AS pay_on,
    count(*) AS occurrences,
    count(*) FILTER (day > nominal_on) AS rolled,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM nominal
ASOF JOIN schedule_days ON nominal.schedule_id = schedule_days.schedule_id AND nominal_on <= day
GROUP BY nominal.schedule_id, day
