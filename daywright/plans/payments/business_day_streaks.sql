WITH active AS (
    SELECT DISTINCT account_id, day, number
    FROM booked JOIN bank_days ON day = booked_on
    WHERE account_id IS NOT NULL
),
starts AS (
    SELECT *
    FROM active
    ANTI JOIN active AS eve ON eve.account_id = active.account_id AND eve.number = active.number - 1
),
runs AS (
    SELECT
        starts.account_id,
        starts.day AS first_on,
        max(active.day) AS last_on,
        count(*) AS run_days,
        starts.number - 1
            - lag(max(active.number)) OVER (PARTITION BY starts.account_id ORDER BY starts.day)
            AS silence
    FROM active
    ASOF JOIN starts ON active.account_id = starts.account_id AND active.number >= starts.number
    GROUP BY starts.account_id, starts.day, starts.number
)
SELECT
    account_id,
    sum(run_days)::INT AS active_days,
    count(*)::INT AS streaks,
    max(run_days)::INT AS longest_streak,
    first(first_on ORDER BY run_days DESC, first_on) AS streak_start,
    first(last_on ORDER BY run_days DESC, first_on) AS streak_end,
    coalesce(max(silence), 0)::INT AS longest_silence
FROM runs
GROUP BY account_id
