-- No two schedules close 120 days in a row, as there are at most 53 holidays in a year.
WITH tried AS (
    SELECT
        payment_id,
        payer.day_mask AS payer_mask,
        payee.day_mask AS payee_mask,
        day AS value_on,
        unnest(range(120))::INT AS wait
    FROM distinct_payments
    JOIN days ON day_key = value_key
    JOIN own_schedules AS payer ON payer.account_id = distinct_payments.account_id
    JOIN own_schedules AS payee ON payee.account_id = payee_id
),
found AS (
    SELECT payment_id, min(day) AS joint_on, min(wait) AS wait_days
    FROM tried JOIN day_bits ON day = value_on + wait
    WHERE closing_bits & payer_mask = 0 AND closing_bits & payee_mask = 0 AND year(day) <= 2099
    GROUP BY payment_id
)
SELECT payment_id, joint_on, wait_days FROM distinct_payments LEFT JOIN found USING (payment_id)
