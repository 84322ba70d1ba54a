WITH custom_days AS (
    SELECT rule_bit, day FROM rule_days WHERE is_custom AND year(day) <= 2099
),
lost AS (
    SELECT rule_bit, day FROM custom_days JOIN bank_days USING (day)
),
sole AS (
    SELECT min(rule_bit) AS rule_bit FROM lost GROUP BY day HAVING count(*) = 1
),
affected AS (
    SELECT rule_bit, count(*) AS payments, sum(amount_cents) AS amount_cents
    FROM lost JOIN booked ON booked_on = day
    GROUP BY rule_bit
)
SELECT
    rule_bit::BIGINT AS rule_bit,
    holiday_name,
    (SELECT count(*) FROM custom_days WHERE custom_days.rule_bit = rules.rule_bit) AS matched_days,
    (SELECT count(*) FROM lost WHERE lost.rule_bit = rules.rule_bit) AS lost_days,
    (SELECT count(*) FROM sole WHERE sole.rule_bit = rules.rule_bit) AS sole_days,
    coalesce(affected.payments, 0) AS payments,
    coalesce(affected.amount_cents, 0)::BIGINT AS amount_cents
FROM rules LEFT JOIN affected USING (rule_bit)
WHERE is_custom
