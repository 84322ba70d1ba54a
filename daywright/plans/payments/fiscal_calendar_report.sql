WITH year_ends AS (
    SELECT fiscal_year, make_date(fiscal_year + 1, 1, 31) + shift::INT AS year_end
    FROM
        generate_series(1898, 2099) AS years (fiscal_year),
        generate_series(-3, 3) AS shifts (shift)
    WHERE isodow(year_end) = 6
),
periods AS (
    SELECT
        own.fiscal_year::SMALLINT AS fiscal_year,
        number::SMALLINT AS fiscal_period,
        previous.year_end + 1 + 7 * weeks_before[number] AS period_start,
        coalesce(previous.year_end + 7 * weeks_before[number + 1], own.year_end) AS period_end
    FROM
        year_ends AS own JOIN year_ends AS previous ON previous.fiscal_year = own.fiscal_year - 1,
        generate_series(1, 12) AS numbers (number),
        (SELECT [0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47] AS weeks_before)
),
spans AS (
    SELECT
        *,
        (SELECT count(*) FROM bank_days WHERE day + back BETWEEN period_start AND period_end)::INT
            AS business_days
    FROM periods, (VALUES (0), (364)) AS shifts (back)
),
paid AS (
    SELECT
        period_start, back, channel,
        count(*) AS payments, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM spans JOIN booked ON booked_on BETWEEN period_start - back AND period_end - back
    GROUP BY ALL
)
SELECT
    own.fiscal_year,
    own.fiscal_period,
    paid.channel,
    own.period_start,
    own.period_end,
    own.business_days,
    paid.payments,
    paid.amount_cents,
    earlier.business_days AS prior_business_days,
    coalesce(paid_earlier.payments, 0) AS prior_payments,
    coalesce(paid_earlier.amount_cents, 0) AS prior_amount_cents
FROM paid
JOIN spans AS own ON own.period_start = paid.period_start AND own.back = 0
JOIN spans AS earlier ON earlier.period_start = paid.period_start AND earlier.back = 364
LEFT JOIN paid AS paid_earlier
    ON paid_earlier.period_start = paid.period_start
    AND paid_earlier.back = 364
    AND paid_earlier.channel IS NOT DISTINCT FROM paid.channel
WHERE paid.back = 0
