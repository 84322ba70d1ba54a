WITH closes AS (
    SELECT
        strftime(FirstDayOfMonth - 1, '%Y%m')::INT AS close_month,
        CalendarDate AS close_on,
        row_number() OVER (ORDER BY CalendarDate) AS close_no
    FROM bank
    WHERE BD = 3 AND YYYYMM > 190001
),
statements AS (
    SELECT *, strftime(booked_at, '%Y%m')::INT AS booked_month
    FROM (
        SELECT *, received_at AS known_at, false AS cancelled FROM distinct_payments
        UNION ALL BY NAME
        SELECT *, issued_at AS known_at FROM payment_fixes
    )
),
-- A payment is looked at afresh at every close that follows one of its arrivals or booking months.
moments AS (
    SELECT DISTINCT payment_id, closes.*
    FROM (
        SELECT payment_id, unnest([known_at::DATE, last_day(booked_at) + 1]) AS day FROM statements
    )
    ASOF JOIN closes ON day <= close_on
),
states AS (
    SELECT moments.*, statements.* EXCLUDE (payment_id), seen.close_month AS seen_month, direction
    FROM moments
    CROSS JOIN (VALUES (0, 1), (1, -1)) AS sides (back, direction)
    JOIN closes AS seen ON seen.close_no = moments.close_no - back
    JOIN statements
        ON statements.payment_id = moments.payment_id AND known_at::DATE <= seen.close_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY moments.payment_id, moments.close_no, back
        ORDER BY fix_id IS NULL, known_at DESC, fix_id DESC
    )
),
changes AS (
    SELECT
        close_month, booked_month, account_id, close_on,
        sum(direction)::BIGINT AS payments_change,
        coalesce(sum(direction * amount_cents), 0)::BIGINT AS cents_change
    FROM states
    WHERE NOT cancelled AND booked_month BETWEEN 190001 AND seen_month
    GROUP BY ALL
)
SELECT
    close_month AS close_YYYYMM,
    booked_month AS booked_YYYYMM,
    account_id,
    close_on,
    booked_month < close_month AS is_restatement,
    (sum(payments_change) OVER so_far)::BIGINT AS payments,
    (sum(cents_change) OVER so_far)::BIGINT AS amount_cents,
    payments_change,
    cents_change
FROM changes
WHERE payments_change <> 0 OR cents_change <> 0
WINDOW so_far AS (PARTITION BY account_id, booked_month ORDER BY close_on)
