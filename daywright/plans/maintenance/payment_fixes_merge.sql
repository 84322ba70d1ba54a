WITH latest AS (
    SELECT * FROM payment_fixes
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY issued_at DESC, fix_id DESC) = 1
),
merged AS (
    SELECT payment_id, 'kept' AS merge_state, account_id, booked_on, settled_on, amount_cents
    FROM distinct_payments ANTI JOIN latest USING (payment_id)
    UNION ALL
    SELECT
        payment_id,
        if(payment_id IN (SELECT payment_id FROM payments), 'updated', 'inserted'),
        account_id,
        booked_at::DATE,
        settled_on,
        amount_cents
    FROM latest
    WHERE NOT cancelled
)
SELECT merged.*, YYYYMM, BD, IsHoliday FROM merged LEFT JOIN bank ON CalendarDate = booked_on
