WITH latest AS (
    SELECT payment_id, settled_on, amount_cents
    FROM payment_fixes
    WHERE NOT cancelled
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT payment_id, account_id, channel, latest.settled_on, latest.amount_cents, true AS was_matched
FROM payments JOIN latest USING (payment_id)
UNION ALL
SELECT payment_id, account_id, channel, settled_on, amount_cents, false
FROM payments ANTI JOIN latest USING (payment_id)
