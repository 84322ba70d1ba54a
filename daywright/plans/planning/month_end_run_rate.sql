SELECT
    current_targets.account_id,
    YYYYMM,
    target_cents,
    BDM,
    coalesce(sum(amount_cents) FILTER (booked_on <= CalendarDate), 0)::BIGINT AS early_cents,
    early_cents::HUGEINT * BDM / 10 AS projected_cents,
    coalesce(sum(amount_cents), 0)::BIGINT AS actual_cents,
    early_cents::HUGEINT * BDM >= target_cents::HUGEINT * 10 AS on_track
FROM current_targets
JOIN bank ON YYYYMM = month_key AND BD = 10
LEFT JOIN booked ON booked.account_id = current_targets.account_id AND booked_month = month_key
GROUP BY current_targets.account_id, YYYYMM, target_cents, BDM
