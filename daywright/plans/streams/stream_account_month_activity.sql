SELECT
    account_id,
    YYYYMM,
    count(DISTINCT BD)::INT AS active_days,
    max(booked_on) FILTER (BD IS NOT NULL) AS latest_active_on,
    BDM
FROM booked JOIN bank ON CalendarDate = booked_on
WHERE account_id IS NOT NULL
GROUP BY account_id, YYYYMM, BDM
