WITH happenings AS (
    SELECT 'out' AS kind, account_id, booked_on AS day, amount_cents FROM distinct_payments
    UNION ALL BY NAME
    SELECT 'in' AS kind, payee_id AS account_id, booked_on AS day, amount_cents
    FROM distinct_payments
    UNION ALL BY NAME
    SELECT 'opened' AS kind, account_id, opened_at::DATE AS day FROM service_cases
    UNION ALL BY NAME
    SELECT 'closed' AS kind, account_id, closed_at::DATE AS day FROM service_cases
    WHERE closed_at IS NOT NULL
    UNION ALL BY NAME
    SELECT 'report' AS kind, account_id, day, report_id, balance_cents
    FROM balance_reports LEFT JOIN days ON day_key = date_key
)
SELECT
    account_id,
    YYYYMMDD AS date_key,
    CalendarDate,
    BD,
    HolidayName,
    count(*) FILTER (kind = 'out') AS payments_out,
    coalesce(sum(amount_cents) FILTER (kind = 'out'), 0)::BIGINT AS cents_out,
    count(*) FILTER (kind = 'in') AS payments_in,
    coalesce(sum(amount_cents) FILTER (kind = 'in'), 0)::BIGINT AS cents_in,
    count(*) FILTER (kind = 'opened') AS cases_opened,
    count(*) FILTER (kind = 'closed') AS cases_closed,
    count(*) FILTER (kind = 'report') AS reports,
    arg_max(balance_cents, report_id) AS balance_cents
FROM happenings LEFT JOIN bank ON CalendarDate = day
GROUP BY ALL
