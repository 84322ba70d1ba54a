WITH split AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS fields
    FROM payment_feed
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN fields[2] SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN try_strptime(fields[2], '%Y-%m-%d')
            WHEN fields[2] SIMILAR TO '\d{8}' THEN try_strptime(fields[2], '%Y%m%d')
            WHEN fields[2] SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(fields[2], '%m/%d/%Y')
        END::DATE AS day,
        CASE
            WHEN fields IS NULL OR len(fields) <> 4 OR fields[1] = '' THEN 'bad_fields'
            WHEN day IS NULL OR year(day) NOT BETWEEN 1900 AND 2099 THEN 'bad_date'
            WHEN fields[3] NOT SIMILAR TO '-?\d{1,13}\.\d\d' THEN 'bad_amount'
        END AS fault
    FROM split
),
loaded AS (
    SELECT
        line_id,
        fields[1] AS feed_ref,
        CalendarDate,
        (try_cast(fields[3] AS DECIMAL(20, 2)) * 100)::BIGINT AS amount_cents,
        YYYYMM,
        BD,
        HolidayName
    FROM parsed JOIN bank ON CalendarDate = day
    WHERE fault IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY fields[1])
)
SELECT
    line_id,
    CASE WHEN feed_ref IS NULL THEN coalesce(fault, 'repeat') ELSE 'ok' END AS status,
    loaded.* EXCLUDE (line_id)
FROM parsed LEFT JOIN loaded USING (line_id)
