-- Tables that the plain SQL of every job can use. DuckDB only evaluates those that it needs.
WITH built_in_rules (rule_bit, priority, holiday_name, kind, m, dom, iso_dow, nth) AS (
    -- The US bank holidays: mask bit, priority, name and definition.
    VALUES
        (4, 1, 'New Year''s Day', 'fixed', 1, 1, NULL, NULL),
        (8, 2, 'New Year''s Day', 'sat_to_fri', 1, 1, NULL, NULL),
        (16, 3, 'New Year''s Day', 'sun_to_mon', 1, 1, NULL, NULL),
        (32, 4, 'Martin Luther King Jr. Day', 'nth_weekday', 1, NULL, 1, 3),
        (64, 5, 'Memorial Day', 'last_weekday', 5, NULL, 1, NULL),
        (128, 6, 'Independence Day', 'fixed', 7, 4, NULL, NULL),
        (256, 7, 'Independence Day', 'sat_to_fri', 7, 4, NULL, NULL),
        (512, 8, 'Independence Day', 'sun_to_mon', 7, 4, NULL, NULL),
        (1024, 9, 'Labor Day', 'nth_weekday', 9, NULL, 1, 1),
        (2048, 10, 'Thanksgiving Day', 'nth_weekday', 11, NULL, 4, 4),
        (8192, 11, 'Christmas', 'fixed', 12, 25, NULL, NULL),
        (16384, 12, 'Christmas', 'sat_to_fri', 12, 25, NULL, NULL),
        (32768, 13, 'Christmas', 'sun_to_mon', 12, 25, NULL, NULL),
        (33554432, 14, 'Veterans Day', 'fixed', 11, 11, NULL, NULL),
        (67108864, 15, 'Veterans Day', 'sat_to_fri', 11, 11, NULL, NULL),
        (134217728, 16, 'Veterans Day', 'sun_to_mon', 11, 11, NULL, NULL),
        (8388608, 17, 'Presidents Day', 'nth_weekday', 2, NULL, 1, 3),
        (16777216, 18, 'Columbus Day', 'nth_weekday', 10, NULL, 1, 2)
),

rules AS (
    SELECT *, row_number() OVER (ORDER BY is_custom, priority, rule_bit) AS precedence
    FROM (
        SELECT *, false AS is_custom FROM built_in_rules
        UNION ALL BY NAME
        SELECT *, true AS is_custom FROM holiday_rules
        WHERE rule_bit >= 268435456 AND bit_count(rule_bit) = 1
    )
),

known AS (
    SELECT
        bit_or(rule_bit) | 3 AS bits,
        coalesce(bit_or(rule_bit) FILTER (is_custom), 0) AS custom_bits
    FROM rules
),

-- Days run on to 2199 for the upgraded calendar. The standard range is in "days".
all_days AS (
    SELECT DATE '1900-01-01' + step::INT AS day
    FROM range(DATE '2200-01-01' - DATE '1900-01-01') AS steps (step)
),

days AS (
    SELECT day, strftime(day, '%Y%m%d')::INT AS day_key FROM all_days WHERE year(day) <= 2099
),

-- Every day tested against every rule.
rule_days AS (
    SELECT day, rules.*
    FROM all_days, rules
    WHERE CASE kind
        WHEN 'fixed' THEN month(day) = m AND dayofmonth(day) = dom
        WHEN 'sat_to_fri' THEN isodow(day) = 5 AND month(day + 1) = m AND dayofmonth(day + 1) = dom
        WHEN 'sun_to_mon' THEN isodow(day) = 1 AND month(day - 1) = m AND dayofmonth(day - 1) = dom
        WHEN 'nth_weekday'
            THEN month(day) = m AND isodow(day) = iso_dow AND (dayofmonth(day) + 6) // 7 = nth
        WHEN 'last_weekday' THEN month(day) = m AND isodow(day) = iso_dow AND month(day + 7) <> m
    END
),

-- A day is a business day under the masks that have none of its closing bits.
day_bits AS (
    SELECT
        day,
        coalesce(bit_or(rule_bit), 0) AS rule_bits,
        CASE isodow(day) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS weekend_bit,
        rule_bits | weekend_bit AS closing_bits,
        list({'bit': rule_bit, 'name': holiday_name} ORDER BY precedence) AS matches
    FROM all_days LEFT JOIN rule_days USING (day)
    GROUP BY day
),

valid_requests AS (
    SELECT calendar_requests.*
    FROM calendar_requests, known
    WHERE DATE '1900-01-01' <= start_date AND start_date <= end_date
        AND end_date <= DATE '2099-12-31' AND day_mask >= 0 AND day_mask & ~known.bits = 0
),

calendars (purpose, day_mask, first_year, last_year) AS (
    SELECT 'installed', 260108159, 1900, 2099
    UNION ALL SELECT 'bank', 260108287, 1900, 2099
    UNION ALL SELECT 'firm', 260108287 | custom_bits, 1900, 2199 FROM known
    UNION ALL SELECT 'requested', day_mask, year(start_date), year(end_date) FROM valid_requests
),

calendar_days AS (
    SELECT
        purpose,
        day_mask,
        day,
        CASE WHEN closing_bits & day_mask = 0 THEN day END AS open_day,
        [hit.name FOR hit IN matches IF hit.bit & day_mask <> 0][1] AS holiday_name
    FROM (
        SELECT DISTINCT purpose, day_mask, unnest(range(first_year, last_year + 1)) AS whole_year
        FROM calendars
    )
    JOIN day_bits ON year(day) = whole_year
),

dimensions AS (
    SELECT
        purpose,
        day_mask,
        day AS CalendarDate,
        isodow(day) > 5 AS IsWeekend,
        holiday_name IS NOT NULL AS IsHoliday,
        year(day) % 4 = 0 AND (year(day) % 100 <> 0 OR year(day) % 400 = 0) AS IsLeapYear,
        year(day)::SMALLINT AS Y,
        quarter(day)::SMALLINT AS Q,
        month(day)::SMALLINT AS M,
        count_if(isodow(day) = 7 OR dayofyear(day) = 1) OVER (yearly ORDER BY day)::SMALLINT AS W,
        dayofmonth(day)::SMALLINT AS D,
        (dayofweek(day) + 1)::SMALLINT AS DW,
        if(open_day = day, count(open_day) OVER (monthly ORDER BY day), NULL)::SMALLINT AS BD,
        (count(open_day) OVER monthly)::SMALLINT AS BDM,
        strftime(day, '%Y%m')::INT AS YYYYMM,
        strftime(day, '%Y%m%d')::INT AS YYYYMMDD,
        monthname(day) AS MonthName,
        dayname(day) AS DayName,
        min(day) OVER monthly AS FirstDayOfMonth,
        max(day) OVER monthly AS LastDayOfMonth,
        min(open_day) OVER monthly AS FirstBusinessDayOfMonth,
        max(open_day) OVER monthly AS LastBusinessDayOfMonth,
        min(day) OVER quarterly AS FirstDayOfQuarter,
        max(day) OVER quarterly AS LastDayOfQuarter,
        min(open_day) OVER quarterly AS FirstBusinessDayOfQuarter,
        max(open_day) OVER quarterly AS LastBusinessDayOfQuarter,
        min(day) OVER yearly AS FirstDayOfYear,
        max(day) OVER yearly AS LastDayOfYear,
        min(open_day) OVER yearly AS FirstBusinessDayOfYear,
        max(open_day) OVER yearly AS LastBusinessDayOfYear,
        holiday_name AS HolidayName
    FROM calendar_days
    WINDOW
        monthly AS (PARTITION BY purpose, day_mask, year(day), month(day)),
        quarterly AS (PARTITION BY purpose, day_mask, year(day), quarter(day)),
        yearly AS (PARTITION BY purpose, day_mask, year(day))
),

bank AS (
    SELECT * EXCLUDE (purpose, day_mask) FROM dimensions WHERE purpose = 'bank'
),

-- The bank's business days, numbered from 1.
bank_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number
    FROM day_bits
    WHERE closing_bits & 260108287 = 0 AND year(day) <= 2099
),

-- Every day with the number of bank business days up to and including it.
bank_counts AS (
    SELECT day, count(number) OVER (ORDER BY day) AS passed
    FROM days LEFT JOIN bank_days USING (day)
),

own_schedules AS (
    SELECT account_id, schedules.*, zones.name AS zone
    FROM accounts
    JOIN schedules USING (schedule_id)
    JOIN known ON day_mask >= 0 AND day_mask & ~known.bits = 0
    -- DuckDB also lists abbreviations such as PST, which are no IANA zones.
    LEFT JOIN pg_timezone_names() AS zones
        ON zones.name = zone_name AND zone_name NOT LIKE 'SystemV/%' AND (
            length(zone_name) <> 3
            OR zone_name SIMILAR TO 'CET|EET|EST|GMT|HST|MET|MST|PRC|ROC|ROK|UCT|UTC|WET'
        )
),

-- The business days of every schedule in use, numbered from 1.
schedule_days AS (
    SELECT schedule_id, day, row_number() OVER (PARTITION BY schedule_id ORDER BY day) AS number
    FROM (SELECT DISTINCT schedule_id, day_mask FROM own_schedules), day_bits
    WHERE closing_bits & day_mask = 0 AND year(day) <= 2099
),

distinct_payments AS (
    SELECT DISTINCT *, booked_at::DATE AS booked_on FROM payments
),

booked AS (
    SELECT *, strftime(booked_on, '%Y%m')::INT AS booked_month
    FROM distinct_payments
    WHERE year(booked_on) BETWEEN 1900 AND 2099
),

dated_orders AS (
    SELECT
        *,
        o_orderdate::DATE AS ordered_on,
        CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END AS price
    FROM orders
    WHERE year(o_orderdate) BETWEEN 1900 AND 2099
),

opened_cases AS (
    SELECT service_cases.*, bank_counts.day AS opened_on, closed_at::DATE AS closed_on, passed
    FROM service_cases JOIN bank_counts ON bank_counts.day = opened_at::DATE
),

due_cases AS (
    SELECT opened_cases.*, CASE WHEN allowed_days >= 1 THEN day END AS due_on
    FROM opened_cases LEFT JOIN bank_days ON number = passed + allowed_days
),

branch_rows AS (
    SELECT
        branch_days.*,
        CASE
            WHEN trim(calendar_date, ' ') SIMILAR TO '\d{4}-\d{2}-\d{2}'
                THEN try_strptime(trim(calendar_date, ' '), '%Y-%m-%d')
            WHEN trim(calendar_date, ' ') SIMILAR TO '\d{8}'
                THEN try_strptime(trim(calendar_date, ' '), '%Y%m%d')
            WHEN trim(calendar_date, ' ') SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}'
                THEN try_strptime(trim(calendar_date, ' '), '%m/%d/%Y')
        END::DATE AS spelled,
        CASE WHEN year(spelled) BETWEEN 1900 AND 2099 THEN spelled END AS day,
        flags[translate(trim(coalesce(is_weekend, ''), ' '), 'TRUEFALS', 'truefals')] AS weekend,
        flags[translate(trim(coalesce(is_holiday, ''), ' '), 'TRUEFALS', 'truefals')] AS holiday,
        day IS NOT NULL AND weekend IS NOT NULL AND holiday IS NOT NULL
            AND coalesce(length(holiday_name), 0) <= 100 AS readable
    FROM
        branch_days,
        (SELECT MAP {'1': true, 'true': true, '0': false, 'false': false, '': false} AS flags)
),

current_days AS (
    SELECT *, CASE WHEN NOT weekend AND NOT holiday THEN day END AS open_day
    FROM branch_rows
    WHERE readable
    QUALIFY row_id = max(row_id) OVER (PARTITION BY branch_id, day)
),

current_balances AS (
    SELECT account_id, day AS reported_on, balance_cents
    FROM balance_reports JOIN days ON day_key = date_key
    WHERE balance_cents IS NOT NULL
    QUALIFY report_id = max(report_id) OVER (PARTITION BY account_id, day)
),

current_targets AS (
    SELECT * FROM monthly_targets
    WHERE target_cents IS NOT NULL
    QUALIFY target_id = max(target_id) OVER (PARTITION BY account_id, month_key)
),

stepped_orders AS (
    SELECT
        *,
        CASE WHEN step_unit SIMILAR TO '[ A-Za-z]*' THEN lower(trim(step_unit, ' ')) END AS unit,
        step_size::BIGINT * CASE unit WHEN 'day' THEN 1 WHEN 'week' THEN 7 END AS step_days,
        step_size::BIGINT
            * CASE unit WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 WHEN 'year' THEN 12 END
            AS step_months
    FROM standing_orders
    WHERE year(start_date) BETWEEN 1900 AND 2099 AND step_size >= 1
)

