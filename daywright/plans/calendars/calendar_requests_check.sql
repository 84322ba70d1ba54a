SELECT
    request_id,
    CASE
        WHEN start_date IS NULL OR end_date IS NULL OR day_mask IS NULL THEN 'missing_value'
        WHEN year(start_date) NOT BETWEEN 1900 AND 2099 THEN 'out_of_range'
        WHEN year(end_date) NOT BETWEEN 1900 AND 2099 THEN 'out_of_range'
        WHEN start_date > end_date THEN 'reversed'
        WHEN day_mask < 0 OR mask & ~known.bits <> 0 THEN 'bad_mask'
        ELSE 'ok'
    END AS status,
    mask & ~known.bits AS unknown_bits,
    mask - mask % 4 AS holiday_mask,
    mask % 2 = 1 AS closes_saturday,
    mask % 4 >= 2 AS closes_sunday,
    CASE WHEN mask >= 0 THEN (SELECT count(*) FROM rules WHERE rule_bit & mask <> 0) END::INT
        AS rule_count
FROM (SELECT *, CASE WHEN day_mask >= 0 THEN day_mask END AS mask FROM calendar_requests), known
