SELECT request_id, day AS CalendarDate, rule_bit, holiday_name, kind, priority
FROM valid_requests JOIN rule_days ON day BETWEEN start_date AND end_date
WHERE rule_bit & day_mask <> 0
