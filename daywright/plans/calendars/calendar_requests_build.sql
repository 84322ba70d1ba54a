SELECT
    request_id,
    dimensions.* EXCLUDE (purpose, day_mask),
    bool_and(
        FirstBusinessDayOfMonth IS NOT NULL
        AND FirstBusinessDayOfQuarter IS NOT NULL
        AND FirstBusinessDayOfYear IS NOT NULL
        AND coalesce(length(HolidayName), 0) <= 100
    ) OVER (PARTITION BY request_id) AS publishable
FROM valid_requests JOIN dimensions USING (day_mask)
WHERE purpose = 'requested' AND CalendarDate BETWEEN start_date AND end_date
