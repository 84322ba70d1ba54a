WITH described AS (
    SELECT
        schedule_id,
        booked_on,
        any_value([hit.name FOR hit IN matches IF hit.bit & day_mask <> 0][1])
            FILTER (day = booked_on) AS HolidayName,
        bool_or(day = booked_on AND closing_bits & day_mask = 0) AS is_open,
        count_if(day <= booked_on AND closing_bits & day_mask = 0) AS so_far,
        count_if(closing_bits & day_mask = 0)::SMALLINT AS BDM
    FROM (
        SELECT DISTINCT schedule_id, day_mask, booked_on
        FROM booked JOIN own_schedules USING (account_id)
    )
    JOIN day_bits ON last_day(day) = last_day(booked_on)
    GROUP BY schedule_id, booked_on
)
SELECT
    payment_id,
    schedule_id,
    CASE WHEN BDM IS NOT NULL THEN HolidayName IS NOT NULL END AS IsHoliday,
    HolidayName,
    CASE WHEN is_open THEN so_far END::SMALLINT AS BD,
    BDM
FROM distinct_payments
LEFT JOIN own_schedules USING (account_id)
LEFT JOIN described USING (schedule_id, booked_on)
