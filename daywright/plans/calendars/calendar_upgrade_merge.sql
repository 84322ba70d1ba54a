WITH installed AS (
    SELECT * EXCLUDE (purpose, day_mask) FROM dimensions WHERE purpose = 'installed'
),
upgraded AS (
    SELECT * EXCLUDE (purpose, day_mask) FROM dimensions WHERE purpose = 'firm'
)
SELECT
    changed.CalendarDate,
    CASE WHEN installed.CalendarDate IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    installed.HolidayName AS old_HolidayName,
    changed.HolidayName,
    installed.BD AS old_BD,
    changed.BD,
    installed.BDM AS old_BDM,
    changed.BDM
FROM (SELECT * FROM upgraded EXCEPT SELECT * FROM installed) AS changed
LEFT JOIN installed ON installed.CalendarDate = changed.CalendarDate
WHERE NOT EXISTS (SELECT 1 FROM upgraded WHERE BDM = 0 OR length(HolidayName) > 100)
