-- The empty first branch supplies the order and types of the columns that were not delivered.
SELECT NULL::BIGINT AS row_id, NULL::BIGINT AS branch_id, * FROM bank WHERE false
UNION ALL BY NAME
SELECT
    row_id,
    branch_id,
    day AS CalendarDate,
    weekend AS IsWeekend,
    holiday AS IsHoliday,
    CASE WHEN trim(yyyymmdd, ' ') SIMILAR TO '\d{8}' THEN try_cast(yyyymmdd AS INT) END AS YYYYMMDD,
    holiday_name AS HolidayName
FROM branch_rows
