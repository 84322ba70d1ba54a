SELECT
    CalendarDate,
    IsWeekend,
    IsHoliday,
    BD,
    count(ordered_on) AS order_count,
    coalesce(sum(price), 0) AS revenue
FROM bank LEFT JOIN dated_orders ON ordered_on = CalendarDate
WHERE CalendarDate >= (SELECT min(ordered_on) FROM dated_orders)
    AND CalendarDate <= (SELECT max(ordered_on) FROM dated_orders)
GROUP BY CalendarDate, IsWeekend, IsHoliday, BD
