SELECT event_id, CalendarDate, IsWeekend, IsHoliday, HolidayName, BD, BDM
FROM events LEFT JOIN bank ON CalendarDate = ts::DATE
