SELECT payment_id, FirstBusinessDayOfMonth, LastBusinessDayOfMonth
FROM payments LEFT JOIN bank ON CalendarDate = settled_on
