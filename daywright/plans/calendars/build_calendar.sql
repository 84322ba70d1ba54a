SELECT bank.*, firm.HolidayName AS firm_HolidayName
FROM bank JOIN dimensions AS firm USING (CalendarDate)
WHERE firm.purpose = 'firm'
