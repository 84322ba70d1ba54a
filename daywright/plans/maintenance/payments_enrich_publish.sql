SELECT
    payment_id,
    account_id,
    amount_cents,
    booking.CalendarDate AS booked_CalendarDate,
    booking.YYYYMM AS booked_YYYYMM,
    booking.BD AS booked_BD,
    booking.BDM AS booked_BDM,
    booking.HolidayName AS booked_HolidayName,
    requested.CalendarDate AS value_CalendarDate,
    requested.BD AS value_BD,
    requested.HolidayName AS value_HolidayName,
    settlement.CalendarDate AS settled_CalendarDate,
    settlement.BD AS settled_BD,
    settlement.HolidayName AS settled_HolidayName
FROM distinct_payments
LEFT JOIN bank AS booking ON booking.CalendarDate = booked_on
LEFT JOIN bank AS requested ON requested.YYYYMMDD = value_key
LEFT JOIN bank AS settlement ON settlement.CalendarDate = settled_on
