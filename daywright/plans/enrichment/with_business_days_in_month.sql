SELECT o_orderkey, BDM
FROM orders LEFT JOIN bank ON CalendarDate = o_orderdate::DATE
