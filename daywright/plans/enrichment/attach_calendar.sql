SELECT *
FROM balance_reports LEFT JOIN bank ON YYYYMMDD = date_key
