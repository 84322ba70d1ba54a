-- %U counts the Sundays so far, so a year that starts on another day has one more week.
SELECT
    o_orderkey,
    (strftime(o_orderdate, '%U')::INT + sign(dayofweek(date_trunc('year', o_orderdate))))::SMALLINT
        AS W,
    (dayofweek(o_orderdate) + 1)::SMALLINT AS DW,
    isoyear(o_orderdate)::INT AS iso_year,
    weekofyear(o_orderdate)::SMALLINT AS iso_week,
    isodow(o_orderdate)::SMALLINT AS iso_dw
FROM orders
