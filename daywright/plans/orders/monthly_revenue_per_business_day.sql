SELECT
    YYYYMM,
    BDM,
    count(*) AS order_count,
    count(BD) AS business_day_orders,
    sum(price) AS revenue,
    sum(price) / BDM AS revenue_per_business_day
FROM dated_orders JOIN bank ON CalendarDate = ordered_on
GROUP BY YYYYMM, BDM
