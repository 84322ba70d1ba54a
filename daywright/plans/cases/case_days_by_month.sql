SELECT
    case_id,
    YYYYMM,
    count(*)::INT AS calendar_days,
    count(BD)::INT AS business_days,
    count(BD) / nullif(sum(count(BD)) OVER (PARTITION BY case_id), 0) AS share_of_case
FROM opened_cases JOIN bank ON CalendarDate BETWEEN opened_on AND closed_on
WHERE year(closed_on) <= 2099
GROUP BY case_id, YYYYMM
