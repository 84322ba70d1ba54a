SELECT
    case_id,
    strftime(opened_at, '%Y%m')::INT AS opened_YYYYMM,
    strftime(opened_at, '%Y%m%d')::INT AS opened_YYYYMMDD,
    strftime(closed_at, '%Y%m')::INT AS closed_YYYYMM,
    strftime(closed_at, '%Y%m%d')::INT AS closed_YYYYMMDD
FROM service_cases
