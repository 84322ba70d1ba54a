SELECT
    payment_id,
    year(booked_at)::SMALLINT AS Y,
    quarter(booked_at)::SMALLINT AS Q,
    month(booked_at)::SMALLINT AS M,
    dayofmonth(booked_at)::SMALLINT AS D
FROM payments
