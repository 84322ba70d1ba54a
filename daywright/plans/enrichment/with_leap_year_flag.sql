SELECT
    account_id,
    year(opened_on) % 4 = 0 AND (year(opened_on) % 100 <> 0 OR year(opened_on) % 400 = 0)
        AS IsLeapYear
FROM accounts
