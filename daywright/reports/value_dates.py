"""Spark SQL report on whether payments settle on their requested value date.

It shows how :func:`daywright.register_sql` lets a report reference the calendar by name.
"""

from pyspark.sql import DataFrame

from daywright.sql import register_sql

# Pre-aggregate payments by account so high-volume accounts do not skew the join to accounts.
VALUE_DATE_REPORT_SQL = """
WITH due AS (
    SELECT /*+ BROADCAST(calendar) */
        account_id, settled_on, amount_cents, following_business_day(CalendarDate) AS due_on
    FROM (
        SELECT DISTINCT payment_id, account_id, value_key, settled_on, amount_cents FROM {payments}
    )
    JOIN calendar ON YYYYMMDD = value_key
),
timed AS (
    SELECT *, business_days_through(settled_on) - business_days_through(due_on) AS delay FROM due
),
judged AS (
    SELECT
        *,
        CASE
            WHEN delay IS NULL THEN 'unsettled'
            WHEN settled_on < due_on THEN 'early'
            WHEN settled_on = due_on THEN 'on_time'
            ELSE 'late'
        END AS outcome
    FROM timed
),
by_account AS (
    SELECT /*+ BROADCAST(calendar) */
        account_id, YYYYMM, BDM, outcome,
        count(*) AS payments,
        sum(delay) AS delay,
        sum(amount_cents) AS cents,
        count_if(settled_on > LastBusinessDayOfMonth) AS past_month_end
    FROM judged JOIN calendar ON CalendarDate = due_on
    GROUP BY ALL
)
SELECT
    YYYYMM,
    segment,
    BDM,
    sum(if(outcome = 'unsettled', payments, 0)) AS unsettled,
    sum(if(outcome = 'early', payments, 0)) AS early,
    sum(if(outcome = 'on_time', payments, 0)) AS on_time,
    sum(if(outcome = 'late', payments, 0)) AS late,
    sum(if(outcome = 'late', delay, 0)) AS late_business_days,
    sum(if(outcome = 'late', zeroifnull(cents), 0)) AS late_cents,
    sum(if(outcome = 'late', past_month_end, 0)) AS slipped
FROM by_account LEFT JOIN {accounts} USING (account_id)
GROUP BY ALL
"""


def build_value_date_report(
    payments: DataFrame, accounts: DataFrame, cal: DataFrame
) -> DataFrame:
    """Count early, on-time, late and unsettled payments by due month and segment.

    A payment is due on the first business day on or after its ``value_key``. As a side effect, this
    registers ``cal`` as the session's SQL calendar.
    """
    register_sql(cal)
    return cal.sparkSession.sql(
        VALUE_DATE_REPORT_SQL, payments=payments, accounts=accounts
    )
