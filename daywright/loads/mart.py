"""A small star schema for downstream tools: a calendar dimension and daily facts keyed by date."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.dimension.publish import FIRST_VERSION, write_calendar
from daywright.errors import ConstraintViolation
from daywright.functions import dates
from daywright.functions.columns import total
from daywright.reports.payments import deduplicate_payments, with_booking_day
from daywright.sources.tables import FolderTable

_ADDITIVE_COLUMNS = (
    *("payments_out", "cents_out", "payments_in", "cents_in"),
    *("cases_opened", "cases_closed", "reports"),
)


def _date_key(day: Column) -> Column:
    return F.when(dates.in_range(day), dates.day_key(day)).alias("date_key")


def build_daily_facts(
    payments: DataFrame, cases: DataFrame, balances: DataFrame
) -> DataFrame:
    """Aggregate payment flows, opened and closed cases, and the reported balance per account and day.

    Rows with a missing date, or one outside the standard range, get a null ``date_key``.
    """
    unique_payments = deduplicate_payments(
        with_booking_day(payments),
        "account_id",
        "payee_id",
        "booked_on",
        "amount_cents",
    )
    incoming = F.col("incoming")
    cents = F.col("amount_cents")
    payment_legs = F.posexplode(F.array("account_id", "payee_id")).alias(
        "incoming", "account_id"
    )
    flows = unique_payments.select(
        payment_legs, _date_key(F.col("booked_on")), cents
    ).withColumns(
        {
            "payments_out": 1 - incoming,
            "cents_out": (1 - incoming) * cents,
            "payments_in": incoming,
            "cents_in": incoming * cents,
        }
    )

    closed_flag = F.col("cases_closed")
    event_times = F.posexplode(F.array("opened_at", "closed_at")).alias(
        "cases_closed", "moment"
    )
    events = (
        cases.select("account_id", event_times)
        .filter((closed_flag == 0) | F.isnotnull("moment"))
        .withColumns(
            {
                "date_key": _date_key(dates.to_calendar_date("moment")),
                "cases_opened": 1 - closed_flag,
            }
        )
    )

    reported_on = dates.day_from_key(F.col("date_key"))
    reports = balances.withColumns(
        {"date_key": _date_key(reported_on), "reports": F.lit(1)}
    )
    latest_balance = F.max_by(
        "balance_cents", F.when(F.isnotnull("balance_cents"), F.col("report_id"))
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (flows, events, reports),
        )
        .groupBy("account_id", "date_key")
        .agg(
            *(total(name).alias(name) for name in _ADDITIVE_COLUMNS),
            latest_balance.alias("balance_cents"),
        )
    )


def compute_source_totals(
    payments: DataFrame, cases: DataFrame, balances: DataFrame
) -> dict[str, int]:
    """Compute the control total for each additive fact column directly from the sources."""
    amounts = deduplicate_payments(payments, "amount_cents")
    payment_totals = amounts.agg(F.count("*"), total("amount_cents")).first()
    case_counts = cases.agg(F.count("*"), F.count("closed_at")).first()
    return dict(
        zip(
            _ADDITIVE_COLUMNS,
            (*payment_totals, *payment_totals, *case_counts, balances.count()),
        )
    )


def audit_facts(facts: DataFrame, cal: DataFrame, expected: dict[str, int]) -> None:
    """Raise unless totals equal ``expected`` and each non-null date key matches one ``cal`` row."""
    key_counts = cal.groupBy(F.col("YYYYMMDD").alias("date_key")).agg(
        F.count("*").alias("days")
    )
    invalid_keys = F.count_if(F.isnotnull("date_key") & ~F.col("days").eqNullSafe(1))
    joined = facts.join(F.broadcast(key_counts), "date_key", "left")
    invalid_key_count, *totals = joined.agg(invalid_keys, *map(total, expected)).first()
    checks = {
        f"{name} off by": actual - expected[name]
        for name, actual in zip(expected, totals)
    }
    checks["rows without exactly one calendar day"] = invalid_key_count
    if violations := {check: count for check, count in checks.items() if count}:
        raise ConstraintViolation("the table of daily facts", violations)


def publish_mart(
    payments: DataFrame,
    cases: DataFrame,
    balances: DataFrame,
    cal: DataFrame,
    target: str,
    version: str = FIRST_VERSION,
) -> None:
    """Overwrite ``facts`` and ``calendar`` under ``target`` if the facts pass the audit."""
    expected = compute_source_totals(payments, cases, balances)
    facts = build_daily_facts(payments, cases, balances).sortWithinPartitions(
        "date_key"
    )
    table = FolderTable(cal.sparkSession, f"{target}/facts")
    table.replace(facts, audit=lambda staged: audit_facts(staged, cal, expected))
    write_calendar(cal, f"{target}/calendar", mode="overwrite", version=version)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    """Read the facts as plain Parquet and join their date, business-day number and holiday."""
    facts, cal = (
        spark.read.parquet(f"{target}/{name}") for name in ("facts", "calendar")
    )
    joined = facts.join(F.broadcast(cal), facts.date_key == cal.YYYYMMDD, "left")
    return joined.select(
        "account_id",
        "date_key",
        "CalendarDate",
        "BD",
        "HolidayName",
        *_ADDITIVE_COLUMNS,
        "balance_cents",
    )
