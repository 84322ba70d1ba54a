"""Data quality checks on the raw input tables, including duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.operators import constraints
from daywright.operators.coverage import audit_date_coverage
from daywright.sources.inputs import read_table

DECLARED_CONSTRAINTS = {
    "branch_days": {
        "not_null": ["calendar_date", "yyyymmdd"],
        "unique": [("branch_id", "calendar_date"), ("branch_id", "yyyymmdd")],
        "max_length": {"holiday_name": 100},
    },
    "payments": {
        "not_null": ["account_id", "booked_at", "value_key", "settled_on"],
        "unique": ["payment_id"],
        "max_length": {"channel": 15, "memo": 100},
    },
    "lineitem": {
        "not_null": ["l_shipdate"],
        "unique": [("l_orderkey", "l_linenumber")],
    },
}

DATE_COLUMNS = {
    "payments": ["booked_at", "value_key", "settled_on"],
    "balance_reports": ["date_key"],
    "service_cases": ["opened_at", "closed_at"],
    "accounts": ["opened_on", "closed_on"],
}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared not-null, unique-key and length constraint.

    Returns one row per table and constraint, including those with no violations. Parquet does not
    enforce constraints, so this reports what a database would reject.
    """
    reports = []
    for name, table_constraints in DECLARED_CONSTRAINTS.items():
        report = constraints.check_constraints(
            read_table(spark, data_dir, name), **table_constraints
        )
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def date_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the calendar dimension's coverage of each date column in the fact tables.

    Returns one row per column with counts of null, invalid, early, late and covered dates. A
    calendar lookup returns nulls for every category except covered.
    """
    tables = {
        name: read_table(spark, data_dir, name).select(columns)
        for name, columns in DATE_COLUMNS.items()
    }
    return audit_date_coverage(tables)
