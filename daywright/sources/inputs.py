"""Read input tables from ``<data_dir>/<name>.parquet`` with explicit schemas.

The path may be a single file or a folder of files. Timestamps are timezone-naive and hold UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from daywright.dimension.rules import RuleBook
from daywright.operators.schedules import AccountSchedules
from daywright.sources.files import Folder

BATCH_BYTES_SETTING = "spark.daywright.bytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 1024**3

SCHEMAS = {
    "holiday_rules": (
        "rule_bit bigint, priority int, holiday_name string, kind string,"
        " m int, dom int, iso_dow int, nth int"
    ),
    "schedules": (
        "schedule_id bigint, schedule_name string, day_mask bigint, zone_name string,"
        " open_minute int, close_minute int"
    ),
    "calendar_requests": "request_id bigint, start_date date, end_date date, day_mask bigint",
    "branch_days": (
        "row_id bigint, branch_id bigint, calendar_date string, is_weekend string,"
        " is_holiday string, yyyymmdd string, holiday_name string"
    ),
    "accounts": (
        "account_id bigint, schedule_id bigint, segment string, opened_on date, closed_on date"
    ),
    "payments": (
        "payment_id bigint, account_id bigint, payee_id bigint, booked_at timestamp_ntz,"
        " received_at timestamp_ntz, value_key int, settled_on date, amount_cents bigint,"
        " channel string, memo string"
    ),
    "payment_fixes": (
        "fix_id bigint, payment_id bigint, issued_at timestamp_ntz, cancelled boolean,"
        " account_id bigint, booked_at timestamp_ntz, settled_on date, amount_cents bigint"
    ),
    "payment_feed": "line_id bigint, file_name string, raw_line string",
    "service_cases": (
        "case_id bigint, account_id bigint, topic string, opened_at timestamp_ntz,"
        " closed_at timestamp_ntz, allowed_days int, waits_for bigint"
    ),
    "standing_orders": (
        "plan_id bigint, account_id bigint, start_date date, end_date date, step_size int,"
        " step_unit string, amount_cents bigint"
    ),
    "balance_reports": "report_id bigint, account_id bigint, date_key int, balance_cents bigint",
    "monthly_targets": "target_id bigint, account_id bigint, month_key int, target_cents bigint",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of bounded size."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    source = f"{name}.parquet"
    if Folder(spark, data_dir).has_file(source):
        # A file stream accepts only a folder or a glob, so use braces to make the name a glob.
        source = f"{{{source}}}"
    return reader.parquet(f"{data_dir}/{source}")


def read_rule_book(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load the custom holiday rules and combine them with the built-in rules."""
    return RuleBook.from_table(read_table(spark, data_dir, "holiday_rules"))


def read_account_schedules(spark: SparkSession, data_dir: str) -> AccountSchedules:
    """Load the accounts and their assigned schedules."""
    accounts, schedules = (
        read_table(spark, data_dir, name) for name in ("accounts", "schedules")
    )
    return AccountSchedules(accounts, schedules, read_rule_book(spark, data_dir))
