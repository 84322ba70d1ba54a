from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

import daywright as dw
from daywright.errors import (
    AlreadyInstalled,
    ConstraintViolation,
    InstallFailed,
    TableNotFound,
    TargetExists,
    VersionMismatch,
)
from daywright.plans.calendars import jobs
from daywright.sources.tables import CatalogTable
from tests.awkward import CLOSING_RULES, write_tables
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles
from tests.stops import dead_from_call, stopped_before_publishing

FEBRUARY_CLOSED_SCHEDULE = dw.US_BANK.with_custom_rules(
    dw.RuleBook(dw.HolidayRule(*r) for r in CLOSING_RULES)
)


@pytest.fixture(params=["path", "table"])
def target(request, tmp_path):
    targets = {"path": str(tmp_path / "calendar"), "table": f"calendar_{uuid4().hex}"}
    return {request.param: targets[request.param]}


@pytest.fixture(scope="module")
def july(spark):
    return dw.build_calendar(
        spark, "2024-07-01", "2024-07-31", dw.US_BANK_WITHOUT_JULY_4
    )


@pytest.fixture(scope="module")
def summer(spark):
    return dw.build_calendar(spark, "2024-07-03", "2024-08-02")


def test_replacing_existing_target_requires_overwrite_mode(spark, july, summer, target):
    dw.write_calendar(july, **target)
    with pytest.raises(TargetExists):
        dw.write_calendar(summer, **target)
    assert collect_sorted_rows(
        dw.read_calendar(spark, **target, version="01.00.00")
    ) == collect_sorted_rows(july)

    dw.write_calendar(
        summer, **target, mode="overwrite", version="1.1", description="Summer's"
    )
    assert collect_sorted_rows(
        dw.read_calendar(spark, **target)
    ) == collect_sorted_rows(summer)
    column_info = (
        dw.describe_calendar(spark, **target)
        .where("column_name = 'HolidayName'")
        .first()
    )
    comment = dw.CALENDAR_SCHEMA["HolidayName"].metadata["comment"]
    assert column_info[1:] == (
        29,
        "string",
        False,
        False,
        100,
        1,
        "1.1",
        comment,
        "Summer's",
    )
    with pytest.raises(VersionMismatch):
        dw.read_calendar(spark, **target, version="01.00.00")


def test_interrupted_write_leaves_no_table_and_can_be_retried(spark, july, target):
    with stopped_before_publishing():
        dw.write_calendar(july, **target)
    with pytest.raises(TableNotFound):
        dw.read_calendar(spark, **target)
    dw.write_calendar(july, **target)
    assert dw.read_calendar(spark, **target).count() == 31


def test_catalog_exposes_descriptions_and_version(spark, july):
    dw.write_calendar(july, table="default.described", description="July only")
    assert spark.catalog.getTable("described").description == "July only"
    assert (
        len({column.description for column in spark.catalog.listColumns("described")})
        == 29
    )
    assert ("daywright.version", "01.00.00") in spark.sql(
        "SHOW TBLPROPERTIES described"
    ).collect()


@pytest.mark.parametrize("earlier", ["nothing", "own", "foreign"])
def test_catalog_table_recovers_from_crash_at_any_statement(spark, earlier):
    df = spark.range(5)
    properties = {"version": "2", "description": "It's new"}
    for crash_index in count():
        table = CatalogTable(spark, name := f"stopped_{uuid4().hex}")
        if earlier == "own":
            table.replace(spark.range(3), {"version": "1", "description": "Old"})
        elif earlier == "foreign":
            spark.range(3).write.saveAsTable(name)
        with dead_from_call(CatalogTable, "_sql", crash_index) as failed_calls:
            table.replace(df, properties)
        if earlier == "own" or table.properties() != properties:
            table.replace(df, properties)
        assert spark.table(name).count() == 5
        assert spark.catalog.getTable(name).description == "It's new"
        assert ("daywright.version", "2") in spark.sql(
            f"SHOW TBLPROPERTIES {name}"
        ).collect()
        if not failed_calls:
            break


def test_build_calendar_partitions_by_year_without_shuffle(spark, cal):
    calendar_df = dw.build_calendar(spark)
    assert calendar_df.select(F.spark_partition_id()).distinct().count() == 8
    assert count_shuffles(get_physical_plan(calendar_df)) == 0
    assert calendar_df.toArrow().sort_by("CalendarDate") == cal.toArrow().sort_by(
        "CalendarDate"
    )


def test_calendar_with_constraint_violations_is_not_published(spark, july, target):
    invalid_columns = {"Y": F.lit(None).cast("smallint"), "DayName": F.lit("x" * 16)}
    with pytest.raises(ConstraintViolation) as exc_info:
        dw.write_calendar(
            july.union(july.where("D = 1").withColumns(invalid_columns)), **target
        )
    constraints = [
        "not_null Y",
        "max_length DayName",
        "unique CalendarDate",
        "unique YYYYMMDD",
    ]
    assert exc_info.value.violations == dict.fromkeys(constraints, 1)
    with pytest.raises(TableNotFound):
        dw.read_calendar(spark, **target)


def test_install_replaces_unversioned_table_once(spark, target):
    if "path" in target:
        spark.range(3).write.parquet(target["path"])
    else:
        spark.range(3).write.saveAsTable(target["table"])
    with pytest.raises(VersionMismatch, match="no version stamp"):
        dw.read_calendar(spark, **target, version="01.00.00")
    assert dw.install_calendar(spark, **target).count() == 73049
    raw_df = (spark.read.parquet if "path" in target else spark.table)(*target.values())
    assert (raw_df.count(), raw_df.columns) == (73049, dw.CALENDAR_SCHEMA.names)
    with pytest.raises(AlreadyInstalled):
        dw.install_calendar(spark, **target)


def test_install_raises_on_version_mismatch(spark, july, tmp_path):
    dw.write_calendar(july, str(tmp_path), version="00.09.00")
    with pytest.raises(VersionMismatch, match="00.09.00"):
        dw.install_calendar(spark, str(tmp_path))


def test_failed_install_reports_cause(spark, tmp_path):
    with pytest.raises(InstallFailed, match="FirstBusinessDayOfMonth") as exc_info:
        dw.install_calendar(spark, str(tmp_path), schedule=FEBRUARY_CLOSED_SCHEDULE)
    assert isinstance(exc_info.value.__cause__, ConstraintViolation)


def test_upgrade_is_retryable_and_idempotent(spark, july, summer, target):
    dw.write_calendar(july, **target, description="Kept")
    with pytest.raises(VersionMismatch):
        dw.upgrade_calendar(summer, "3", **target, from_version="2")
    with stopped_before_publishing():
        dw.upgrade_calendar(summer, "2", **target)
    assert collect_sorted_rows(
        dw.read_calendar(spark, **target, version="01.00.00")
    ) == collect_sorted_rows(july)

    changes_df = dw.upgrade_calendar(summer, "2", **target)
    assert collect_sorted_rows(changes_df.groupBy("change_kind").count()) == [
        ("inserted", 2),
        ("updated", 29),
    ]
    stored_df = dw.read_calendar(spark, **target, version="2")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(july)[
        :2
    ] + collect_sorted_rows(summer)
    assert [f.metadata for f in stored_df.schema] == [
        f.metadata for f in dw.CALENDAR_SCHEMA
    ]
    assert dw.describe_calendar(spark, **target).first().table_description == "Kept"
    assert dw.upgrade_calendar(summer, "2", **target).isEmpty()


def test_write_calendar_job_describes_both_stored_calendars(spark, sample_dir):
    metadata = (
        jobs.write_calendar(spark, sample_dir).toPandas().set_index("column_name")
    )
    bank, firm = (metadata[metadata.calendar_name == name] for name in ("bank", "firm"))
    assert list(bank.sort_values("ordinal").index) == dw.CALENDAR_SCHEMA.names
    assert set(bank.index[~bank.is_required]) == {"BD", "HolidayName"}
    assert set(bank.index[bank.is_unique]) == {"CalendarDate", "YYYYMMDD"}
    max_lengths = bank.max_length.dropna()
    non_null_counts = bank.filled_rows[bank.filled_rows != 73049]
    assert max_lengths.to_dict() == {"MonthName": 15, "DayName": 15, "HolidayName": 100}
    assert non_null_counts.to_dict() == {"BD": 50179, "HolidayName": 2226}
    assert firm.filled_rows["HolidayName"] > 2226
    assert (bank.description.nunique(), metadata.table_description.nunique()) == (29, 2)


def test_firm_calendar_with_too_long_holiday_name_is_not_published(spark, tmp_path):
    rule = (1 << 28, 19, "x" * 101, "fixed", 3, 3, None, None)
    metadata_df = jobs.write_calendar(
        spark, write_tables(tmp_path, holiday_rules=[rule])
    )
    assert collect_sorted_rows(metadata_df.groupBy("calendar_name").count()) == [
        ("bank", 29)
    ]


def test_retry_completes_partial_publish_once(spark, awkward_dir, tmp_path):
    with stopped_before_publishing("firm"):
        jobs.write_calendar(spark, awkward_dir, str(tmp_path))
    assert jobs.write_calendar(spark, awkward_dir, str(tmp_path)).count() == 2 * 29
    with pytest.raises(TargetExists):
        jobs.write_calendar(spark, awkward_dir, str(tmp_path))
