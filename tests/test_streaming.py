"""Tests that streams match a single batch run despite incremental input, restarts and replays."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

import daywright as dw
from daywright.plans.catalog import get_reference_sql
from daywright.plans.streams import jobs
from daywright.sources.inputs import BATCH_BYTES_SETTING, read_stream, read_table
from daywright.streaming import branches, events
from daywright.streaming.sinks import StreamTarget
from tests.awkward import write_table
from tests.compare import assert_matches_sql, rows_moved, collect_sorted_rows
from tests.stops import stopped_before_publishing

PARTS = 3


def write_input_part(data_dir, rows_by_table, tables, part):
    for name in tables:
        shuffled = random.Random(name).sample(
            rows_by_table[name], len(rows_by_table[name])
        )
        write_table(data_dir, name, shuffled[part::PARTS], part=f"part-{part}")


def delete_last_commit(target):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = target / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job", "tables", "last_table"),
    [
        (jobs.stream_attach_calendar, ["events"], None),
        (jobs.stream_business_day_routing, ["payments"], None),
        (jobs.stream_business_date_totals, ["payments"], "totals"),
        (jobs.stream_account_month_activity, ["payments"], "activity"),
        (jobs.stream_fix_window_match, ["payments", "payment_fixes"], "matches"),
        (jobs.stream_branch_calendar_upsert, ["branch_days"], "months"),
    ],
)
def test_stream_matches_reference_sql_after_restarts_and_replays(
    spark, awkward_rows, awkward_dir, tmp_path, job, tables, last_table
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_input_part(source, awkward_rows, tables, 0)
    job(spark, str(source), str(target))
    delete_last_commit(target)

    write_input_part(source, awkward_rows, tables, 1)
    job(spark, str(source), str(target))

    write_input_part(source, awkward_rows, tables, 2)
    if last_table:
        with stopped_before_publishing(last_table):
            job(spark, str(source), str(target))
    assert_matches_sql(
        job(spark, str(source), str(target)), get_reference_sql(job), awkward_dir
    )


def test_late_arriving_new_payment_is_not_dropped(spark, tmp_path):
    for payment_id, year in enumerate((2025, 2020)):
        timestamp = datetime(year, 6, 2)
        write_table(
            tmp_path,
            "payments",
            [(payment_id, 1, None, timestamp, timestamp)],
            str(year),
        )
        routed_df = jobs.stream_business_day_routing(
            spark, str(tmp_path), f"{tmp_path}/target"
        )
    assert collect_sorted_rows(routed_df.select("payment_id")) == [(0,), (1,)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_account_month_activity,
        jobs.stream_branch_calendar_upsert,
        jobs.stream_fix_window_match,
    ],
)
def test_rows_written_and_shuffled_per_batch_stay_bounded(spark, tmp_path, job):
    batch_metrics = []
    for part in range(10):
        # Every file covers the same months but uses a different account and branch.
        days = [
            (100 * part + n, datetime(2024, 1, 1) + timedelta(n)) for n in range(60)
        ]
        rows_by_table = {
            "payments": [(n, part, None, day, day) for n, day in days],
            "payment_fixes": [(n, n, day, False) for n, day in days],
            "branch_days": [(n, part, f"{day:%Y%m%d}", "0", "0") for n, day in days],
        }
        for name, rows in rows_by_table.items():
            write_table(tmp_path, name, rows, f"part-{part}")
        with rows_moved(spark) as metrics:
            job(spark, str(tmp_path), f"{tmp_path}/target")
        batch_metrics.append(metrics)
    assert all(
        0 < batch_metrics[-1][key] <= 2 * batch_metrics[0][key]
        for key in ("written", "shuffled")
    )


def test_routing_partitions_by_route_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.stream_business_day_routing(spark, awkward_dir, str(tmp_path))
    partitions = {path.name for path in (tmp_path / "rows").glob("route=*")}
    assert partitions == {"route=now", "route=hold", "route=reject"}
    assert spark.conf.getAll == original_conf


def test_malformed_rows_are_quarantined_and_not_upserted(spark, setting, tmp_path):
    setting(BATCH_BYTES_SETTING, "1")
    rows = [
        (5, 1, "2024-01-02", "0", "0", None, None),
        (4, 1, "2024-01-02", "0", "1", None, None),
        (6, 1, "2024-01-02", "perhaps", "1", None, None),
    ]
    for part, row in enumerate(rows):
        write_table(tmp_path, "branch_days", [row], part=f"part-{part}")
    months_df = jobs.stream_branch_calendar_upsert(
        spark, str(tmp_path), f"{tmp_path}/target"
    )
    assert collect_sorted_rows(months_df.select("known_days", "holidays", "BDM")) == [
        (1, 0, 1)
    ]
    target = StreamTarget(spark, f"{tmp_path}/target")
    assert collect_sorted_rows(branches.branch_days(target).select("row_id")) == [(5,)]
    quarantine_df = target.table("quarantine").read()
    assert collect_sorted_rows(quarantine_df.select("row_id", "reason")) == [
        (6, "bad_weekend_flag")
    ]


def test_query_with_trigger_interval_stays_active(spark, cal, awkward_rows, tmp_path):
    target = StreamTarget(spark, f"{tmp_path}/target", interval="100 milliseconds")
    write_input_part(tmp_path, awkward_rows, ["events"], 0)
    query = events.start_enrichment(
        read_stream(spark, str(tmp_path), "events"), cal, target
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        events.enriched_events(target).count() == len(awkward_rows["events"]) // PARTS
    )


def test_operators_return_same_rows_in_batch_and_streaming(
    spark, cal, awkward_dir, tmp_path
):
    def enrich(df):
        return (
            df.transform(dw.with_date_keys, "ts")
            .transform(dw.filter_business_days, "YYYYMMDD", cal, keep=False)
            .transform(dw.roll_to_business_day, "ts", cal, ["preceding"])
            .transform(dw.filter_business_days, "preceding_on", cal)
            .transform(dw.add_business_days, "ts", -3, cal)
            .transform(dw.with_business_days_between, "ts", "due_on", cal)
        )

    batch_df = enrich(read_table(spark, awkward_dir, "events"))
    target = StreamTarget(spark, str(tmp_path))
    target.append(enrich(read_stream(spark, awkward_dir, "events"))).awaitTermination()
    assert (
        collect_sorted_rows(target.appended(batch_df.schema.toDDL()))
        == collect_sorted_rows(batch_df)
        != []
    )


def test_read_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stream(spark, str(tmp_path), "events")
