import json
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daywright.errors import DaywrightError, TableNotFound, TargetExists
from daywright.loads.merging import merge_months
from daywright.operators.skew import rebalance_partitions
from daywright.operators.updates import upsert
from daywright.sources.files import Folder
from daywright.sources.tables import FolderTable
from daywright.sources.workspace import new_run_folder
from tests.compare import collect_sorted_rows
from tests.stops import dead_from_call, fail_first_attempt


@pytest.fixture
def rows(spark):
    def make_df(*values):
        records_json = json.dumps(
            [{"YYYYMM": month, "id": row_id} for month, row_id in values]
        )
        records_col = F.from_json(
            F.lit(records_json), "array<struct<YYYYMM: int, id: int>>"
        )
        return spark.range(1, numPartitions=1).select(F.inline(records_col))

    return make_df


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "a table"), partition_by="YYYYMM")


def test_reading_missing_table_raises_table_not_found(table):
    assert not table.exists()
    with pytest.raises(TableNotFound):
        table.read()


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_table_is_readable_by_standard_parquet_readers(spark, table, rows, tmp_path):
    table.replace(rows((1, 1)), {"state": "old"})
    table.replace(rows((2, 2), (3, 3)), {"state": "new"})
    table.append(rows((2, 4)))
    table.replace_partitions(rows(), emptied=[3])
    assert collect_sorted_rows(spark.read.parquet(str(table))) == [(2, 2), (4, 2)]
    assert sorted(pq.read_table(tmp_path / "a table")["id"].to_pylist()) == [2, 4]
    assert table.properties() == {"state": "new"}


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((1, 1), (-2, 2), (None, 3)))
    unaffected_files = table.read([1]).inputFiles()
    merge_months(
        table, rows((None, 4), (-2, 2)), lambda old, new: upsert(old, new, ["id"])
    )
    assert collect_sorted_rows(table.read()) == [(-2, 2), (1, 1), (None, 3), (None, 4)]
    assert table.read([1]).inputFiles() == unaffected_files


def test_replace_backs_up_plain_parquet_table(spark, rows, tmp_path):
    rows((1, 1)).write.parquet(f"{tmp_path}/old")
    FolderTable(spark, f"{tmp_path}/old").replace(rows((2, 2)))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/old")) == [(2, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/_old.work/replaced-*")
    ) == [(1, 1)]


@pytest.mark.parametrize(
    ("change", "after"),
    [
        ("replace", [(1, 7), (3, 8)]),
        ("replace_partitions", [(1, 7), (2, 2), (3, 8)]),
        ("append", [(1, 1), (1, 7), (2, 2), (3, 8)]),
    ],
)
def test_crash_at_any_file_move_leaves_old_or_new_rows(table, rows, change, after):
    before = [(1, 1), (2, 2)]
    for crash_index in count():
        table.replace(rows(*before))
        with dead_from_call(Folder, "move", crash_index) as failed_calls:
            getattr(table, change)(rows((1, 7), (3, 8)))
        actual = collect_sorted_rows(
            (table if change == "replace" else table.recover()).read()
        )
        assert actual == after or (failed_calls and actual == before)
        if not failed_calls:
            break


def test_replace_rejects_directory_with_unrelated_subdirectories(spark, rows, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(TargetExists, match="other folders"):
        FolderTable(spark, str(tmp_path)).replace(rows((1, 1)))
    assert (tmp_path / "reports").exists()


def test_incremental_writes_reject_plain_parquet_table(spark, rows, tmp_path):
    rows((1, 1)).write.parquet(f"{tmp_path}/old")
    table = FolderTable(spark, f"{tmp_path}/old", partition_by="YYYYMM")
    for write_fn in (table.append, table.replace_partitions):
        with pytest.raises(TargetExists):
            write_fn(rows((2, 2)))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_retried_task_writes_rows_exactly_once(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(fail_first_attempt(spark.range(50_000)))
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(50_000)]


def test_replace_partitions_can_truncate_partition(table, rows):
    table.replace(rows((1, 1), (2, 2), (3, 3)))
    table.replace_partitions(rows((2, 1)), emptied=[1])
    assert collect_sorted_rows(table.read()) == [(2, 1), (3, 3)]


def test_append_returns_written_partitions(table, rows):
    assert table.append(rows((-1, 1), (None, 2))) == {-1, None}
    assert collect_sorted_rows(table.read([None, 5])) == [(None, 2)]
    assert table.read([5]).isEmpty()


def test_failed_write_preserves_table_and_cleans_up_staging(table, rows, tmp_path):
    table.replace(rows((1, 1)))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            rows((2, 2)).withColumn("id", F.raise_error("made to fail").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert not list(tmp_path.glob("_*.work/*"))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rebalance_splits_skewed_partition_across_tasks(spark, setting, adaptive):
    setting("spark.sql.adaptive.enabled", adaptive)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    setting("spark.sql.shuffle.partitions", "128")
    month = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 60)
    df = rebalance_partitions(
        spark.range(0, 90_000, numPartitions=16).withColumn("month", month), "month"
    )
    task_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(task_ids) == 90_000 and task_ids.value_counts().max() < 90_000 / 6


def test_run_folders_are_unique_and_under_session_checkpoint_dir(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_run_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DaywrightError, match="spark.checkpoint.dir"):
        new_run_folder(SimpleNamespace(sparkContext=context, conf={}), "job")
