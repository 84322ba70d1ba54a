import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daywright import check_constraints, update_from
from daywright.errors import ConstraintViolation
from daywright.operators import skew
from daywright.operators.chains import resolve_chains
from daywright.operators.counting import count_distinct_ids, build_histogram, quantile
from daywright.operators.skew import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    measure_table_size,
    replicated_join,
)
from daywright.operators.updates import get_latest_rows, upsert
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")


@pytest.mark.usefixtures("either_join")
def test_update_from_applies_null_values_and_preserves_unmatched_rows(table):
    target = table((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d"))
    source = table((1, "x"), (2, None), (9, "z"), (None, "n"), (None, "m"))
    assert collect_sorted_rows(
        update_from(target, source, "k", ["v"], matched_col="hit")
    ) == [
        (1, "x", True),
        (1, "x", True),
        (2, None, True),
        (3, "c", False),
        (None, "d", False),
    ]


@pytest.mark.usefixtures("either_join")
def test_update_from_matches_int_and_bigint_keys(spark, table):
    source = spark.createDataFrame([(1, "x")], "k bigint, v string")
    assert collect_sorted_rows(update_from(table((1, "a")), source, "k", ["v"])) == [
        (1, "x")
    ]


def test_update_from_rejects_duplicate_source_keys_and_unknown_columns(table):
    with pytest.raises(ConstraintViolation) as exc_info:
        update_from(table((1, "a")), table((7, "x"), (7, "x"), (7, "y")), "k", ["v"])
    assert exc_info.value.violations == {"unique k": 2}
    with pytest.raises(ValueError, match="no columns"):
        update_from(table((1, "a")).drop("v"), table((1, "x")), "k", ["v"])


def test_upsert_matches_null_keys(table):
    merged = upsert(
        table((1, "a"), (2, "b"), (None, "c")), table((2, "x"), (None, "y")), ["k"]
    )
    assert collect_sorted_rows(merged) == [(1, "a"), (2, "x"), (None, "y")]


def test_get_latest_rows_keeps_latest_row_with_null_values(spark):
    versions = [(1, 5, 1, 7), (1, 5, 2, None), (1, 4, 3, 8)]
    df = spark.createDataFrame(versions, ["k", "a", "b", "v"])
    assert collect_sorted_rows(get_latest_rows(df, ["k"], ["a", "b"])) == [
        (1, 5, 2, None)
    ]


def test_check_constraints_counts_violating_rows(table):
    df = table((1, "🗓🗓🗓"), (1, "ab  "), (1, None), (2, ""), (None, "a"), (None, "a"))
    constraints = {
        "not_null": ["v"],
        "unique": ["k", "v", ("k", "v")],
        "max_length": {"v": 3},
    }
    assert collect_sorted_rows(check_constraints(df, **constraints)) == [
        ("max_length", "v", 1),
        ("not_null", "v", 1),
        ("unique", "k", 3),
        ("unique", "k,v", 1),
        ("unique", "v", 1),
    ]
    assert [
        row.violations for row in check_constraints(table(), **constraints).collect()
    ] == [0] * 5


def test_count_distinct_ids_is_exact(spark):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), 2**40]
    df = spark.createDataFrame([(n % 2, n) for n in ids * 2], "parity int, id bigint")
    expected = sorted(Counter(n % 2 for n in ids).items())
    assert (
        collect_sorted_rows(count_distinct_ids(df, "id", ["parity"], "ids")) == expected
    )


def test_quantiles_are_discrete_and_ignore_nulls(spark):
    rows = [(1, value) for value in (10, 20, 20, 40, None, None, None)] + [(2, None)]
    histogram = build_histogram(spark.createDataFrame(rows, "k int, v int"), "v", ["k"])
    quantiles = histogram.groupBy("k").agg(
        *(quantile("v", p).alias(f"q{p}") for p in (0, 1))
    )
    assert collect_sorted_rows(quantiles) == [(1, 10, 40), (2, None, None)]
    assert histogram.agg(quantile("v", 0.75), quantile("v", 0.76)).first() == (20, 40)


def test_measure_table_size_counts_string_bytes(table):
    assert measure_table_size(table((1, "é" * 50), (2, None))) == (2, 2 * 24 + 100)
    assert measure_table_size(table()) == (0, 0)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", [7, -7, None], ids=["known", "unknown", "null"])
@pytest.mark.parametrize("budget", [0, 200_000], ids=["sorted", "hashed"])
def test_shuffle_lookup_join_spreads_hot_key_across_partitions(
    spark, setting, hot_key, budget
):
    setting(BROADCAST_BYTES_SETTING, str(budget))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("k")
    facts = spark.range(0, 90_000, numPartitions=64).select(key)
    lookup = spark.range(60_000).select(
        F.col("id").alias("k"), (F.col("id") * 2).alias("v")
    )
    joined = lookup_join(facts, lookup, ["k"])
    assert ("SortMergeJoin" in get_physical_plan(joined)) == (budget == 0)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "k", "left")
    )
    partition_sizes = Counter(
        joined.select("v", F.spark_partition_id()).toArrow().column(1).to_pylist()
    )
    assert max(partition_sizes.values()) < 90_000 / 8


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_shuffles_hot_row_too_large_to_broadcast(
    spark, setting, monkeypatch, table
):
    monkeypatch.setattr(skew, "_HOTTEST_ROW_BYTES", 200)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = spark.range(0, 4000, numPartitions=8).select((F.col("id") % 2).alias("k"))
    joined = lookup_join(facts, table((0, "narrow"), (1, "wide" * 100)), ["k"])
    width_partition_pairs = set(
        collect_sorted_rows(joined.select(F.length("v"), F.spark_partition_id()))
    )
    partition_counts = Counter(width for width, _ in width_partition_pairs)
    assert (
        partition_counts.keys() == {6, 400}
        and partition_counts[6] > partition_counts[400] == 1
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_replicated_join_spreads_single_key_across_partitions(spark, setting, table):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "64")
    joined = replicated_join(
        spark.range(999).withColumn("k", F.lit(1)), table((1, "a")), ["k"], 9
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined.select("v", F.spark_partition_id()))
    )
    assert partition_sizes.total() == 999 and {
        value for value, _ in partition_sizes
    } == {"a"}
    # Two of the four salts hash to the same partition.
    assert len(partition_sizes) == 3


def reference_resolve_chains(tasks):
    """Resolve each task's dependency chain by traversing its predecessors in plain Python."""
    tasks_by_id = {task: fields for task, *fields in tasks}
    for task in tasks_by_id:
        path = [task]
        while tasks_by_id[path[-1]][0] in tasks_by_id and len(path) <= len(tasks_by_id):
            path.append(tasks_by_id[path[-1]][0])
        if len(path) > len(tasks_by_id):
            yield task, None, None, None
            continue
        finish = 0
        for _, ready, duration in map(tasks_by_id.get, reversed(path)):
            finish = None if None in (finish, ready) else max(finish, ready) + duration
        yield task, path[-1], len(path) - 1, finish


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "budget", [2**26, 12_000, 0], ids=["broadcast", "switching", "shuffle"]
)
def test_resolve_chains_matches_reference_implementation(spark, setting, budget):
    setting(BROADCAST_BYTES_SETTING, str(budget))
    rng = random.Random(0)
    predecessors = {n: n - 1 for n in range(70)} | {
        n: 100 + (n + 1) % 16 for n in range(100, 116)
    }
    predecessors |= {
        n: rng.choice([None, n, 0, rng.randrange(300)]) for n in range(116, 300)
    }
    tasks = [
        (
            n,
            predecessor,
            None if n % 61 == 60 else rng.randrange(200),
            rng.randint(1, 5),
        )
        for n, predecessor in predecessors.items()
    ]
    df = spark.createDataFrame(
        tasks, "task bigint, waits_for bigint, ready int, duration int"
    )
    assert collect_sorted_rows(resolve_chains(df)) == list(
        reference_resolve_chains(tasks)
    )


def test_split_heavy_keys_separates_skewed_and_null_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id < 30_000, -1).when(row_id < 39_990, row_id % 1000)
    skewed, non_skewed = skew.split_heavy_keys(
        spark.range(40_000).select(key.alias("k")), "k", 8
    )
    assert collect_sorted_rows(skewed.groupBy("k").count()) == [
        (-1, 30_000),
        (None, 10),
    ]
    assert collect_sorted_rows(non_skewed.agg(F.count("*"), F.min("k"))) == [(9990, 0)]
