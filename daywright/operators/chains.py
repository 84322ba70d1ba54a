"""Compute finish times for task dependency chains of any depth using pointer jumping.

Each task stores a summary of the chain segment resolved so far and a pointer to that segment's
parent task. Each hop merges in the parent's segment, so segments at least double in every pass and
a chain of length n takes about log2(n) passes. A chain is never collected onto a single node.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.operators.skew import fits_broadcast, lookup_join
from daywright.sources.workspace import materialize, new_run_folder

# Segment fields: parent task, topmost task, edge count, total duration, finish time ignoring
# upstream delays, and whether all upstream tasks that have a dependency have been merged in.
_SEGMENT_COLUMNS = ("above", "top", "depth", "work", "finish", "complete")
_SEGMENT_ROW_BYTES = 8 * (len(_SEGMENT_COLUMNS) + 2)

# When the segments fit in a broadcast, additional hops reuse it at almost no cost.
_HOPS_PER_BROADCAST = 7


def _init_segments(tasks: DataFrame) -> DataFrame:
    duration = F.col("duration").cast("bigint")
    return tasks.select(
        "task",
        F.col("waits_for").alias("above"),
        F.col("task").alias("top"),
        F.lit(0).cast("bigint").alias("depth"),
        duration.alias("work"),
        (F.col("ready") + duration).alias("finish"),
        F.lit(False).alias("complete"),
    )


def _as_parent_segments(segments: DataFrame) -> DataFrame:
    parent_cols = (F.col(name).alias(f"upper_{name}") for name in _SEGMENT_COLUMNS)
    return segments.select(F.col("task").alias("above"), *parent_cols)


def _merged_segment_columns() -> list[Column]:
    """Return columns that merge a segment with its parent, or mark it complete if none matched."""
    child = {name: F.col(name) for name in _SEGMENT_COLUMNS}
    parent = {name: F.col(f"upper_{name}") for name in _SEGMENT_COLUMNS}
    delayed_finish = parent["finish"] + child["work"]
    finish = F.when(delayed_finish > child["finish"], delayed_finish).when(
        delayed_finish.isNotNull(), child["finish"]
    )
    merged = parent | {
        "depth": child["depth"] + 1 + parent["depth"],
        "work": child["work"] + parent["work"],
        "finish": finish,
        # Reference the child's flag so every hop needs the same columns and shares one broadcast.
        "complete": child["complete"] | parent["complete"],
    }
    unmatched = child | {"complete": F.lit(True)}
    has_parent = parent["top"].isNotNull()
    return [
        F.when(has_parent, merged[name]).otherwise(unmatched[name]).alias(name)
        for name in _SEGMENT_COLUMNS
    ]


def _extend_segments(
    segments: DataFrame, parents: DataFrame, max_parent_rows: int, hops: int = 1
) -> DataFrame:
    """Extend segments by ``hops`` joins to ``parents``, which has at most ``max_parent_rows`` rows."""
    merged_cols = _merged_segment_columns()
    size_bytes = max_parent_rows * _SEGMENT_ROW_BYTES
    for _ in range(hops):
        segments = lookup_join(segments, parents, ["above"], size_bytes).select(
            "task", *merged_cols
        )
    return segments


def _resolve_segments(
    pending: DataFrame, row_count: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Extend ``row_count`` segments and return the complete ones and those blocked by a cycle."""
    spark = pending.sparkSession
    is_complete = F.col("complete")
    pending_count = row_count
    completed: list[DataFrame] = []
    for iteration in count():
        parents = _as_parent_segments(reduce(DataFrame.unionByName, completed, pending))
        if fits_broadcast(spark, row_count * _SEGMENT_ROW_BYTES):
            extended = _extend_segments(
                pending, parents, row_count, _HOPS_PER_BROADCAST
            )
        elif fits_broadcast(spark, pending_count * _SEGMENT_ROW_BYTES):
            # Every hop targets the parent of some pending segment, so only those rows are needed.
            referenced_parents = parents.join(
                F.broadcast(pending.select("above")), "above", "left_semi"
            )
            extended = _extend_segments(
                pending, referenced_parents, pending_count, _HOPS_PER_BROADCAST
            )
        else:
            extended = _extend_segments(pending, parents, row_count)
        segments = materialize(
            extended, f"{folder}/pass-{iteration}", partition_by="complete"
        )
        completed.append(segments.filter(is_complete))
        pending = segments.filter(~is_complete)
        completed_count, pending_count = segments.agg(
            F.count_if(is_complete), F.count_if(~is_complete)
        ).first()
        # The pending task nearest to a root completes in every pass, so only cycles can stall.
        if not completed_count or not pending_count:
            return reduce(DataFrame.unionByName, completed), pending


def resolve_chains(tasks: DataFrame) -> DataFrame:
    """Return the ``root``, ``depth`` and ``finish`` of every task.

    ``tasks`` has a unique ``task``, its parent task ``waits_for``, and the integers ``ready`` and
    ``duration``. A root has a null or unknown parent. A task finishes ``duration`` after the later
    of ``ready`` and its parent's finish; if either is null, so is its own finish. Tasks in or
    downstream of a cycle get null in all three columns.

    Every pass is written to the session's checkpoint folder, so losing an executor recomputes only
    one pass.
    """
    folder = new_run_folder(tasks.sparkSession, "chains")
    segments = materialize(_init_segments(tasks), f"{folder}/tasks")
    independent = segments.filter(F.isnull("above"))
    dependent = segments.filter(F.isnotnull("above"))
    # Most tasks have no dependency. Exclude them from the passes and join them once at the end.
    total_count, dependent_count = segments.agg(F.count("*"), F.count("above")).first()
    completed, blocked_by_cycle = _resolve_segments(dependent, dependent_count, folder)
    resolved = _extend_segments(
        completed, _as_parent_segments(independent), total_count - dependent_count
    )
    return (
        independent.unionByName(resolved)
        .select("task", F.col("top").alias("root"), "depth", "finish")
        .unionByName(blocked_by_cycle.select("task"), allowMissingColumns=True)
    )
