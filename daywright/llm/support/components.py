"""Connected components of a graph of any size.

A component is identified by its smallest node. An assignment table maps every other node's
``doc_id`` to its ``component``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.llm.support.frames import MaterializedTable, join_lookup, save
from daywright.llm.support.workers import prepare_workers

LINKS_PER_TASK = 500_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node reachable from each."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def relabel(
    df: DataFrame, column: str, assignments: MaterializedTable, out: str | None = None
) -> DataFrame:
    """Map each node in ``column`` to its component, writing to ``out`` (default: ``column``)."""
    lookup = assignments._replace(df=assignments.df.toDF(column, "_component"))
    joined_df = join_lookup(df, lookup, column)
    return joined_df.withColumn(out or column, F.coalesce("_component", column)).drop(
        "_component"
    )


def merge_components(
    assignments: MaterializedTable, merges: MaterializedTable
) -> MaterializedTable:
    """Return ``assignments`` updated with the component-to-component mapping in ``merges``."""
    if not merges.rows:
        return assignments
    return save(
        merges.df.unionByName(relabel(assignments.df, "component", merges)), "classes"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes, roots = find_component_roots(
            *(column.to_numpy() for column in pa.concat_batches(batches))
        )
        yield pa.record_batch([nodes, roots], ["doc_id", "component"]).filter(
            nodes != roots
        )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> MaterializedTable:
    """Compute component assignments for an edge list with two ``bigint`` columns.

    Each node points to its smallest neighbour, pointer jumping flattens the resulting trees, and
    the edges between trees form a contracted graph. Two contractions at least halve the node count.
    High-degree nodes cause no skew, since minima are aggregated before the shuffle and lookups are
    salted. Once the graph has at most ``edges_per_task`` edges, it is solved in a single task.
    """
    endpoints = [F.col(name) for name in edges_df.columns]
    oriented_df = edges_df.select(
        F.greatest(*endpoints).alias("doc_id"), F.least(*endpoints).alias("component")
    )
    graph = save(oriented_df.filter("doc_id != component").distinct(), "links")
    if not graph.rows:
        return graph
    if graph.rows <= edges_per_task:
        prepare_workers(edges_df.sparkSession)
        return save(
            graph.df.coalesce(1).mapInArrow(_compute_local_components, graph.df.schema),
            "classes",
        )

    trees = save(
        graph.df.groupBy("doc_id").agg(F.min("component").alias("component")), "trees"
    )
    while True:
        grandparents_df = relabel(trees.df, "component", trees, out="further")
        if grandparents_df.filter("further != component").isEmpty():
            break
        trees = save(
            grandparents_df.select("doc_id", F.col("further").alias("component")),
            "trees",
        )
    contracted_df = relabel(relabel(graph.df, "doc_id", trees), "component", trees)
    return merge_components(trees, connected_components(contracted_df, edges_per_task))
