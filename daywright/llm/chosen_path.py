"""Chosen Path trees over MinHash tokens (Christiani, Pagh and Sivertsen, 2018).

Every document starts at the root of each tree. A node's hash selects one or two of the 128 token
positions, and its documents are routed to child nodes by their tokens at those positions. The
probability that two documents share a token equals their Jaccard similarity, so similar documents
tend to stay together on at least one path.

Trees are built breadth-first. Each level only aggregates counts by node and joins them back, so no
task has to hold a large node in memory.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.llm.shingles import SKETCH_COLUMNS, NUM_PERMUTATIONS, max_sketch_distance
from daywright.llm.support.frames import checkpoint, join_lookup, save

_MAX_DEPTH = 24
# Expected number of a node's children that retain a pair at the similarity threshold.
_EXPECTED_SURVIVING_CHILDREN = 1.125
# Fraction of the similarity threshold at which a member counts as similar to its node's pivot.
_PIVOT_SIMILARITY_THRESHOLD = 0.8
# Per-document columns. ``n_shared`` is an upper bound on the overlap with any other document.
MEMBER_COLUMNS = ["doc_id", "n_shingles", "n_shared", *SKETCH_COLUMNS]


def required_tree_count(similarity: float, recall: float) -> int:
    """Return the tree count needed to reach ``recall`` at ``similarity``, for any leaf depth."""
    fanout = _EXPECTED_SURVIVING_CHILDREN / similarity
    p_survival = 1.0
    for _ in range(_MAX_DEPTH):
        p_per_child = similarity * p_survival
        p_survival = 1 - (1 - p_per_child) ** int(fanout) * (
            1 - fanout % 1 * p_per_child
        )
    return (
        1
        if p_survival == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - p_survival))
    )


def _expand_frontier(frontier: DataFrame, similarity: float) -> DataFrame:
    """Expand each document's open ``nodes`` into one row per child node it is routed to."""
    rounding_offset = F.pmod("node", F.lit(1024)) / 1024
    last_branch = (
        F.floor(_EXPECTED_SURVIVING_CHILDREN / similarity + rounding_offset) - 1
    )
    branch_hash = F.xxhash64("node", "branch")
    token = F.col("tokens")[F.pmod(branch_hash, F.lit(NUM_PERMUTATIONS)).cast("int")]
    return (
        frontier.select(*MEMBER_COLUMNS, "tokens", F.inline("nodes"))
        .withColumn("branch", F.explode(F.sequence(F.lit(0), last_branch)))
        .select(
            F.xxhash64(branch_hash, token).alias("node"),
            "tree",
            "alike",
            *MEMBER_COLUMNS,
        )
    )


def _summarize_nodes(members: DataFrame, leaf_size: int) -> DataFrame:
    """Aggregate non-singleton nodes. The pivot is the member with the fewest unshared shingles."""
    n_unshared = F.col("n_shingles") - F.col("n_shared")
    pivot_rank = F.shiftleft(n_unshared, 32) + F.hash("doc_id")
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        (F.count_if(~F.col("alike")) > leaf_size).alias("open"),
        F.min("n_shingles").alias("smallest"),
        F.min_by("doc_id", pivot_rank).alias("pivot"),
        *(F.min_by(name, pivot_rank).alias(f"pivot_{name}") for name in SKETCH_COLUMNS),
    )
    return nodes.filter("size > 1")


def _sketch_distance_to_pivot() -> Column:
    diff_bits = [
        F.col(name).bitwiseXOR(F.col(f"pivot_{name}")) for name in SKETCH_COLUMNS
    ]
    return sum(
        F.bit_count(left.bitwiseOR(right))
        for left, right in zip(diff_bits, diff_bits[2:])
    )


def assign_leaves(
    signatures: DataFrame, threshold_pct: int, recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Assign documents to leaves and return one row per leaf member.

    ``signatures`` must have ``MEMBER_COLUMNS`` and ``tokens``. The result has ``node``, ``tree``,
    ``size``, ``pivot`` and ``MEMBER_COLUMNS``.

    A document is pruned from a node if it is the only member, or shares too few shingles to reach
    the threshold even with the node's smallest set. A node becomes a leaf once at most
    ``leaf_size`` of its members are dissimilar to its parent's pivot, because further branching
    would only replicate a cluster of near-duplicates. Leaf size is therefore unbounded.
    """

    def make_root(tree: Column) -> Column:
        node = F.xxhash64(F.lit(seed), tree)
        return F.struct(
            node.alias("node"), tree.alias("tree"), F.lit(False).alias("alike")
        )

    similarity = threshold_pct / 100
    n_shared = F.col("n_shared")
    roots = F.array(
        *(
            make_root(F.lit(tree))
            for tree in range(required_tree_count(similarity, recall))
        )
    )
    frontier = signatures.select(*MEMBER_COLUMNS, "tokens", roots.alias("nodes"))
    levels = []
    near_pivot = _sketch_distance_to_pivot() <= max_sketch_distance(
        _PIVOT_SIMILARITY_THRESHOLD * similarity, 0.5
    )
    can_match = 100 * n_shared >= threshold_pct * (
        F.col("n_shingles") + F.col("smallest") - n_shared
    )
    output_columns = ["node", "tree", "size", "pivot", *MEMBER_COLUMNS]
    for depth in range(1, _MAX_DEPTH + 1):
        members = _expand_frontier(frontier, similarity)
        nodes = save(_summarize_nodes(members, leaf_size), "tree-nodes")
        candidates = join_lookup(members, nodes, "node").filter(can_match)
        level = checkpoint(
            candidates.select(*output_columns, "open", near_pivot.alias("alike")),
            "tree-level",
        )
        if depth == _MAX_DEPTH or nodes.df.filter("open").isEmpty():
            levels.append(level)
            break
        levels.append(level.filter("NOT open"))
        open_nodes = F.collect_set(F.struct("node", "tree", "alike")).alias("nodes")
        active_docs = level.filter("open").groupBy("doc_id").agg(open_nodes)
        frontier = checkpoint(
            frontier.drop("nodes").join(active_docs, "doc_id"), "tree-frontier"
        )
    return reduce(DataFrame.union, levels).select(output_columns)
