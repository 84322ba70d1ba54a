"""Approximate nearest neighbour search by inner product, with cross-polytope LSH and exact reranking.

Each vector is hashed into one bucket per table, and the number of buckets grows with the corpus. A
query probes its nearest buckets and is scored exactly against the original vectors in them. The
probe count is calibrated: a sample of the queries is answered by brute force, and the search uses
the fewest probes that reach the target recall on that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.llm.cross_polytope import CrossPolytopeHash
from daywright.llm.support.arrays import Ragged, run_offsets, rebatch_by_group
from daywright.llm.support.frames import checkpoint, join_lookup, save, slice_count
from daywright.llm.support.workers import prepare_workers

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """Checkpointed ``vec_id``, ``embedding`` and ``buckets`` for each vector, and the hash function."""

    rows: DataFrame
    hashing: CrossPolytopeHash


class SearchResult(NamedTuple):
    """The neighbours found, the number of probes per table, and the recall on the sampled queries."""

    neighbours: DataFrame
    probes: int
    recall: float


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimension: int) -> "_Vectors":
        return cls(
            batch["vec_id"].to_numpy(), _to_padded_matrix(batch["embedding"], dimension)
        )


def _to_padded_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a double-precision matrix, zero-padded to ``dimension`` columns."""
    vectors = Ragged.from_arrow(embeddings)
    if vectors.lengths.max(initial=0) > dimension:
        raise ValueError("a query is longer than the vectors of the index")
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    @F.arrow_udf("array<long>")
    def nearest_buckets_udf(embeddings: pa.Array) -> pa.Array:
        buckets = hasher.buckets(
            _to_padded_matrix(embeddings, hasher.dimension), probes
        )
        return Ragged.from_matrix(buckets).to_arrow()

    return nearest_buckets_udf("embedding")


def _rerank(
    queries: _Vectors, candidates: _Vectors, k: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's top ``k`` matches, excluding itself, and their indices in ``candidates``.

    A matrix product selects a shortlist. Its scores are then recomputed by summing left to right,
    so that a pair gets the same score in every tile and identical vectors tie exactly.
    """
    approx_scores = queries.matrix @ candidates.matrix.T
    is_not_self = queries.ids[:, None] != candidates.ids
    approx_scores[~is_not_self] = -np.inf
    kth = max(approx_scores.shape[1] - k, 0)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(queries.matrix).sum(axis=1)
        * np.abs(candidates.matrix).max()
    )
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        is_not_self & (approx_scores >= cutoff[:, None])
    )

    scores = np.zeros(len(candidate_idx))
    for query_coords, candidate_coords in zip(
        queries.matrix.T.copy(), candidates.matrix.T.copy()
    ):
        scores += query_coords.take(query_idx) * candidate_coords.take(candidate_idx)
    order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [
        queries.ids[query_idx[top_k]],
        candidates.ids[candidate_idx[top_k]],
        scores[top_k],
    ]
    return (
        pa.record_batch(columns, ["query_id", "vec_id", "score"]),
        candidate_idx[top_k],
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` pairs per query. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= k).distinct()


def build_index(
    vectors: DataFrame, tables: int = 8, bucket_size: int = 256, seed: int = 0
) -> VectorIndex:
    """Index rows with an integer ``vec_id`` and an ``embedding`` in ``tables`` hash tables.

    A row is skipped if its id or vector is null, or if the vector is all zeros or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input gives an empty index.
    """
    prepare_workers(vectors.sparkSession)
    valid_vectors = _clean_vectors(vectors)
    n_vectors, max_dimension = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    hasher = CrossPolytopeHash.sized_for(
        max_dimension or 1, n_vectors // bucket_size, tables, seed
    )
    rows = checkpoint(valid_vectors.withColumn("buckets", _buckets(hasher, 1)), "index")
    return VectorIndex(rows, hasher)


def _calibrate_probes(
    index: VectorIndex, sample: _Vectors, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the lowest tested probe count that reaches ``target_recall``, and its measured recall."""
    hasher = index.hashing

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, candidate_idx = _rerank(
                sample, _Vectors.of(batch, hasher.dimension), k
            )
            yield pairs.append_column("buckets", batch["buckets"].take(candidate_idx))

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(
            brute_force_search, f"{_PAIR_SCHEMA}, buckets array<long>"
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return 1, 1.0
    total_buckets = hasher.tables * hasher.buckets_per_table
    query_idx = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())
    neighbour_buckets = (
        ground_truth["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ground_truth), -1)
    )
    probes = 1
    while True:
        probed_buckets = hasher.buckets(sample.matrix, probes)
        probe_keys = (
            np.arange(len(probed_buckets))[:, None] * total_buckets + probed_buckets
        )
        measured_recall = (
            np.isin(query_idx[:, None] * total_buckets + neighbour_buckets, probe_keys)
            .any(axis=1)
            .mean()
        )
        if measured_recall >= target_recall:
            return probes, float(measured_recall)
        probes = min(probes + 1 + probes // 4, hasher.buckets_per_table)


def _probe(
    index: VectorIndex, queries: DataFrame, probes: int, k: int, tile_rows: int
) -> DataFrame:
    """Score queries against vectors by bucket, splitting large buckets into a grid of bounded tiles."""
    dimension = index.hashing.dimension
    is_query = F.col("is_query")

    def rerank_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            offsets = run_offsets(batch["tile"].to_numpy())
            for tile in (batch[start:end] for start, end in zip(offsets, offsets[1:])):
                n_candidates = tile["is_query"].false_count
                if 0 < n_candidates < len(tile):
                    sides = (
                        _Vectors.of(side, dimension)
                        for side in (tile[n_candidates:], tile[:n_candidates])
                    )
                    yield _rerank(*sides, k)[0]

    hashed_queries = checkpoint(
        queries.withColumn("buckets", _buckets(index.hashing, probes)), "probes"
    )
    combined = index.rows.withColumn("is_query", F.lit(False)).union(
        hashed_queries.select("*", F.lit(True))
    )
    bucket_entries = combined.select(
        "vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket")
    )
    grid_sizes = bucket_entries.groupBy("bucket").agg(
        slice_count(F.count_if(is_query), tile_rows).alias("rows"),
        slice_count(F.count_if(~is_query), tile_rows).alias("columns"),
    )
    salt = F.pmod(
        F.xxhash64("vec_id"),
        F.when(is_query, F.col("rows")).otherwise(F.col("columns")),
    )
    n_replicas = F.when(is_query, F.col("columns")).otherwise(F.col("rows"))
    query_tile = F.when(is_query, F.xxhash64("bucket", salt, "other"))
    tiles = (
        join_lookup(
            bucket_entries,
            save(grid_sizes.filter("rows > 0 AND columns > 0"), "grids"),
            "bucket",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn("tile", query_tile.otherwise(F.xxhash64("bucket", "other", salt)))
        .select("tile", "is_query", "vec_id", "embedding")
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "is_query")
    return checkpoint(
        _top_k_per_query(partitioned.mapInArrow(rerank_tiles, _PAIR_SCHEMA), k),
        "neighbours",
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sampled_queries: int = 256,
    tile_rows: int = 1024,
) -> SearchResult:
    """Return the approximate top ``k`` indexed vectors by inner product for each query.

    ``queries`` are cleaned as in :func:`build_index`, and a query never matches its own id. Result
    rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``. Ties go
    to the smaller id. The probe count is calibrated on at most ``sampled_queries`` queries, against
    all vectors. Queries with fewer than ``k`` results are retried with more probes, up to a full
    scan. The result is empty if there are no queries or no indexed vectors.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall must lie in (0, 1]")
    queries = checkpoint(_clean_vectors(queries), "queries")
    sample_table = (
        queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sampled_queries).toArrow()
    )
    neighbours = _top_k_per_query(
        queries.sparkSession.createDataFrame([], _PAIR_SCHEMA), k
    )
    probes, measured_recall = 1, 1.0
    if len(sample_table) and not index.rows.isEmpty():
        sample = pa.concat_batches(sample_table.sort_by("vec_id").to_batches())
        probes, measured_recall = _calibrate_probes(
            index, _Vectors.of(sample, index.hashing.dimension), k, recall
        )
        neighbours = _probe_until_k_found(index, queries, probes, k, tile_rows)
    return SearchResult(
        neighbours.select("query_id", "rank", "vec_id", "score"),
        probes,
        measured_recall,
    )


def _probe_until_k_found(
    index: VectorIndex, queries: DataFrame, probes: int, k: int, tile_rows: int
) -> DataFrame:
    neighbours = _probe(index, queries, probes, k, tile_rows)
    completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        completed_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if probes >= index.hashing.buckets_per_table or incomplete_queries.isEmpty():
        return neighbours
    retry_neighbours = _probe_until_k_found(
        index, incomplete_queries, 8 * probes, k, tile_rows
    )
    return neighbours.join(completed_ids, "query_id", "left_semi").unionByName(
        retry_neighbours
    )
