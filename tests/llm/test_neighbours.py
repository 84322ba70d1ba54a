import numpy as np
import pytest

from daywright.llm import jobs
from daywright.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from daywright.llm.neighbours import build_index, search
from tests.compare import collect_sorted_rows
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, buckets string"


def compute_recall(neighbours, matrix, query_ids, k):
    """Return recall@k against exact search, asserting the scores, their order and the row count."""
    neighbours, hits = collect_sorted_rows(neighbours), 0
    assert [row[:2] for row in neighbours] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = map(list, zip(*neighbours[i * k : i * k + k]))
        exact_scores = matrix @ matrix[query_id]
        exact_scores[query_id] = -np.inf
        assert (
            scores == pytest.approx(exact_scores[ids], abs=1e-12)
            and scores == sorted(scores)[::-1]
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(neighbours)


def test_fast_transform_matches_hadamard_matrix_and_rotations_are_orthogonal():
    h2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert np.allclose(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))
    rotated = CrossPolytopeHash.sized_for(13, 1, 1, seed=0).rotate(np.eye(16), 0, 0)
    assert np.allclose(rotated @ rotated.T, np.eye(16))


def test_multi_probe_expands_from_one_bucket_to_all_buckets():
    lsh = CrossPolytopeHash.sized_for(4, 300, tables=2, seed=0)
    assert (lsh.axes, lsh.buckets_per_table) == ((4, 4, 2), 256)
    vector = np.random.default_rng(0).normal(size=(1, 4))
    probed = [set(lsh.buckets(vector, probes)[0]) for probes in (1, 5, 40, 256)]
    assert [len(buckets) for buckets in probed] == [2, 10, 80, 512]
    assert probed[0] < probed[1] < probed[2] < probed[3] == set(range(512))


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 24)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (3000, 24)
    )
    matrix *= rng.uniform(0.7, 1.4, (3000, 1))
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors, bucket_size=8)
    result = search(index, vectors.filter("vec_id % 10 = 0"), k=10, sampled_queries=100)
    assert (
        result.recall >= 0.97 and result.probes < index.hashing.buckets_per_table / 10
    )
    assert compute_recall(result.neighbours, matrix, range(0, 3000, 10), 10) >= 0.93


def test_skewed_bucket_is_tiled_and_ties_break_by_lowest_id(spark, no_broadcasts):
    vectors = table(spark, [(n, [0.1, 0.2, 0.3]) for n in range(200)], VECTOR_SCHEMA)
    neighbours = search(build_index(vectors), vectors, k=2, tile_rows=32).neighbours
    expected_ids = [
        [n for n in range(3) if n != query_id][:2] for query_id in range(200)
    ]
    assert [row[2] for row in collect_sorted_rows(neighbours)] == sum(expected_ids, [])


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.0, 1.0, 5.0]),
        (None, [1.0]),
    ]
    vectors = table(spark, rows + list(enumerate(invalid, start=10)), VECTOR_SCHEMA)
    assert collect_sorted_rows(search(build_index(vectors), vectors).neighbours) == [
        *[(1, 1, 3, 0), (1, 2, 2, -2)],
        *[(2, 1, 3, 0), (2, 2, 1, -2)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]


def test_search_returns_no_rows_for_empty_input_or_self_match(spark):
    single_df = table(spark, [(1, [1.0, 2.0, 3.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    for vectors, queries in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        neighbours = search(build_index(vectors), queries).neighbours
        assert (
            neighbours.columns == ["query_id", "rank", "vec_id", "score"]
            and neighbours.isEmpty()
        )


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(jobs.read_corpus_table(spark, sample_dir, "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    neighbours = jobs.nearest_neighbours(spark, sample_dir)
    assert compute_recall(neighbours, matrix, range(0, len(rows), 20), 20) >= 0.95
