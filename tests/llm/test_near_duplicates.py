import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from daywright.llm import shingles
from daywright.llm.chosen_path import required_tree_count
from daywright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, split_words
from tests.llm.test_support import reference_components
from tests.stops import fail_first_attempt


def plain_set(text):
    words = split_words(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_clusters(texts):
    shingle_sets = list(map(plain_set, texts))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_ids = reference_components(edges)
    roots = [component_ids.get(n, n) for n in range(len(shingle_sets))]
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)]


def make_shingle_text(prefix, start, end):
    """Build text whose shingles are those at offsets ``[start, end)`` of a numbered sequence."""
    return " ".join(f"{prefix}{n}" for n in range(start, end + 4))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_shingle_sets_and_exact_jaccard_matching():
    texts = [None, " \n", "a b", "A\tB", "b a", "a " * 9, "a " * 5, "a " * 4, "É", "é"]
    texts += [
        make_shingle_text("w", 0, 20_000),
        make_shingle_text("w", 0, 15_000),
        make_shingle_text("w", 5001, 20_000),
    ]
    shingle_sets = shingles.shingle_sets(pa.array(texts), 5)
    assert shingle_sets.lengths.tolist() == [len(plain_set(text)) for text in texts]
    assert shingles.find_similar_set_pairs(shingle_sets, 75).T.tolist() == [
        [2, 3],
        [5, 6],
        [10, 11],
    ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [
        make_shingle_text(f"t{n}x", 0, size) for n in range(100) for size in (30, 40)
    ]
    tokens = shingles.compute_minhash_tokens(
        shingles.shingle_sets(pa.array(texts), 5), seed=0
    )
    match_rates = np.mean(tokens[::2] == tokens[1::2], axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.75, abs=0.015)
        and match_rates.std() < 0.05
    )


def test_higher_recall_requires_more_trees():
    assert (
        required_tree_count(1, 0.999)
        == 1
        < required_tree_count(0.75, 0.9)
        < required_tree_count(0.75, 0.999)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_matches_brute_force_on_threshold_pairs_and_transitive_chains(spark):
    texts = [
        make_shingle_text(f"at{n}x", 0, size) for n in range(150) for size in (30, 40)
    ]
    texts += [
        make_shingle_text(f"below{n}x", 0, size)
        for n in range(30)
        for size in (74, 100)
    ]
    texts += [make_shingle_text("chain", 10 * n, 10 * n + 80) for n in range(30)]
    texts += [None, None, "", " ", "a b", "A  b", "a b c"]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        fail_first_attempt(documents(spark, enumerate(texts)))
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(texts)


def test_matches_brute_force_on_clusters_exceeding_leaf_size(spark, no_broadcasts):
    original = generate_text("original", 120)
    passage = generate_text("passage", 40)
    texts = [original] * 40 + [
        apply_random_edits(original, 1, seed) for seed in range(120)
    ]
    # Each of these matches at most one cluster member, and the pair might never share a block.
    texts += [apply_random_edits(texts[40 + n], 3, f"far{n}") for n in range(15)]
    texts += [f"{passage} {generate_text(n, 100)}" for n in range(60)]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(leaf_size=12)
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(texts)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 300_000)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    rows += [
        (5, long_text),
        (6, "another start " + long_text),
        (7, "own"),
        (7, long_text),
    ]
    docs = documents(spark, rows).withColumnsRenamed(
        {"lang": "dropped", "source": "doc"}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        rows[n] for n in (0, 4, 5, 6, 3)
    ]


def test_empty_input(spark):
    clusters_df = cluster_near_duplicates(documents(spark, []))
    assert (
        clusters_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and clusters_df.isEmpty()
    )
