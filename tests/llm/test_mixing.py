from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daywright.llm import jobs
from daywright.llm.apportionment import allocate_capped_shares, sainte_lague
from daywright.llm.mixing import apply_mix, plan_mix
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents

WEIGHTS = {"big": 1, "mid": 1, "small": 2, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"big": 600, "mid": 150, "small": 10, None: 240}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "w " * (10 + n % 2 * 20), None, s) for n, s in enumerate(sources)]
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 15)), min_size=1, max_size=5)
)
def test_sainte_lague_allocates_each_seat_to_highest_quotient(parties):
    votes, caps = np.array(parties).T
    allocated = np.zeros(len(votes), int)
    for seats in range(1, caps[votes > 0].sum() + 1):
        quotients = list(
            map(
                Fraction,
                (votes * (allocated < caps)).tolist(),
                (2 * allocated + 1).tolist(),
            )
        )
        delta = sainte_lague(votes.astype(float), seats, caps) - allocated
        assert np.abs(delta).sum() == 1 and quotients[delta.argmax()] == max(quotients)
        allocated += delta


def test_sainte_lague_breaks_ties_by_input_order():
    assert sainte_lague(np.ones(3), 3 * 10**12 + 2, np.full(3, 10**13)).tolist() == [
        10**12 + 1,
        10**12 + 1,
        10**12,
    ]


def test_redistributes_excess_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, np.array([1.0, 1, 2, 0]), np.array([100, 30, 10, 100])
    )
    assert shares.tolist() == [60, 30, 10, 0]


def test_sources_and_shards_meet_their_targets(docs):
    mix = plan_mix(docs, WEIGHTS, shard_blocks=500)
    totals_df = mix.documents.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    uncapped_target = 19_400 / 3
    assert collect_sorted_rows(totals_df) == [
        (
            source,
            size,
            pytest.approx(target),
            pytest.approx(target, abs=mix.block_words),
        )
        for source, size, target in [
            ("big", 12_000, uncapped_target),
            ("mid", 3000, uncapped_target),
            ("small", 200, 600),
            (None, 4800, uncapped_target),
        ]
    ]

    word_counts, usage_counts = Counter(), Counter()
    for row in mix.documents.collect():
        for shard, start, count in row.pieces:
            assert 0 <= start < start + count <= row.size
            word_counts[shard, row.source] += count
            usage_counts.update(
                (row.source, row.doc_id, pos) for pos in range(start, start + count)
            )
    quotas = mix.quotas.join(mix.sources, "source_no").collect()
    assert word_counts == {
        (q.shard, q.source): q.n_blocks * mix.block_words for q in quotas
    }
    last_shard = max(q.shard for q in quotas)
    assert all(
        abs(q.n_blocks - 500 * q.target / 20_000) < 1
        for q in quotas
        if q.shard < last_shard
    )
    repeats = {(source, count) for (source, _, _), count in usage_counts.items()}
    assert repeats == {
        ("big", 1),
        ("mid", 2),
        ("mid", 3),
        ("small", 3),
        (None, 1),
        (None, 2),
    }
    assert mix.documents.where("taken % size > 0").count() <= 2 * len(WEIGHTS)


def test_mix_plan_depends_on_seed_but_not_partitioning(docs, setting, no_broadcasts):
    def collect_sampled_counts(df, seed):
        return collect_sorted_rows(
            plan_mix(df, WEIGHTS, seed=seed).documents.select("doc_id", "taken")
        )

    baseline = collect_sampled_counts(docs, 1)
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sampled_counts(docs.repartition(5), 1)
        == baseline
        != collect_sampled_counts(docs, 2)
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "empty"),
        (None, "w " * 400_000, None, "other"),
    ]
    rows += [(3, "one\ttwo", None, "a")] * 2 + [(None, "three", None, None)]
    docs = documents(spark, rows).withColumnsRenamed(
        {"lang": "draw", "n_chars": "size"}
    )
    mix = plan_mix(docs, {"a": 1, "empty": 1, None: 1})
    assert collect_sorted_rows(
        mix.documents.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        (1, 0, 4, 12, 0),
        (2, 0, 0, 0, 0),
        *[(3, 2, 4, 12, 6)] * 2,
        (None, 1, 1, 3, 3),
        (None, 400_000, 400_000, 0, 0),
    ]
    assert (
        collect_sorted_rows(apply_mix(docs, mix))
        == [(*rows[3], None)] * 6 + [(*rows[5], None)] * 3
    )


def test_empty_input_and_invalid_weights(spark, docs):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, WEIGHTS)
    assert mix.documents.isEmpty() and apply_mix(empty_df, mix).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        plan_mix(docs, {"big": -1})


def test_source_mix_applies_cyclic_weights_to_sample_data(spark, sample_dir):
    mixed = jobs.source_mix(spark, sample_dir).toPandas()
    sources = mixed.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert (mixed.taken <= 3 * mixed["size"]).all()
    assert np.allclose(sources.taken, sources.target, rtol=0.005)
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    per_weight = sources.target / np.resize([1, 2, 3], len(sources))
    assert np.allclose(
        per_weight[sources.target < 3 * sources["size"]], per_weight.max()
    )
