import random
import weakref
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from daywright.llm.support import workers
from daywright.llm.support.arrays import Ragged, chunk_slices, rebatch_by_group
from daywright.llm.support.components import connected_components, find_component_roots
from daywright.llm.support.frames import save
from daywright.llm.support.sampling import sample_texts
from daywright.llm.support.words import (
    WHITESPACE_FOLDING_TABLE,
    Words,
    rebatch_by_text_size,
    text_portions,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import split_words, table
from tests.stops import fail_first_attempt


def reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAÉé😀\0 \n\x0b", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE_FOLDING_TABLE
    )
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    texts = ["a" * position + "b" + "a" * (2047 - position) for position in range(2048)]
    assert (
        len(set(Words.split(pa.array(texts), WHITESPACE_FOLDING_TABLE).hashes().values))
        == 2048
    )


def test_chunks_are_size_bounded_but_never_split_an_item():
    sizes = np.array([2, 2, 9, 1, 3, 1])
    assert [sizes[chunk].tolist() for chunk in chunk_slices(sizes, 4)] == [
        [2, 2],
        [9],
        [1, 3],
        [1],
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aé", max_size=12)),
    st.integers(1, 6),
    st.integers(1, 30),
)
def test_rebatch_by_text_size_is_independent_of_input_batch_size(
    texts, batch_size, max_bytes
):
    full_batch = pa.record_batch(
        {"row": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
    )
    batches = (
        full_batch[start : start + batch_size]
        for start in range(0, len(texts) + 1, batch_size)
    )
    rebatched = list(rebatch_by_text_size(batches, max_bytes))
    assert [batch["text"] for batch in rebatched] == list(
        text_portions(full_batch["text"], max_bytes)
    )
    assert [
        row for batch in rebatched for row in batch.to_pylist()
    ] == full_batch.to_pylist()


def test_ragged_take_accepts_indices_in_any_order():
    rows = Ragged.from_arrow(pa.array([[9], [1, 2], [], [3]])[1:])
    assert rows.take(np.array([2, 1, 0, 0])).to_arrow().to_pylist() == [
        [3],
        [],
        [1, 2],
        [1, 2],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-2, 2)), st.integers(1, 4))
def test_rebatch_by_group_never_splits_a_group(keys, batch_size):
    full_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = (
        full_batch[start : start + batch_size]
        for start in range(0, len(keys) + 1, batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_local_connected_components_match_reference(edges):
    nodes, roots = find_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_components(edges)


def test_connected_components_of_graph_too_large_for_one_task(spark, no_broadcasts):
    chain = random.Random(0).sample(range(100, 124), 24)
    star = [(50, leaf) for leaf in range(40)]
    edges = [*zip(chain, chain[1:]), *star, (7, 7), (-1, 99), (99, -1)]
    components = connected_components(
        table(spark, [*edges, (5, None)], "a long, b long"), 4
    )
    assert collect_sorted_rows(components.df) == sorted(
        p for p in reference_components(edges).items() if p[0] != p[1]
    )


def test_save_does_not_double_count_metrics_on_task_retry(spark):
    saved = save(fail_first_attempt(spark.range(1000)), "numbers")
    assert (saved.rows, saved.bytes, saved.df.count()) == (1000, 16_000, 1000)


def test_sample_is_capped_per_label_and_ignores_duplicates_and_row_order(spark):
    rows = [("many", f"text {n}") for n in range(2000)]
    rows += [("few", "one"), (None, "x"), ("few", None)]
    schema = "label string, text string"
    sample = sample_texts(table(spark, rows, schema), 50, seed=1)
    assert {label: len(texts) for label, texts in sample.items()} == {
        "few": 1,
        "many": 50,
    }
    assert (
        sample_texts(table(spark, rows[::-1] + rows[:1] * 3000, schema), 50, seed=1)
        == sample
    )


def test_sampling_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="600 different labels"):
        sample_texts(
            spark.range(600).selectExpr("id AS label", "'a' AS text"), 5, seed=0
        )


def test_model_is_reused_until_worker_cache_is_cleared():
    model_ref = weakref.ref(workers.get_cached_model(np.zeros, 3))
    assert workers.get_cached_model(np.zeros, 3) is model_ref()
    workers.clear_model_cache()
    assert model_ref() is None


def test_missing_package_is_shipped_to_executors_once(spark, monkeypatch):
    assert not workers._executors_have(spark, "no_such_package")
    monkeypatch.setattr(workers, "_SERVED", set())
    monkeypatch.setattr(workers, "_executors_have", lambda *_: False)
    files_before = set(spark.sparkContext.listFiles)
    workers.prepare_workers(spark)
    workers.prepare_workers(spark)
    (added_file,) = set(spark.sparkContext.listFiles) - files_before
    with zipfile.ZipFile(SparkFiles.get(added_file.rpartition("/")[2])) as archive:
        assert "daywright/llm/support/workers.py" in archive.namelist()
