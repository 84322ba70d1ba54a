"""Test that executor off-heap memory stays bounded regardless of which tasks ran earlier."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daywright.llm import decontamination, near_duplicates
from daywright.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
)
from daywright.llm.support import workers
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, table

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"
# Synthetic test data.
TEXT = generate_text("memory", 1500)


@pytest.fixture
def refuse_models(spark, monkeypatch):
    """Cache a model on the workers and return a helper that makes a step fail if one remains."""
    docs = spark.range(64, numPartitions=64).select(
        F.concat(F.lit(TEXT), "id").alias("text")
    )
    assert (
        filter_by_language_score(docs, LanguageModel(("aa",), (TEXT.encode(),))).count()
        == 64
    )

    def patch_with_cache_check(module, name):
        original = getattr(module, name)

        def wrapper(*args):
            if workers._MODEL_CACHE:
                raise MemoryError("the worker still holds a model")
            return original(*args)

        monkeypatch.setattr(module, name, wrapper)

    return patch_with_cache_check


def test_decontamination_evicts_cached_language_model(spark, refuse_models):
    refuse_models(decontamination, "_Shard")
    docs = documents(spark, [(1, TEXT), (2, generate_text("clean", 50))])
    benchmark = table(spark, [(1, TEXT[:200])], "item_id long, text string")
    assert collect_sorted_rows(
        decontamination.remove_contaminated(docs, benchmark).select("doc_id")
    ) == [(2,)]


def test_near_duplicates_evicts_cached_language_model(spark, refuse_models):
    refuse_models(near_duplicates, "text_portions")
    docs = documents(spark, [(1, TEXT), (2, TEXT)])
    assert collect_sorted_rows(
        near_duplicates.drop_near_duplicates(docs).select("doc_id")
    ) == [(1,)]


def test_arrow_batches_are_limited_to_about_one_megabyte(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    workers.prepare_workers(session)
    texts_df = session.range(1000, numPartitions=1).select(F.concat(F.lit(TEXT), "id"))
    batch_sizes = [
        size
        for (size,) in collect_sorted_rows(
            texts_df.mapInArrow(get_batch_sizes, "n_bytes long")
        )
    ]
    assert sum(batch_sizes) > 1000 * len(TEXT) and max(batch_sizes) < (
        1 << 20
    ) + 2 * len(TEXT)


def test_reading_large_row_group_does_not_retain_large_direct_buffer(spark, tmp_path):
    arrow_table = pa.table(
        {"lang": ["aa"] * 4000, "text": [f"{TEXT} {n}" for n in range(4000)]}
    )
    pq.write_table(arrow_table, tmp_path / "texts.parquet", compression="none")
    session = spark.newSession()
    metrics = spark._jvm.org.apache.spark.metrics
    direct_memory = getattr(getattr(metrics, "DirectPoolMemory$"), "MODULE$")
    baseline_bytes = direct_memory.getMetricValue(None)
    assert fit_language_model(session.read.parquet(str(tmp_path))).languages == ("aa",)
    assert direct_memory.getMetricValue(None) - baseline_bytes < arrow_table.nbytes / 2


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_prepare_workers_preserves_explicit_buffer_settings(spark, prefix):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "4096")
    session.conf.set(prefix + VECTORED_READS_SETTING, "true")
    workers.prepare_workers(session)
    assert [
        session.conf.get(key) for key in (BATCH_BYTES_SETTING, VECTORED_READS_SETTING)
    ] == ["4096", "true"]


def test_lean_wrapper_releases_memory_after_last_batch(monkeypatch):
    events = []
    workers.clear_model_cache()
    monkeypatch.setattr(workers, "release_memory", lambda: events.append("released"))
    for batch in workers.lean(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]
