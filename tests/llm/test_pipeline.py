from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daywright.llm.support.frames import checkpoint
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, table

QUESTION = generate_text("question", 25)
CLEAN_DOCS = [
    (n, generate_text(n, 60, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["aa", "bb"] * 30)
]
NULL_FIELD_DOCS = [
    (None, generate_text("no id", 60), "aa", "s0"),
    (60, generate_text("no language", 60), None, "s1"),
]
UNREADABLE_DOCS = [
    (70, None, "aa"),
    (71, "", "aa"),
    (72, "12 34 ?"),
    (73, "привет мир"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (80, *CLEAN_DOCS[1][1:]),
    (81, CLEAN_DOCS[2][1] + " kalo", "aa"),
]
CONTAMINATED_DOCS = [(90, f"{generate_text('long', 100_000)} {QUESTION}", "aa", "s2")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_DOCS
        + NULL_FIELD_DOCS
        + UNREADABLE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
    )
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def count_ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    conflicting_columns = dict.fromkeys(
        ["doc", "found", "copies", "label", "row", "origin"], F.lit("extra")
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    results, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(current_df)
        ) <= set(collect_sorted_rows(docs))
        current_df = checkpoint(stage(spark, current_df, data_dir), name)
        results[name] = collect_sorted_rows(current_df)

    assert count_ids(results["language_id"]) == count_ids(
        CLEAN_DOCS + NULL_FIELD_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert count_ids(results["near_duplicates"]) == count_ids(
        CLEAN_DOCS + NULL_FIELD_DOCS + CONTAMINATED_DOCS
    )
    assert count_ids(results["decontamination"]) == count_ids(
        CLEAN_DOCS + NULL_FIELD_DOCS
    )
    source_counts = Counter(row[3] for row in results["source_mix"])
    assert source_counts == pytest.approx(
        {"s0": 62 / 6, "s1": 62 / 3, "s2": 62 / 2}, abs=1.1
    )
    assert count_ids(results["token_files"]) == count_ids(results["source_mix"])
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
        == results["token_files"]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
