"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. See each stage's underlying operator for how
it handles nulls, ties, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daywright.llm.decontamination import remove_contaminated
from daywright.llm.jobs import read_corpus_table, rotating_weights, store_as_tokens
from daywright.llm.language import fit_language_model, filter_by_language_score
from daywright.llm.mixing import apply_mix, plan_mix
from daywright.llm.near_duplicates import drop_near_duplicates
from daywright.sources.workspace import materialize, new_run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the languages labeled in the corpus.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` only excludes a row
    from training; if no row is labeled, the result is empty. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per group of exact and near duplicates.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights 1, 2, 3, 1 and so on.

    A document appears up to three times and keeps its id. Texts without words are dropped, and a
    null source is treated as a separate source.
    """
    return apply_mix(docs, plan_mix(docs, rotating_weights))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write each row as range-coded token ids, and return its file location and checksum.

    Every copy of a repeated document is written. A null or empty text yields only the end token.
    """
    return store_as_tokens(docs, target)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Token files are written to ``target``, by default a new folder under ``spark.checkpoint.dir``.
    """
    run_dir = new_run_folder(spark, "corpus")
    stages = dict(STAGES, token_files=partial(write_tokens, target=target))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages.items():
        docs = materialize(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
