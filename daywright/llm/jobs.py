"""Ready-made jobs that apply each corpus operator to a whole table in ``data_dir``."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.llm import neighbours, toxicity, warc
from daywright.llm.decontamination import with_contamination
from daywright.llm.language import fit_language_model, with_language
from daywright.llm.line_dedup import remove_common_lines
from daywright.llm.mixing import plan_mix
from daywright.llm.near_duplicates import cluster_near_duplicates
from daywright.llm.personal_data import RECOGNISERS, with_personal_data
from daywright.llm.support.frames import checkpoint, join_lookup, save
from daywright.llm.token_files import read_token_files, write_token_files
from daywright.sources.workspace import new_run_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on three quarters of them.

    ``held_out`` marks the remaining quarter, which can be used to measure accuracy.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "match_length",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched words and benchmark items in each document, using ten-word windows.

    ``items_sha256`` is the hash of the matched item ids, sorted as strings and joined by commas.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive at ``target``, read it back and return record metadata.

    The size and digest are computed from the payload that was read back. For a revisit record,
    ``refers_to`` is the page whose response record has the same payload.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages")
    target = target or new_run_folder(spark, "archive")
    warc.write_archive(warc.build_page_records(pages_df), target)
    header = F.col("header")
    id_type = pages_df.schema["page_id"].dataType
    return warc.read_archive(spark, target).select(
        warc.header_field(header, "Page-ID").cast(id_type).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        warc.header_field(header, "WARC-Type").alias("record_type"),
        warc.header_field(header, "Refers-To-Page-ID").cast(id_type).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document as counts and ``kind:start:end`` spans.

    ``base_sha256`` is the hash of the spans of the four kinds that are always reported. ``spans``
    also includes the kinds that must meet a score threshold.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return with_personal_data(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, k=20
    ).neighbours


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus.

    Source weights cycle through 1, 2, 3 in name order, and no word is sampled more than three
    times.
    """
    mix = plan_mix(read_corpus_table(spark, data_dir, "documents"), rotating_weights)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model trained on two thirds of them.

    ``held_out`` marks the remaining third. ``predicted`` is 1 for scores of at least 0.7, while
    ``flagged`` uses the ``threshold`` for the document's language. If a document has several
    labels, the highest is used.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = _in_fold(1, 3)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    train_labels = save(
        labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    model = toxicity.fit_toxicity(join_lookup(docs, train_labels, "doc_id"))
    scored_df = checkpoint(toxicity.with_toxicity(docs, model).drop("text"), "scores")
    thresholds = toxicity.calibrate_thresholds(
        join_lookup(scored_df, train_labels, "doc_id")
    )
    return toxicity.flag_toxic(scored_df, thresholds).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "threshold",
        "flagged",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and hash each document's remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = remove_common_lines(docs, min_docs=10)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def store_as_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files at ``target`` and read back each document's metadata.

    Defaults to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    target = target or new_run_folder(docs.sparkSession, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, target, tokenizer_file, END_ID)
    return read_token_files(docs.sparkSession, target, with_ids=False)


def token_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every document as token ids at ``target``, and read back its location and checksum."""
    return store_as_tokens(read_corpus_table(spark, data_dir, "documents"), target)
