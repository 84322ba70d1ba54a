"""Score toxicity with a convolutional classifier and flag texts using per-language thresholds.

The classifier is trained on a bounded sample, with text as its only feature. Scoring is a single
pass with no shuffle. Thresholds are calibrated on a score histogram of all labeled rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywright.llm.convnet import ConvNet, encode_words
from daywright.llm.support.arrays import Ragged, lengths_to_offsets
from daywright.llm.support.frames import join_lookup, save
from daywright.llm.support.sampling import sample_texts
from daywright.llm.support.words import (
    PUNCTUATION_FOLDING_TABLE,
    Words,
    rebatch_by_text_size,
    text_portions,
)
from daywright.llm.support.workers import prepare_workers

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100
_CHUNK_BYTES = 1 << 20


def encode_texts(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it on ASCII punctuation and spaces, and encode the words."""
    return encode_words(Words.split(pc.utf8_lower(texts), PUNCTUATION_FOLDING_TABLE))


def fit_toxicity(
    labeled_df: DataFrame,
    texts_per_class: int = 2500,
    max_text_bytes: int = 16_000,
    steps: int = 800,
    seed: int = 0,
) -> ConvNet:
    """Fit the classifier on ``text`` and the binary label ``toxic`` (0 or 1).

    Training is bounded to ``steps`` batches drawn from at most ``texts_per_class`` distinct texts
    per class, each at most ``max_text_bytes`` bytes long. Rows with a null or any other label are
    dropped. If a class has no examples, every text is scored with the smoothed toxic class prior.
    """
    valid_df = labeled_df.filter(
        F.col("toxic").isin(0, 1) & (F.octet_length("text") <= max_text_bytes)
    )
    examples = valid_df.select(
        F.col("toxic").cast("int").alias("label"),
        F.make_valid_utf8("text").alias("text"),
    )
    model = ConvNet(seed=seed)
    if sample := sample_texts(examples, texts_per_class, seed):
        texts = pa.concat_arrays(sample.values())
        chunks = [encode_texts(chunk) for chunk in text_portions(texts, _CHUNK_BYTES)]
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        words = Ragged(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_offsets(lengths),
        )
        model.fit(
            words,
            np.repeat(list(sample), [len(group) for group in sample.values()]),
            steps,
        )
    return model


def with_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from the full ``text``.

    Null and empty texts are scored as a text with no words. Duplicate rows are preserved and their
    scores match to single precision. Empty input produces empty output. Other columns pass through,
    including nulls. An existing ``toxicity`` column is overwritten.
    """
    prepare_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in rebatch_by_text_size(record_batches, _CHUNK_BYTES):
            yield pa.array(model_bc.value.score(encode_texts(batch["text"])))

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    score = score_toxicity.asNondeterministic()(F.make_valid_utf8("text"))
    return docs.withColumn("toxicity", score)


def calibrate_thresholds(scored_df: DataFrame, min_examples: int = 10) -> DataFrame:
    """Find the ``toxicity`` threshold that maximizes ``f1`` against ``toxic`` for each ``lang``.

    Each ``threshold`` is a multiple of 0.01. Ties go to the value closest to the default, then to
    the higher value. Languages with fewer than ``min_examples`` rows in either class are omitted.
    Rows with a null in any of the three input columns are dropped.
    """
    toxic, step = F.col("toxic"), F.col("step")
    histogram = (
        scored_df.dropna(subset=["lang", "toxicity", "toxic"])
        .groupBy("lang", F.floor(F.col("toxicity") * _THRESHOLD_STEPS).alias("bin"))
        .agg(
            F.count_if(toxic == 1).alias("toxic"), F.count_if(toxic == 0).alias("clean")
        )
    )
    flagged = (F.col("bin") >= step).cast("int")
    f1 = F.try_divide(
        2 * F.sum(flagged * toxic), F.sum(flagged * (toxic + F.col("clean")) + toxic)
    )
    candidates = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(f1.alias("f1"), F.least(F.sum("toxic"), F.sum("clean")).alias("examples"))
        .filter(F.col("examples") >= min_examples)
    )
    distance_to_default = F.abs(step - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), distance_to_default, step.desc()
    )
    rank = F.row_number().over(rank_window)
    best_df = candidates.withColumn("rank", rank).filter("rank = 1")
    return best_df.select("lang", (step / _THRESHOLD_STEPS).alias("threshold"), "f1")


def flag_toxic(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Look up each row's ``threshold`` by ``lang`` and add ``flagged`` (``toxicity >= threshold``).

    Null or unmatched languages use the default threshold. Existing ``threshold`` and ``flagged``
    columns are overwritten; all other columns pass through.
    """
    keyed_df = scored_df.select(F.struct("*").alias("doc"), "lang")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    doc_with_flag = (
        F.col("doc")
        .withField("threshold", threshold)
        .withField("flagged", F.col("doc.toxicity") >= threshold)
    )
    joined_df = join_lookup(
        keyed_df, save(thresholds.select("lang", "threshold"), "thresholds"), "lang"
    )
    return joined_df.select(doc_with_flag.alias("doc")).select("doc.*")
