"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a sample of a language. The phrase
count times the bits needed to index into that sample estimates the text's cross entropy under the
language, and the language with the lowest estimate is predicted. Inference takes a single pass with
no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.llm.suffix_automaton import PADDING, PhraseCounter
from daywright.llm.support.arrays import Ragged, lengths_to_offsets
from daywright.llm.support.frames import with_struct_fields
from daywright.llm.support.sampling import sample_texts
from daywright.llm.support.words import (
    NON_LETTER_FOLDING_TABLE,
    SPACE,
    fold_texts,
    text_portions,
)
from daywright.llm.support.workers import (
    limit_buffers,
    prepare_workers,
    get_cached_model,
)

UNDETERMINED = "und"

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "lang_score": "double",
    "match_length": "double",
}
_LETTER_PATTERN = r"\p{L}"
# Texts are split into lanes of this many bytes for vectorised parsing. Each starts a new phrase.
LANE_BYTES = 512
_CHUNK_BYTES = 4 << 20
# Phrases are not independent, so their bit costs are scaled down before conversion to odds.
_EVIDENCE_PER_BIT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language names in ascending order, and a sample of normalised text for each."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def normalise(texts: pa.Array) -> Ragged:
    """Return lowercased UTF-8 bytes with each run of ASCII non-letters collapsed to one space."""
    data, offsets = fold_texts(pc.utf8_lower(texts), NON_LETTER_FOLDING_TABLE)
    is_letter = data != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return Ragged(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


def fit_language_model(
    labelled_df: DataFrame,
    sample_bytes: int = 1 << 16,
    texts_per_language: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Model size is bounded: each language's sample is at most ``sample_bytes`` long and consists of
    excerpts from at most ``texts_per_language`` distinct texts, sampled using ``seed``. Each Python
    worker needs about 250 times the sample size in memory for its automaton. If there are no valid
    rows, the model has no languages.
    """

    def extract_excerpt(text: Column, n_texts: Column) -> Column:
        length = F.ceil(1.5 * sample_bytes / n_texts)
        start = F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - length, F.lit(0)) + 1
        )
        return F.make_valid_utf8(F.substr(text, start + 1, length))

    limit_buffers(labelled_df.sparkSession)
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    excerpts = sample_texts(
        valid_df.toDF("label", "text"), texts_per_language, seed, extract_excerpt
    )
    samples = (
        normalise(texts).values[:sample_bytes].tobytes() for texts in excerpts.values()
    )
    return LanguageModel(tuple(excerpts), tuple(samples))


def _build_phrase_counters(model: LanguageModel) -> list[PhraseCounter]:
    return [PhraseCounter(sample) for sample in model.samples]


def count_phrases(texts: Ragged, model: LanguageModel) -> np.ndarray:
    """Return phrase counts with one row per normalised text and one column per language."""
    lane_offsets = lengths_to_offsets(-(-texts.lengths // LANE_BYTES))
    padded = np.full(lane_offsets[-1] * LANE_BYTES, PADDING, np.uint8)
    for start, text in zip((lane_offsets * LANE_BYTES).tolist(), texts.rows()):
        padded[start : start + len(text)] = text
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    counts_by_lane = np.column_stack(
        [
            counter.count(lanes)
            for counter in get_cached_model(_build_phrase_counters, model)
        ]
    )
    return np.add.reduceat(counts_by_lane, lane_offsets[:-1])


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    match_lengths = np.zeros(len(texts))
    valid_idx = pc.indices_nonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN)
    ).to_numpy()
    if model.languages and len(valid_idx):
        normalised = normalise(texts.take(valid_idx))
        phrase_counts = count_phrases(normalised, model)
        bits = phrase_counts * np.log2([len(sample) + 256 for sample in model.samples])
        best_idx = bits.argmin(axis=1)
        odds = np.exp2(_EVIDENCE_PER_BIT * (bits.min(axis=1, keepdims=True) - bits))
        mean_match_length = (
            normalised.lengths / phrase_counts[np.arange(len(best_idx)), best_idx]
        )
        predictions[valid_idx] = np.array(model.languages, object)[best_idx]
        scores[valid_idx] = np.clip(mean_match_length - 1, 0, 1) / odds.sum(axis=1)
        match_lengths[valid_idx] = mean_match_length
    columns = [pa.array(predictions, pa.string()), scores, match_lengths]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(", ".join(map(" ".join, _PREDICTION_FIELDS.items())))
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = text_portions(texts, _CHUNK_BYTES)
        return pa.concat_arrays([_predict(chunk, model) for chunk in chunks])

    # Mark as nondeterministic so a downstream filter does not make Spark parse every text twice.
    return predict_language.asNondeterministic()(F.make_valid_utf8("text"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``match_length``, based only on the full ``text``.

    ``match_length`` is the mean phrase length in bytes for the predicted language. The score, from
    0 to 1, is that language's normalised odds. It is scaled down to 0 as the mean length drops from
    two bytes to one, as happens for scripts the model has not seen. Ties are broken by language
    name in ascending order.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model has no
    languages. Duplicate rows are kept and get identical results, and empty input gives empty
    output. Other columns are preserved, including nulls, unless an added column has the same name.
    """
    return with_struct_fields(docs, _prediction_column(docs, model), _PREDICTION_FIELDS)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose :func:`with_language` score exceeds ``min_score``, unchanged."""
    return docs.filter(_prediction_column(docs, model).lang_score > min_score)
