"""Detect benchmark contamination with suffix arrays and remove contaminated training documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then matched against that array by binary search, one word at a
time, for as long as it can produce a longest match. Words are compared as bytes, so hash collisions
cannot cause false matches.

The benchmark is broadcast in size-bounded blocks, so the search does not shuffle the documents.
Each additional block requires another scan of the documents.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.llm.suffix_array import SuffixArray
from daywright.llm.support.arrays import (
    Ragged,
    chunk_slices,
    concat_ranges,
    run_offsets,
    run_starts,
)
from daywright.llm.support.frames import checkpoint, join_lookup, save, text_key
from daywright.llm.support.words import (
    PUNCTUATION_FOLDING_TABLE,
    Words,
    rebatch_by_text_size,
)
from daywright.llm.support.workers import lean, prepare_workers

_MATCH_SCHEMA = (
    "n_words long, longest_match long,"
    " spans array<struct<first_word:long,n_words:long,item_id:string>>"
)
_HITS_PER_CHUNK = 1 << 20


class _Items(NamedTuple):
    """A block of benchmark items, with words encoded as indices into ``vocabulary``."""

    item_ids: pa.Array
    words: Ragged
    vocabulary: pa.Array
    window_words: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Items":
        tokenized = Words.split(
            block["text"].combine_chunks(), PUNCTUATION_FOLDING_TABLE
        )
        encoded = pc.dictionary_encode(tokenized.strings())
        words = Ragged(encoded.indices.to_numpy(), tokenized.offsets)
        item_ids = block["item_id"].combine_chunks()
        return cls(
            item_ids, words, encoded.dictionary, np.minimum(words.lengths, window)
        )


class _Shard:
    """A suffix array over the word ids of whole documents, each ending in a unique sentinel id."""

    def __init__(self, texts: pa.Array):
        words = Words.split(texts, PUNCTUATION_FOLDING_TABLE)
        encoded = pc.dictionary_encode(words.strings())
        self._vocabulary = encoded.dictionary
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        self._suffixes = SuffixArray(
            np.insert(encoded.indices.to_numpy(), words.offsets[1:], sentinels)
        )
        self._offsets = words.offsets + np.arange(len(texts) + 1)

    def search(self, items: _Items) -> pa.StructArray:
        """Return the word count, longest match and matched spans for each document."""
        longest_match = np.zeros(len(self._offsets) - 1, np.int64)
        windows = [np.empty((0, 3), np.int64)]
        for length, item_idx, low, high in self._matches(items):
            min_length = items.window_words[item_idx]
            windows.append(np.column_stack([item_idx, low, high])[min_length == length])
            low, first_idx = np.unique(low[min_length <= length], return_index=True)
            positions = self._suffixes.order[
                concat_ranges(low, high[min_length <= length][first_idx] - low)
            ]
            longest_match[self._document_at(positions)] = length

        item_idx, starts, n_words = self._spans(
            np.unique(np.concatenate(windows), axis=0), items
        )
        span_fields = {
            "first_word": starts - self._offsets[self._document_at(starts)],
            "n_words": n_words,
            "item_id": items.item_ids.take(item_idx),
        }
        spans = pa.ListArray.from_arrays(
            np.searchsorted(starts, self._offsets),
            pa.record_batch(span_fields).to_struct_array(),
        )
        result = {
            "n_words": np.diff(self._offsets) - 1,
            "longest_match": longest_match,
            "spans": spans,
        }
        return pa.record_batch(result).to_struct_array()

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _matches(
        self, items: _Items
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1, with the matching item indices and suffix array ranges.

        Once a suffix has matched a full window, it is pruned if all its occurrences are contained
        in occurrences of the preceding suffix, which always matches one more word. A long leaked
        passage is therefore traversed once rather than once per word.
        """
        shard_word_ids = pc.fill_null(
            pc.index_in(items.vocabulary, self._vocabulary), -1
        ).to_numpy()
        query_ids = shard_word_ids[items.words.values]
        item_idx = items.words.owners
        word_idx, length = np.arange(len(query_ids)), 0
        low = np.zeros_like(word_idx)
        high = np.full_like(word_idx, len(self._suffixes.ids))
        while len(word_idx):
            occurrences = high - low
            low, high = self._suffixes.narrow(low, high, length, query_ids[word_idx])
            word_idx = word_idx + 1
            length = length + 1
            is_match = low < high
            yield length, item_idx[is_match], low[is_match], high[is_match]
            is_active = is_match & (word_idx < items.words.offsets[item_idx + 1])
            is_adjacent = (np.diff(word_idx) == 1) & (np.diff(item_idx) == 0)
            is_contained = is_adjacent & (occurrences[1:] == (high - low)[:-1])
            is_active[1:] &= ~is_contained | (length < items.window_words[item_idx[1:]])
            word_idx = word_idx[is_active]
            item_idx = item_idx[is_active]
            low = low[is_active]
            high = high[is_active]

    def _spans(self, windows: np.ndarray, items: _Items) -> np.ndarray:
        """Merge each item's overlapping or adjacent matches into (item, start, length) spans."""
        spans = [np.empty((3, 0), np.int64)]
        item_offsets = run_offsets(windows[:, 0])
        hit_counts = np.add.reduceat(windows[:, 2] - windows[:, 1], item_offsets[:-1])
        for chunk in chunk_slices(hit_counts, _HITS_PER_CHUNK):
            item_idx, low, high = windows[
                item_offsets[chunk.start] : item_offsets[chunk.stop]
            ].T
            item_idx = np.repeat(item_idx, high - low)
            starts = self._suffixes.order[concat_ranges(low, high - low)]
            starts = starts[np.lexsort((starts, item_idx))]
            ends = starts + items.window_words[item_idx]
            is_span_start = run_starts(item_idx) | (starts > np.roll(ends, 1))
            lengths = ends[np.roll(is_span_start, -1)] - starts[is_span_start]
            spans.append(
                np.stack([item_idx[is_span_start], starts[is_span_start], lengths])
            )
        merged = np.concatenate(spans, axis=1)
        return merged[:, np.argsort(merged[1], kind="stable")]


def _find_benchmark_matches(items: Broadcast, text: Column, shard_bytes: int) -> Column:
    @F.arrow_udf(_MATCH_SCHEMA)
    @lean
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for shard in rebatch_by_text_size(record_batches, shard_bytes):
            yield _Shard(shard["text"]).search(items.value)

    # Mark as nondeterministic so a downstream filter does not build every suffix array twice.
    return search_shards.asNondeterministic()(text).alias("found")


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``n_words``, ``longest_match`` and ``spans``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_workers(docs.sparkSession)
    saved_items = save(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct(),
        "benchmark",
    )
    n_blocks = saved_items.bytes // block_bytes + 1

    def broadcast_block(block_id: int) -> Broadcast:
        block_df = saved_items.df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _Items.of(block_df.toArrow(), window)
        )

    def find_block_hits(block_id: int) -> DataFrame:
        items = broadcast_block(block_id)
        text = F.col("text")
        matches_df = docs.select(
            text_key(text).alias("text_key"),
            _find_benchmark_matches(items, text, shard_bytes),
        )
        hits_df = checkpoint(
            matches_df.filter("found.longest_match > 0").distinct(), "benchmark-hits"
        )
        items.destroy()
        return hits_df

    first_block_matches = _find_benchmark_matches(
        broadcast_block(0), F.col("text"), shard_bytes
    )
    first_pass_df = docs.select(F.struct("*").alias("doc"), first_block_matches)
    if n_blocks == 1:
        return first_pass_df.select("doc", "found.*")
    hits_df = reduce(DataFrame.union, map(find_block_hits, range(1, n_blocks)))
    hits_by_text_df = hits_df.groupBy("text_key").agg(
        F.max("found.longest_match").alias("longest"),
        F.collect_list("found.spans").alias("spans"),
    )
    keyed_df = first_pass_df.withColumn("text_key", text_key(F.col("doc.text")))
    all_spans = F.flatten(F.array_append("spans", F.col("found.spans")))
    return join_lookup(
        keyed_df, save(hits_by_text_df, "benchmark-hits"), "text_key"
    ).select(
        "doc",
        "found.n_words",
        F.greatest("found.longest_match", "longest").alias("longest_match"),
        F.coalesce(all_spans, "found.spans").alias("spans"),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.first_word + span.n_words)
        new_words = end - F.greatest(acc.end, span.first_word)
        return F.struct(end.alias("end"), (acc.words + new_words).alias("words"))

    initial_value = F.expr("named_struct('end', 0L, 'words', 0L)")
    return F.aggregate(sorted_spans, initial_value, merge_span).words


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add columns describing the overlap between each full ``text`` and ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A to Z lowercased. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. The added columns are:

    * ``n_words`` and ``n_hit``: the total word count and the count inside any matched window;
    * ``spans``: the word ranges matched by each item, as ``first_word``, ``n_words`` and
      ``item_id``;
    * ``item_ids``: the distinct ids of the matched items, sorted as strings;
    * ``longest_match``: the length in words of the longest match with a single item, or 0 if no
      window matches.

    Null and empty texts have no words in either input. An item with a null id still matches, but is
    omitted from ``item_ids``. Benchmark items are deduplicated; duplicate documents are kept and
    get identical results. An empty benchmark matches nothing, and empty input gives empty output.
    Other columns are preserved, including nulls, unless an added column has the same name.
    """
    spans = F.sort_array("spans")
    annotated_doc = (
        F.col("doc")
        .withField("n_words", F.col("n_words"))
        .withField("n_hit", _count_covered_words(spans))
        .withField("spans", spans)
        .withField(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("spans.item_id")))
        )
        .withField("longest_match", F.col("longest_match"))
    )
    matches_df = _with_benchmark_matches(
        docs, benchmark, window, shard_bytes, block_bytes
    )
    return matches_df.select(annotated_doc.alias("doc")).select("doc.*")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the rows in which :func:`with_contamination` finds no matching window, unchanged."""
    matches_df = _with_benchmark_matches(
        docs, benchmark, window, shard_bytes, block_bytes
    )
    return matches_df.filter("longest_match = 0").select("doc.*")
