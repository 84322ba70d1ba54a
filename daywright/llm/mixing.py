"""Mix sources to target weights, allocating fixed-size word blocks by the Sainte-Laguë method.

Each source's documents are arranged in a seeded order to form a circular sequence of words (a
ring), which is split into blocks. The mix is a sequence of shards with a fixed number of blocks.
Each block is allocated to the source with the highest current quotient, which gives every shard
integer quotas close to the weights. A source fills its quotas with consecutive blocks from a seeded
starting block. As a result, no word is repeated until all others in its source have been sampled,
and at most two documents per source are partially sampled.

Texts are read only to count words. Shuffles carry only a few numbers per document.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daywright.functions.columns import div, inclusive_range, total
from daywright.llm.apportionment import allocate_capped_shares, sainte_lague
from daywright.llm.support.frames import (
    checkpoint,
    join_lookup,
    save,
    get_shuffle_partitions,
)
from daywright.llm.support.workers import prepare_workers

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 100_000
_MIN_BLOCKS_PER_TARGET = 200
_RANGES_PER_TASK = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Sizes and positions are measured in words.

    * ``sources``: ``source_no``, ``source``, ``source_size``, ``target`` and allocated ``blocks``.
    * ``quotas``: ``first_block`` and ``n_blocks`` for each ``shard`` and ``source_no``.
    * ``documents``: one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
      ``target``, ``taken`` (the sampled word count) and ``pieces`` (the sampled ranges, as
      ``shard``, ``first_word`` and ``n_words``).
    """

    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    block_words: int
    seed: int


def _seeded_sort_key(seed: int) -> Column:
    """Return a seeded hash that orders rows within their source."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def _collect_source_sizes(ranges_df: DataFrame) -> tuple[list[Source], np.ndarray]:
    """Collect the source names, sorted by code point with null last, and their word counts."""
    sizes_df = ranges_df.groupBy("source").agg(F.sum("words"))
    rows = sizes_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return [source for source, _ in rows], np.array(
        [n_words for _, n_words in rows], np.int64
    )


def _resolve_weights(weights: Weights, sources: Sequence[Source]) -> np.ndarray:
    resolved = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    values = np.array(resolved, float)
    if len(values) != len(sources) or not (np.isfinite(values) & (values >= 0)).all():
        raise ValueError("every source needs one finite weight that is not negative")
    return values


def _compute_shard_quotas(
    spark: SparkSession,
    targets: np.ndarray,
    block_counts: np.ndarray,
    n_shards: int,
    shard_blocks: int,
) -> DataFrame:
    """Compute each shard's quotas as the cumulative allocation at its end minus that at its start."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                prior_blocks = sainte_lague(targets, shard * shard_blocks, block_counts)
                quotas = (
                    sainte_lague(targets, (shard + 1) * shard_blocks, block_counts)
                    - prior_blocks
                )
                source_idx = np.flatnonzero(quotas)
                columns = [
                    np.full(len(source_idx), shard),
                    source_idx,
                    prior_blocks[source_idx],
                    quotas[source_idx],
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_no", "first_block", "n_blocks"]
                )

    prepare_workers(spark)
    shard_ids_df = spark.range(
        n_shards, numPartitions=min(n_shards, get_shuffle_partitions(spark))
    )
    return shard_ids_df.mapInArrow(
        compute_quotas, "shard long, source_no long, first_block long, n_blocks long"
    )


def _with_ring_positions(
    doc_sizes_df: DataFrame, ranges_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Add each row's ring ``position``, windowing over one hash range of a source at a time."""

    def with_source_no(df: DataFrame) -> DataFrame:
        names_df = F.broadcast(
            sources_df.select("source_no", F.col("source").alias("name"))
        )
        return df.join(names_df, F.col("source").eqNullSafe(F.col("name"))).drop(
            "name", "source"
        )

    def sum_preceding(column: str, window: Window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    range_offset = sum_preceding(
        "words", Window.partitionBy("source_no").orderBy("stretch")
    )
    offsets_df = with_source_no(ranges_df).select(
        "source_no", "stretch", range_offset.alias("offset")
    )
    local_offset = sum_preceding(
        "size", Window.partitionBy("source_no", "stretch").orderBy("draw", "doc_id")
    )
    joined_df = join_lookup(
        with_source_no(doc_sizes_df),
        save(offsets_df, "mix-offsets"),
        "source_no",
        "stretch",
    )
    return joined_df.withColumn("position", F.col("offset") + local_offset)


def _join_quota_overlaps(
    positions_df: DataFrame,
    sources_df: DataFrame,
    quotas_df: DataFrame,
    block_words: int,
    max_repeats: int,
) -> DataFrame:
    """Intersect each document's word range per epoch with the quotas, using a binned equi-join."""
    sources_df = F.broadcast(sources_df)

    def get_bins(start: Column, end: Column) -> Column:
        first = div(start, F.col("cell_words"))
        last = div(end - 1, F.col("cell_words"))
        return F.when(start < end, inclusive_range(first, last))

    quota_start = F.col("first_block") * block_words
    quota_end = quota_start + F.col("n_blocks") * block_words
    bin_start = F.col("cell") * F.col("cell_words")
    clipped_quota = F.struct(
        "shard",
        F.greatest(quota_start, bin_start).alias("start"),
        F.least(quota_end, bin_start + F.col("cell_words")).alias("end"),
    )
    binned_quotas_df = (
        quotas_df.join(sources_df, "source_no")
        .withColumn("cell", F.explode(get_bins(quota_start, quota_end)))
        .groupBy("source_no", "cell")
        .agg(F.collect_list(clipped_quota).alias("quotas"))
    )

    doc_start = (
        F.col("position") + F.col("lap") * F.col("source_size") - F.col("origin")
    )
    doc_end = doc_start + F.col("size")
    doc_bins = get_bins(
        F.greatest(doc_start, F.lit(0)), F.least(doc_end, F.col("blocks") * block_words)
    )
    binned_docs_df = (
        positions_df.join(sources_df, "source_no")
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(max_repeats))))
        .withColumn("cell", F.explode_outer(doc_bins))
    )

    def intersect_quota(quota: Column) -> Column:
        overlap_start = F.greatest(quota.start, doc_start)
        return F.struct(
            quota.shard.alias("shard"),
            (overlap_start - doc_start).alias("first_word"),
            (F.least(quota.end, doc_end) - overlap_start).alias("n_words"),
        )

    overlaps = F.filter(
        F.transform("quotas", intersect_quota), lambda overlap: overlap.n_words > 0
    )
    return (
        join_lookup(
            binned_docs_df, save(binned_quotas_df, "mix-quotas"), "source_no", "cell"
        )
        .groupBy("source_no", "stretch", "position", "doc_id", "draw", "size")
        .agg(F.sort_array(F.flatten(F.collect_list(overlaps))).alias("pieces"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, from ``doc_id``, ``source`` and ``text``.

    ``weights`` maps sources to weights; missing sources default to 0. It may also be a function
    that takes the sources, sorted by code point with null last, and returns their weights. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by
    weight. The block size is reduced until the smallest target spans 200 blocks, so each target is
    met to within about 0.5%.

    Words are separated by ASCII whitespace and counted over the full text. A null or empty text has
    size 0 and is never sampled. Null sources and ids are treated as ordinary values. Duplicate rows
    count separately. Quotient ties are broken by source order. Other columns are ignored, and empty
    input gives an empty plan. The plan is deterministic for the same rows and seed, regardless of
    partitioning.
    """
    if share < 0 or min(max_repeats, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and the other sizes must be at least 1"
        )
    spark = docs.sparkSession
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes_df = checkpoint(
        docs.select(
            "doc_id", "source", word_count, _seeded_sort_key(seed).alias("draw")
        ),
        "sizes",
    )
    range_bits = (_RANGES_PER_TASK * get_shuffle_partitions(spark)).bit_length()
    doc_sizes_df = doc_sizes_df.withColumn(
        "stretch", F.shiftright("draw", 64 - range_bits)
    )
    ranges_df = doc_sizes_df.groupBy("source", "stretch").agg(
        F.sum("size").alias("words")
    )

    source_names, source_sizes = _collect_source_sizes(ranges_df)
    caps = max_repeats * source_sizes
    targets = allocate_capped_shares(
        share * source_sizes.sum(), _resolve_weights(weights, source_names), caps
    )
    max_block_words = (targets[targets > 0] // _MIN_BLOCKS_PER_TARGET).min(
        initial=block_words
    )
    block_words = max(1, int(max_block_words))
    block_counts = sainte_lague(
        targets, round(targets.sum() / block_words), caps // block_words
    )
    n_shards = max(1, -(-int(block_counts.sum()) // shard_blocks))
    first_blocks = np.random.default_rng(seed).integers(
        np.maximum(source_sizes // block_words, 1)
    )
    columns = {
        "source_no": np.arange(len(source_names)),
        "source": pa.array(source_names, pa.string()),
        "source_size": source_sizes,
        "target": targets,
        "blocks": block_counts,
        "origin": first_blocks * block_words,
        "cell_words": (block_counts // n_shards + 1) * block_words,
    }
    sources_df = spark.createDataFrame(pa.table(columns))
    quotas_df = _compute_shard_quotas(
        spark, targets, block_counts, n_shards, shard_blocks
    )

    positions_df = _with_ring_positions(
        doc_sizes_df.filter("size > 0"), ranges_df, sources_df
    )
    source_lookup = F.broadcast(sources_df.withColumnRenamed("source", "name"))
    overlaps_df = _join_quota_overlaps(
        positions_df, sources_df, quotas_df, block_words, max_repeats
    )
    nonempty_docs_df = overlaps_df.join(source_lookup, "source_no")
    empty_docs_df = doc_sizes_df.filter("size = 0").join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    )
    sampled_words = F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda acc, piece: acc + piece.n_words
    )
    common_cols = [
        "doc_id",
        "draw",
        F.col("name").alias("source"),
        "size",
        "source_size",
        "target",
    ]
    documents_df = nonempty_docs_df.select(*common_cols, "pieces").union(
        empty_docs_df.select(*common_cols, F.array())
    )
    source_summary_df = sources_df.drop("origin", "cell_words")
    return MixPlan(
        source_summary_df,
        quotas_df,
        documents_df.withColumn("taken", sampled_words),
        block_words,
        seed,
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row as many times as ``mix`` samples it, preserving all columns.

    ``docs`` must be the rows that ``mix`` was planned for. Texts are never truncated: partially
    sampled documents (at most two per source) are rounded to the nearest number of copies.
    Identical rows get the same number of copies.
    """
    join_keys = [F.xxhash64("doc_id").alias("id_hash"), F.col("draw")]
    copies = F.round(total("taken") / F.sum("size")).cast("int").alias("copies")
    copies_df = (
        mix.documents.filter("size > 0")
        .groupBy(join_keys)
        .agg(copies)
        .filter("copies > 0")
    )
    keyed_df = docs.select(
        F.struct("*").alias("doc"),
        join_keys[0],
        _seeded_sort_key(mix.seed).alias("draw"),
    )
    return (
        join_lookup(keyed_df, save(copies_df, "mix-copies"), "id_hash", "draw")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )
