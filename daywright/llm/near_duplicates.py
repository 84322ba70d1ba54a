"""Cluster near-duplicate documents with a chosen-path set similarity join.

1. Convert each text to a shingle set and 128 MinHash tokens. Identical sets are linked immediately
   and deduplicated, keeping the first.
2. Prune documents that share too few tokens, then too few shingles, with the rest of the corpus.
   This needs only counts, and avoids comparing large clusters with weakly similar documents.
3. Independent trees split the documents on sampled tokens (:mod:`daywright.llm.chosen_path`).
4. Split the leaves into tiles of bounded size and compare all pairs in each tile: filter by sketch
   first, then verify the remaining candidates on their full shingle sets.

Pairs exist only inside a task, which emits just enough edges to connect its matches. Pairs that are
already connected are skipped. The first trees connect most duplicates, and the later ones make a
cheap pass over the unmatched documents in large leaves, so the exhaustive final pass stays small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywright.llm import shingles
from daywright.llm.chosen_path import MEMBER_COLUMNS, assign_leaves
from daywright.llm.shingles import SKETCH_COLUMNS
from daywright.llm.support.arrays import (
    Ragged,
    run_offsets,
    splitmix64_mix,
    rebatch_by_group,
)
from daywright.llm.support.components import (
    connected_components,
    merge_components,
    relabel,
    find_component_roots,
)
from daywright.llm.support.frames import (
    MaterializedTable,
    checkpoint,
    join_lookup,
    save,
    slice_count,
)
from daywright.llm.support.words import text_portions
from daywright.llm.support.workers import lean, prepare_workers

_SIGNATURE_SCHEMA = ", ".join(
    [
        "n_shingles long",
        "digest binary",
        "tokens array<int>",
        *(f"{word} long" for word in SKETCH_COLUMNS),
    ]
)
_CHUNK_BYTES = 1 << 19
_FIRST_PASS_TREES = 2
# Verification priority of a candidate group (the "reason" column), from highest to lowest.
_EARLY, _REQUIRED, _OPTIONAL = range(3)
_REPRESENTATIVES_PER_COMPONENT = 3
_COUNTED_TOKENS = 24
# Allowed false negative rate of each token-based filter for a pair exactly at the threshold.
_MISS_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for the join.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``percent``. Enough trees are built to find a pair at exactly that similarity with
    probability ``recall``, even in the deepest leaf. Nodes with at most ``leaf_size`` documents are
    not split further.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 100
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must lie in (0, 100] and recall in (0, 1)")
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "a shingle needs a word, and a leaf room for two documents"
            )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with a unique ``row``, ``n_shingles``, ``digest``, ``tokens`` and sketch."""

    def compute_chunk_signatures(texts: pa.Array) -> pa.StructArray:
        shingle_sets = shingles.shingle_sets(texts, config.shingle_words)
        tokens = shingles.compute_minhash_tokens(shingle_sets, config.seed)
        columns = {
            "n_shingles": shingle_sets.lengths,
            "digest": [
                md5(row, usedforsecurity=False).digest() for row in shingle_sets.rows()
            ],
            "tokens": Ragged.from_matrix(tokens.view(np.int32)).to_arrow(),
            **dict(zip(SKETCH_COLUMNS, shingles.build_sketches(tokens))),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(_SIGNATURE_SCHEMA)
    @lean
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    compute_chunk_signatures(chunk)
                    for chunk in text_portions(texts, _CHUNK_BYTES)
                ]
            )

    signatures = docs.select(
        F.col("doc_id").cast("long"), signature_udf("text").alias("set")
    )
    return signatures.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "set.*"
    )


def _count_shared_values(docs: DataFrame, values: Column) -> DataFrame:
    """Count the distinct ``values`` of each ``doc_id`` that occur in another row, as ``n_shared``."""
    by_value = docs.select("doc_id", F.explode(values).alias("value")).groupBy("value")
    singletons = by_value.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).filter("n = 1")
    deltas = docs.select("doc_id", F.size(values).alias("n")).union(
        singletons.select("doc_id", -singletons.n)
    )
    return deltas.groupBy("doc_id").agg(F.sum("n").alias("n_shared"))


def _get_candidate_shingles(
    docs: DataFrame, distinct_signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the full ``shingles`` of documents that share enough tokens to have a possible match."""

    @F.arrow_udf("array<long>")
    @lean
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = text_portions(texts, _CHUNK_BYTES)
            chunk_sets = (
                shingles.shingle_sets(chunk, config.shingle_words) for chunk in chunks
            )
            yield pa.concat_arrays(
                [shingle_sets.to_arrow() for shingle_sets in chunk_sets]
            )

    tokens = F.array(
        *(F.xxhash64(F.lit(i), F.col("tokens")[i]) for i in range(_COUNTED_TOKENS))
    )
    max_unshared = shingles.binomial_bound(
        _COUNTED_TOKENS, 1 - config.percent / 100, _MISS_RATE
    )
    candidates = _count_shared_values(distinct_signatures, tokens).filter(
        F.col("n_shared") >= _COUNTED_TOKENS - max_unshared
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    candidate_texts = (
        join_lookup(texts, save(candidates, "suspects"), "doc_id").dropna().distinct()
    )
    return checkpoint(
        candidate_texts.select("doc_id", shingles_udf("text").alias("shingles")),
        "shingles",
    )


def _block(blocks: Column) -> Column:
    """Hash-partition a leaf's members into blocks, using a different assignment for each leaf."""
    return F.pmod(F.xxhash64("node", "doc_id"), blocks)


def _tiles_within_blocks(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign one tile to each small leaf and to each block of a large leaf."""
    tile = F.xxhash64("node", _block(slice_count(F.col("size"), config.leaf_size)))
    priority = (
        F.when(F.col("tree") < _FIRST_PASS_TREES, _EARLY)
        .when(F.col("size") <= config.leaf_size, _REQUIRED)
        .otherwise(_OPTIONAL)
    )
    return leaves.withColumns(
        {"tile": tile, "label": F.col("doc_id"), "reason": priority}
    )


def _tiles_across_blocks(
    leaves: DataFrame, components: MaterializedTable, config: SimilarityConfig
) -> DataFrame:
    """Assign a tile to each block pair of a merged leaf, unless both are in its largest component.

    Leaves with the same pivot are merged across trees. Blocks are also paired with themselves, so
    the tiles cover every document pair in the merged leaf that is not yet connected.
    """
    merged_leaves = leaves.select(
        F.col("pivot").alias("node"), *MEMBER_COLUMNS
    ).distinct()
    labelled = checkpoint(
        relabel(merged_leaves, "doc_id", components, out="label"), "crowds"
    )
    largest = F.max(F.struct("count", "label"))
    largest_components = (
        labelled.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(F.sum("count"), largest["label"], largest["count"])
        .toDF("node", "size", "main", "n_main")
    )

    is_minor = F.col("label") != F.col("main")
    block = F.col("block")
    other_block = F.col("other")
    n_minor_blocks = slice_count(F.col("size") - F.col("n_main"), config.leaf_size)
    n_main_blocks = slice_count(F.col("n_main"), config.leaf_size)
    paired_blocks = F.sequence(
        F.lit(0), n_minor_blocks + F.when(is_minor, n_main_blocks).otherwise(0) - 1
    )
    return (
        join_lookup(labelled, save(largest_components, "leaf-majorities"), "node")
        .filter("n_main < size")
        .withColumn(
            "block",
            F.when(is_minor, _block(n_minor_blocks)).otherwise(
                n_minor_blocks + _block(n_main_blocks)
            ),
        )
        .withColumn("other", F.explode(paired_blocks))
        .withColumn(
            "tile",
            F.xxhash64(
                "node", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn("reason", F.lit(_REQUIRED))
    )


def _find_candidate_groups(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group documents with similar sketches in each tile, as ``group``, ``doc_id`` and ``reason``.

    The group id is a hash of its members, so a group found by several trees is verified only once.
    """
    max_distance = shingles.max_sketch_distance(config.percent / 100, _MISS_RATE)

    @lean
    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            tile, label, priority, doc_id, n_shingles, n_shared, *sketch = map(
                np.asarray, batch.columns
            )
            pairs = shingles.find_close_sketch_pairs(
                tile, label, np.stack(sketch), max_distance
            )
            max_overlap = n_shared[pairs].min(axis=0)
            is_candidate = 100 * max_overlap >= config.percent * (
                n_shingles[pairs].sum(axis=0) - max_overlap
            )
            rows, roots = find_component_roots(*pairs[:, is_candidate])
            group_ids = np.zeros(len(batch), np.uint64)
            np.add.at(group_ids, roots, splitmix64_mix(~doc_id[rows].view(np.uint64)))
            columns = [group_ids[roots].view(np.int64), doc_id[rows], priority[rows]]
            yield pa.record_batch(columns, ["group", "doc_id", "reason"])

    partitioned = tiles.select("tile", "label", "reason", *MEMBER_COLUMNS).repartition(
        "tile"
    )
    groups = partitioned.sortWithinPartitions("tile").mapInArrow(
        compare_sketches, "group long, doc_id long, reason int"
    )
    distinct_groups = groups.groupBy("group", "doc_id").agg(
        F.min("reason").alias("reason")
    )
    return checkpoint(distinct_groups, "groups")


def _verify_candidate_groups(
    groups: DataFrame,
    shingle_sets: DataFrame,
    components: MaterializedTable,
    config: SimilarityConfig,
    whole: bool = True,
) -> MaterializedTable:
    """Compare full shingle sets in groups that span components, and merge the matching components.

    If ``whole`` is false, only a few representatives of each component in a group are compared.
    """

    @lean
    def verify_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "group"):
            member_sets, labels = (
                Ragged.from_arrow(batch["shingles"]),
                batch["label"].to_numpy(),
            )
            by_group = Ragged(
                np.arange(len(batch)), run_offsets(batch["group"].to_numpy())
            )
            edges = [
                labels[rows][
                    shingles.find_similar_set_pairs(
                        member_sets.take(rows), config.percent
                    )
                ]
                for rows in by_group.rows()
            ]
            spanning_edges = find_component_roots(*np.concatenate(edges, axis=1))
            yield pa.record_batch(list(spanning_edges), ["label", "linked"])

    group_window = Window.partitionBy("group")
    members = relabel(groups.drop("reason"), "doc_id", components, out="label")
    should_verify = F.min("label").over(group_window) < F.max("label").over(
        group_window
    )
    if not whole:
        row_number = F.row_number().over(
            group_window.orderBy("label", F.xxhash64("group", "doc_id"))
        )
        should_verify &= (
            row_number - F.rank().over(group_window.orderBy("label"))
            < _REPRESENTATIVES_PER_COMPONENT
        )
    candidates = (
        members.withColumn("needed", should_verify)
        .filter("needed")
        .join(shingle_sets, "doc_id")
    )
    partitioned = candidates.repartition("group").sortWithinPartitions("group")
    edges = partitioned.mapInArrow(verify_groups, "label long, linked long")
    return merge_components(components, connected_components(edges))


def _merge_linked_components(
    leaves: DataFrame,
    shingle_sets: DataFrame,
    components: MaterializedTable,
    config: SimilarityConfig,
) -> MaterializedTable:
    """Merge the components of every matching pair of documents that shares a leaf."""
    groups = _find_candidate_groups(_tiles_within_blocks(leaves, config), config)
    early, required, optional = (
        groups.filter(F.col("reason") == priority)
        for priority in (_EARLY, _REQUIRED, _OPTIONAL)
    )
    components = _verify_candidate_groups(early, shingle_sets, components, config)
    large_leaves = leaves.filter(F.col("size") > config.leaf_size)
    if not large_leaves.isEmpty():
        components = _verify_candidate_groups(
            optional, shingle_sets, components, config, whole=False
        )
        required = required.union(
            _find_candidate_groups(
                _tiles_across_blocks(large_leaves, components, config), config
            )
        )
    return _verify_candidate_groups(required, shingle_sets, components, config)


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Return the document signatures and the connected components of their ids."""
    prepare_workers(docs.sparkSession)
    signatures = checkpoint(_compute_signatures(docs, config), "signatures")
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = valid_signatures.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies")
    )
    with_canonical = join_lookup(
        valid_signatures,
        save(digest_groups.filter("copies > 1").drop("copies"), "copies"),
        "digest",
    )
    components = connected_components(
        with_canonical.select("doc_id", F.col("first.doc_id").alias("original"))
    )
    distinct_signatures = with_canonical.filter("first IS NULL OR first.row = row")

    shingle_sets = _get_candidate_shingles(docs, distinct_signatures, config)
    candidates = (
        join_lookup(
            distinct_signatures,
            save(_count_shared_values(shingle_sets, F.col("shingles")), "shared"),
            "doc_id",
        )
        .filter(100 * F.col("n_shared") >= config.percent * F.col("n_shingles"))
        .withColumn("n_shared", F.least("n_shared", "n_shingles"))
    )
    candidates = checkpoint(candidates.select(*MEMBER_COLUMNS, "tokens"), "hopeful")
    leaves = assign_leaves(
        candidates, config.percent, config.recall, config.leaf_size, config.seed
    )
    return signatures, _merge_linked_components(
        leaves, shingle_sets, components, config
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each integer ``doc_id`` and ``text``.

    The full text is split on ASCII whitespace, with A to Z lower-cased. A text with too few words
    for a shingle uses its whole word sequence as one. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if it equals the row's id. The similarity threshold is
    inclusive. Shingles are compared by 64-bit hashes.

    A null text, or one without words, has no shingles and no matches. A row with a null id matches
    nothing, has a null component and is kept. Rows that share an id, including duplicate rows, each
    get a result and count as one document, which can match on any of its texts. Other columns are
    ignored, and empty input gives an empty result.
    """
    signatures, components = _cluster_documents(docs, config)
    labelled = relabel(
        signatures.select("doc_id", "n_shingles"),
        "doc_id",
        components,
        out="component_id",
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unchanged rows that :func:`cluster_near_duplicates` keeps, deduplicated by id."""
    signatures, components = _cluster_documents(docs, config)
    duplicate_ids = (
        signatures.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    drop_flags = (
        components.df.select("doc_id", F.lit(True).alias("dropped"))
        .union(duplicate_ids.select("doc_id", F.lit(False)))
        .groupBy("doc_id")
        .agg(F.max("dropped").alias("dropped"))
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long"))
    flagged_docs = join_lookup(keyed_docs, save(drop_flags, "fates"), "doc_id")
    retained_docs = flagged_docs.filter("dropped IS NULL").select("doc.*")
    if duplicate_ids.isEmpty():
        return retained_docs
    canonical_doc = F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    return retained_docs.union(
        flagged_docs.filter("NOT dropped")
        .groupBy("doc_id")
        .agg(canonical_doc)
        .select("doc.*")
    )
