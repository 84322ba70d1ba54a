"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywright.llm.support.frames import join_lookup, save

MAX_LABELS = 500
_OVERSAMPLING_FACTOR = 1.2


def sample_texts(
    labelled_df: DataFrame,
    max_per_label: int,
    seed: int,
    excerpt_fn: Callable[[Column, Column], Column] | None = None,
) -> dict[object, pa.Array]:
    """Sample up to ``max_per_label`` distinct ``text`` values per ``label``, in a seeded order.

    Sampling is hash-based, so duplicates and row order do not affect the result. If given,
    ``excerpt_fn(text, label_sample_size)`` shortens texts before they are collected to the driver.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / 2**53
    hashed_df = labelled_df.select(
        "label", "text", hash_fraction.alias("draw")
    ).dropna()
    label_counts = save(
        hashed_df.groupBy("label").agg(F.approx_count_distinct("draw").alias("n")),
        "labels",
    )
    if label_counts.rows > MAX_LABELS:
        raise ValueError(
            f"found {label_counts.rows} different labels; the most is {MAX_LABELS}"
        )

    target_size = int(_OVERSAMPLING_FACTOR * max_per_label) + 20
    sampled_df = join_lookup(hashed_df, label_counts, "label").filter(
        F.col("draw") * F.col("n") < target_size
    )
    if excerpt_fn:
        sampled_df = sampled_df.withColumn(
            "text", excerpt_fn(F.col("text"), F.least("n", F.lit(max_per_label)))
        )
    sample = (
        sampled_df.drop("n")
        .distinct()
        .limit(2 * target_size * label_counts.rows)
        .toArrow()
        .sort_by("draw")
    )
    return {
        label: sample.filter(pc.field("label") == label)["text"][
            :max_per_label
        ].combine_chunks()
        for label in sorted(sample["label"].unique().to_pylist())
    }
