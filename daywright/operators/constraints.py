"""Audit any table against not-null, unique-key and length constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from daywright.functions.columns import nested_literal, total
from daywright.operators.counting import aggregate_id_blocks

Key = str | Sequence[str]


def _repeats(keys: DataFrame) -> DataFrame:
    """Return partial counts, as ``_repeats``, that sum to the number of duplicates in ``keys``."""
    int_cols = [
        field.name for field in keys.schema if isinstance(field.dataType, IntegralType)
    ]
    if not int_cols:
        return keys.groupBy(keys.columns).agg((F.count("*") - 1).alias("_repeats"))
    blocks = aggregate_id_blocks(
        keys, int_cols[0], [name for name in keys.columns if name != int_cols[0]]
    )
    return blocks.withColumn("_repeats", F.col("_rows") - F.coalesce("_ids", F.lit(1)))


def check_constraints(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[Key] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per constraint with ``check_name``, ``column_name`` and ``violations``.

    ``not_null`` counts null values, and ``max_length`` counts values with more code points than the
    limit. These checks share one scan. ``unique`` counts duplicates after the first row of each
    key, treating nulls as equal. Keys may be composite and are pre-aggregated before the shuffle.
    """
    violation_conditions = {("not_null", name): F.isnull(name) for name in not_null}
    for name, limit in (max_length or {}).items():
        violation_conditions["max_length", name] = F.length(name) > limit

    reports = []
    if violation_conditions:
        counts = df.agg(
            F.array(*map(F.count_if, violation_conditions.values())).alias("counts")
        )
        checks, names = (
            nested_literal(labels, "array<string>")
            for labels in zip(*violation_conditions)
        )
        reports.append(counts.select(F.inline(F.arrays_zip(checks, names, "counts"))))
    for key in unique:
        key_cols = [key] if isinstance(key, str) else list(key)
        duplicate_counts = _repeats(df.select(key_cols))
        reports.append(
            duplicate_counts.agg(
                F.lit("unique"), F.lit(",".join(key_cols)), total("_repeats")
            )
        )
    if not reports:
        raise ValueError("there is no constraint to check")
    return reduce(DataFrame.union, reports).toDF(
        "check_name", "column_name", "violations"
    )
