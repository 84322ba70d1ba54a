"""Deduplicate, upsert and update rows by key, returning new DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywright.errors import ConstraintViolation
from daywright.functions.columns import require_new_columns, total
from daywright.operators.skew import lookup_join, row_bytes


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique within a key.

    This uses an aggregation, so each task shuffles at most one row per key.
    """
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, matching ``keys`` with null-safe equality."""
    changed_keys = updates.select(
        *(F.col(key).alias(f"_changed_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in keys]
    return target.join(changed_keys, join_condition, "left_anti").unionByName(updates)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str],
    matched_col: str | None = None,
) -> DataFrame:
    """Update ``columns`` of ``target`` from the ``source`` row with the same join key.

    Matched rows take the source values, including nulls. Unmatched rows are unchanged, and null
    keys never match. If given, ``matched_col`` is added to flag the matched rows. The source is
    validated first, and duplicate keys raise :class:`ConstraintViolation`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if missing := set(map(str.lower, columns)) - set(map(str.lower, target.columns)):
        raise ValueError(f"the target has no columns {sorted(missing)}")
    source = source.select(*keys, *columns).dropna(subset=keys)

    key_stats = source.groupBy(*keys).agg(
        (F.count("*") - 1).alias("_repeats"), F.sum(row_bytes(source)).alias("_bytes")
    )
    n_dupes, size_bytes = key_stats.agg(total("_repeats"), total("_bytes")).first()
    if n_dupes:
        raise ConstraintViolation(
            "the source of the update", {f"unique {','.join(keys)}": n_dupes}
        )

    new = F.col("_new")
    updates = {
        name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
        for name in columns
    }
    if matched_col is not None:
        require_new_columns(target, [matched_col])
        updates[matched_col] = new.isNotNull()
    packed_source = source.select(*keys, F.struct(*columns).alias("_new"))
    joined = lookup_join(target, packed_source, keys, size_bytes).select(
        *target.columns, new
    )
    return joined.withColumns(updates).drop("_new")
