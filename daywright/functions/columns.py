"""Column expression helpers shared across the library."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from lists and dicts, since ``lit`` cannot build structs."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient as a ``bigint``, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def has_any_bits(mask: Column, bits: Column | int) -> Column:
    """Return whether ``mask`` has at least one of ``bits`` set."""
    return mask.bitwiseAND(bits) != 0


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    return F.when(start <= end, F.sequence(start, end))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown past this point without changing the rows.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would
    re-parse a string for every reference to the parsed value.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def require_new_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` already has any of ``names``, ignoring case as Spark does."""
    existing = {name.lower() for name in df.columns}
    conflicts = [name for name in names if name.lower() in existing]
    if conflicts:
        raise ValueError(
            f"the input already has {conflicts}; pass a prefix or another output name"
        )
