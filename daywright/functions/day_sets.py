"""Sets of days within a month, encoded as ``bigint`` bitmasks with day 1 in the lowest bit.

With a month's business days in one bitmask, ranking, counting and finding the first and last are
bitwise operations. Calendars can then be shuffled and broadcast as one row per month.
All days are 1-based days of the month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEEKLY_BITMASK = sum(1 << (day - 1) for day in (1, 8, 15, 22, 29))


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)


def empty() -> Column:
    """Return a mask with no days set."""
    return F.lit(0).cast("bigint")


def single_day_mask(day: Column) -> Column:
    """Return a mask with only ``day`` set."""
    return _shift_left(1, day - 1)


def through(day: Column) -> Column:
    """Return a mask of days 1 through ``day``, which is empty if ``day`` is 0."""
    return _shift_left(1, day) - 1


def weekly_mask_from(day: Column) -> Column:
    """Return a mask of ``day`` and its next four weekly repeats, which may run past month end."""
    return _shift_left(_WEEKLY_BITMASK, day - 1)


def without(mask: Column, excluded_mask: Column) -> Column:
    """Return the days in ``mask`` that are not in ``excluded_mask``."""
    return mask.bitwiseAND(F.bitwise_not(excluded_mask))


def contains(mask: Column, day: Column) -> Column:
    """Return whether ``day`` is set in ``mask``."""
    return F.bit_get(mask, day - 1) == 1


def size(mask: Column) -> Column:
    """Count the days in ``mask``."""
    return F.bit_count(mask)


def count_days_through(mask: Column, day: Column) -> Column:
    """Count the days in ``mask`` up to and including ``day``."""
    return size(mask.bitwiseAND(through(day)))


def first(mask: Column) -> Column:
    """Return the earliest day in ``mask``, or null if it is empty."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseXOR(mask - 1)))


def last(mask: Column) -> Column:
    """Return the latest day in ``mask``, or null if it is empty."""
    return F.when(mask != 0, F.length(F.bin(mask)))


def nth(mask: Column, n: Column) -> Column:
    """Return the ``n``-th day in ``mask`` (1-based), or null if ``n`` is out of range."""
    bit_string = F.reverse(F.bin(mask))
    prefix = F.call_function(
        "substring_index", bit_string, F.lit("1"), n.try_cast("int")
    )
    return F.when(n.between(1, size(mask)), F.length(prefix) + 1)
