"""Word shingle sets, their MinHash tokens, and pairwise similarity within small groups."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from daywright.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64_mix,
)
from daywright.llm.support.words import WHITESPACE_FOLDING_TABLE, Words

NUM_PERMUTATIONS = 128
# A sketch stores two bits per token: two 64-bit words of first bits, then two of second bits.
SKETCH_COLUMNS = ["sketch0", "sketch1", "sketch2", "sketch3"]
_HASH_MULTIPLIER = 0xD1342543DE82EF95
_COLUMNS_PER_CHUNK = 1 << 13


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = Words.split(texts, WHITESPACE_FOLDING_TABLE).hashes()
    padding = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_size - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    windows = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        windows *= _HASH_MULTIPLIER
        windows += padded[shift : shift + len(windows)]

    counts = np.maximum(word_hashes.lengths + padding - shingle_size + 1, 0)
    valid_starts = concat_ranges(
        lengths_to_offsets(word_hashes.lengths + padding)[:-1], counts
    )
    shingles = Ragged(
        splitmix64_mix(windows[valid_starts]).view(np.int64), lengths_to_offsets(counts)
    )
    for row in shingles.rows():
        row.sort()
    is_first = run_starts(shingles.values)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), shingles.offsets)
    return Ragged(shingles.values[is_first], shingles.offsets - duplicates_before)


def compute_minhash_tokens(sets: Ragged, seed: int) -> np.ndarray:
    """Return each set's minimum under each of 128 seeded permutations, or 0 for an empty set."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=NUM_PERMUTATIONS, dtype=np.uint32
        )
        | 1
    )
    members = sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty]
    tokens = np.zeros((len(sets.lengths), NUM_PERMUTATIONS), np.uint32)
    tokens[non_empty] = np.transpose(
        [np.minimum.reduceat(members * m, starts) for m in multipliers]
    )
    return tokens


def build_sketches(tokens: np.ndarray) -> np.ndarray:
    """Pack each row of ``tokens`` into a 2-bit MinHash sketch, a column of four 64-bit words."""
    mixed = splitmix64_mix(tokens.astype(np.uint64)).astype(np.uint8)
    return np.packbits(np.hstack([mixed & 1, mixed & 2]), axis=1).view(np.int64).T


def binomial_bound(trials: int, p: float, miss_rate: float) -> int:
    """Return the smallest success count that is exceeded with probability at most ``miss_rate``."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))


def max_sketch_distance(similarity: float, miss_rate: float) -> int:
    """Return the number of differing tokens to allow between two sketches.

    A pair with the given ``similarity`` is missed with probability at most ``miss_rate``.
    """
    return binomial_bound(NUM_PERMUTATIONS, 0.75 * (1 - similarity), miss_rate)


def find_close_sketch_pairs(
    tiles: np.ndarray, labels: np.ndarray, sketches: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find same-tile row pairs with different labels and at most ``max_distance`` differing tokens."""
    pairs = [np.empty((2, 0), np.int64)]
    sketches = sketches.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    left, offset = np.arange(len(tiles)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        rows = left[labels[left] != labels[left + offset]]
        diff_bits = sketches.take(rows, axis=1) ^ sketches.take(rows + offset, axis=1)
        rows = rows[
            np.bitwise_count(diff_bits[:2] | diff_bits[2:]).sum(axis=0) <= max_distance
        ]
        pairs.append(np.stack([rows, rows + offset]))
        offset += 1
    return np.concatenate(pairs, axis=1)


def find_similar_set_pairs(sets: Ragged, min_percent: int) -> np.ndarray:
    """Find row pairs whose exact Jaccard similarity is at least ``min_percent`` percent."""
    order = np.argsort(sets.values)
    is_first = run_starts(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = sets.lengths
    num_columns = np.count_nonzero(is_first[is_shared])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_columns, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        membership = np.zeros(
            (len(sizes), min(_COLUMNS_PER_CHUNK, num_columns - start)), np.float32
        )
        membership[rows[chunk], columns[chunk] - start] = 1
        intersections += membership @ membership.T
    is_similar = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    return np.stack(np.nonzero(np.triu(is_similar & (intersections > 0), 1)))
