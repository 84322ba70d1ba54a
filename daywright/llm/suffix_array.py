"""A suffix array over ids, built by prefix doubling and searched for many patterns at once."""

import numpy as np

from daywright.llm.support.arrays import run_starts


class SuffixArray:
    """``order`` lists the suffixes of ``ids`` in ascending order. The last id must be unique."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        num_ids = len(ids)
        bits_per_id = max(1, int(ids.max()).bit_length())
        prefix_length = min(63 // bits_per_id, num_ids)
        keys = np.zeros(num_ids, np.int64)
        for shift in range(prefix_length):
            keys <<= bits_per_id
            keys[: num_ids - shift] += ids[shift:]
        self.order = np.argsort(keys)

        # Re-sort only the suffixes that are still tied, doubling the prefix length each round.
        slots = np.arange(num_ids)
        keys = keys[self.order]
        rank = np.empty(num_ids, np.int64)
        while len(slots):
            is_first = run_starts(keys)
            rank[self.order[slots]] = np.maximum.accumulate(slots * is_first)
            slots = slots[~(is_first & np.roll(is_first, -1))]
            tied = self.order[slots]
            keys = rank[tied] * num_ids + rank[tied + prefix_length]
            key_order = np.argsort(keys)
            self.order[slots], keys = tied[key_order], keys[key_order]
            prefix_length *= 2

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, next_ids: np.ndarray
    ) -> np.ndarray:
        """Narrow each range to the suffixes that continue with its id in ``next_ids``.

        Ranges must be half-open and non-empty, and the suffixes in each must share a prefix of
        ``depth`` ids. Both new bounds are found by binary search.
        """
        targets = np.stack([next_ids, next_ids + 1])
        start = np.stack([low, low])
        end = np.stack([high, high])
        for _ in range(int((high - low).max()).bit_length()):
            mid = (start + end) >> 1
            mid_ids = self.ids[self.order[np.minimum(mid, high - 1)] + depth]
            is_smaller = (mid < end) & (mid_ids < targets)
            start = np.where(is_smaller, mid + 1, start)
            end = np.where(is_smaller, end, mid)
        return start
