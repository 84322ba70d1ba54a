"""An adaptive, context-mixing range coder for token ids, in independent blocks.

Four models predict the next id in a block:

* order 2 predicts the id that last followed the previous two ids;
* order 1 predicts the id that last followed the previous id;
* order 0 weights each id in the block by its frequency so far;
* a uniform model over the whole vocabulary covers ids not yet seen in the block.

The coder narrows its range using their weighted sum, then moves each weight towards its model's
share of the observed id's probability. Every block starts with fresh state and has a checksum, so
it can be decoded and verified independently. Coding is vectorized with one lane per block, so numpy
runs one step per block position. Only exactly rounded operations are used, so results are identical
across machines.
"""

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np

from daywright.errors import DaywrightError
from daywright.llm.support.arrays import Ragged, lengths_to_offsets, run_starts

IDS_PER_BLOCK = 4096
# Avoid a power of two, which would map table rows to the same cache lines.
LANES = 2000
ID_DTYPE = np.dtype("<u4")
WORD_DTYPE = np.dtype("<u4")

# Probabilities are integer multiples of 2 ** -24, which float32 represents exactly.
_TOTAL_BITS = np.uint64(24)
_WORD_BITS = np.uint64(32)
_WORD_LIMIT = np.uint64(1 << 32)
_MAX_VOCABULARY_SIZE = 1 << 22
_MAX_BLOCK_LENGTH = 1 << 14
_PAIR_CONTEXTS = 1 << 12
_MIN_ADAPTATION_RATE = 1 / 100
_MIN_WEIGHT = 0.002
_STRIP_SIZE = 32


class CorruptDataError(DaywrightError):
    """Stored bytes do not match their checksum."""


class EncodedBlocks(NamedTuple):
    """The encoded 32-bit words of each block, and the CRC-32 of its ids."""

    words: Ragged
    checksums: np.ndarray


class _Mixer:
    """A context-mixing model that advances many blocks in lockstep.

    Each block maps its ids to symbols numbered from 1, in order of first appearance. Tables have a
    row per symbol or context and a column per lane. ``_weights`` and ``_units`` have a row for each
    of the four models. Observed symbols are recorded in ``symbols``, which has a row per position,
    and must not exceed ``max_symbol``.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int, vocab_size: int):
        self.symbols = symbols
        num_lanes = symbols.shape[1]
        self._next_symbol = np.ones(num_lanes, np.uint16)
        self._first_uncounted = np.ones(num_lanes, np.uint16)
        self._step = 0
        self._lane = np.arange(num_lanes, dtype=np.int32)
        self._lanes = num_lanes
        self._counts = np.ones((max_symbol + 2, num_lanes), np.uint16)
        self._below = np.zeros_like(self._counts)
        self._after_one = np.zeros(self._counts.size, np.uint16)
        self._after_two = np.zeros(_PAIR_CONTEXTS * num_lanes, np.uint16)
        self._one = self._two = self._lane
        self._latest = np.zeros(num_lanes, np.uint16)
        self._guesses = np.zeros((2, num_lanes), np.uint16)
        self._weights = np.full((4, num_lanes), 0.25, np.float32)
        self._evidence = np.zeros((4, 2, num_lanes), np.float32)
        budget = 0.999 * ((1 << int(_TOTAL_BITS)) - vocab_size - 2 * _MAX_BLOCK_LENGTH)
        self._budgets = np.full((4, num_lanes), budget, np.float32)
        self._budgets[3] /= vocab_size

    def cells(self, symbols: np.ndarray) -> np.ndarray:
        """Return the flat table index of each lane's symbol."""
        indices = symbols.astype(np.int32)
        indices *= self._lanes
        indices += self._lane
        return indices.astype(np.intp)

    def _recount(self) -> None:
        """Refresh the order-0 counts each time the position doubles.

        Between refreshes, a new symbol has a count of one.
        """
        counts = self._counts.ravel()
        for symbols in self.symbols[self._step // 2 : self._step]:
            counts[self.cells(symbols)] += symbols < self._first_uncounted
            self._first_uncounted += symbols == self._first_uncounted
        self._reach = min(
            int(self._next_symbol.max()) + max(self._step, 1), len(self._counts)
        )
        for symbol in range(1, self._reach):
            np.add(
                self._below[symbol - 1],
                self._counts[symbol - 1],
                out=self._below[symbol],
            )
        self._occurrences = self._below.take(self.cells(self._next_symbol)).astype(
            np.float32
        )

    def predict(self) -> None:
        """Compute this position's predictions and each model's probability mass per count."""
        if not self._step & (self._step - 1):
            self._recount()
        order1 = self._after_one.take(self._one)
        order2 = self._after_two.take(self._two)
        self._guesses[0] = order2 + order1 * (order2 == 0)
        self._guesses[1] = order1
        units = self._weights * self._budgets
        units[2] /= self._occurrences
        self._units = np.ceil(units, out=units)

    def observe(self, symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Update the model with the observed ids and return their interval starts and widths."""
        indices = self.cells(symbols)
        is_new = symbols == self._next_symbol
        cum_freq = self._evidence[:, 0]
        freq = self._evidence[:, 1]
        cum_freq[:2], freq[:2] = self._guesses < symbols, self._guesses == symbols
        cum_freq[2], freq[2] = (
            self._below.take(indices),
            self._counts.take(indices) - is_new,
        )
        cum_freq[3], freq[3] = ids, is_new
        cum_freq[3] *= freq[3]
        self._occurrences += freq[3]
        self._evidence *= self._units[:, None]
        interval = np.add.reduce(self._evidence)

        rate = max(1 / (self._step + 3), _MIN_ADAPTATION_RATE)
        self._weights *= 1 - rate
        self._weights += freq * (rate * (1 - 4 * _MIN_WEIGHT) / interval[1])
        self._weights += rate * _MIN_WEIGHT
        self._after_one[self._one] = self._after_two[self._two] = symbols
        self._one = indices
        self._two = self.cells((self._latest * 2531 + symbols) & (_PAIR_CONTEXTS - 1))
        self.symbols[self._step] = self._latest = symbols
        self._next_symbol += is_new
        self._step += 1
        return interval.astype(np.int32).astype(np.uint64)


class _SearchableMixer(_Mixer):
    """A mixer for decoding that can also look up the id whose interval contains a point."""

    def _recount(self) -> None:
        super()._recount()
        counts = self._counts[: self._reach]
        symbols = np.tile(np.arange(self._reach, dtype=np.uint16), _STRIP_SIZE)
        offsets = lengths_to_offsets(counts.sum(axis=0, dtype=np.int64))
        self._by_occurrence, self._lane_starts = (
            np.empty(offsets[-1], np.uint16),
            offsets[:-1],
        )
        for start in range(0, self._lanes, _STRIP_SIZE):
            strip = counts[:, start : start + _STRIP_SIZE].T.ravel()
            repeated = symbols[: len(strip)].repeat(strip)
            self._by_occurrence[offsets[start] : offsets[start] + len(repeated)] = (
                repeated
            )

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each point, and the id it represents if the symbol is new."""
        units, (order2, order1) = self._units, self._guesses
        prediction_offsets = points - units[2] * self._below.take(
            self.cells(self._guesses)
        )
        prediction_offsets[0] -= units[1] * (order1 < order2)
        prediction_offsets[1] -= units[0] * (order1 >= order2)
        prediction_offsets = np.minimum(np.maximum(prediction_offsets, 0), units[:2])
        remainder = points - prediction_offsets[0] - prediction_offsets[1]
        occurrence = np.minimum(remainder / units[2], self._occurrences).astype(np.intp)
        ids = np.floor((remainder - units[2] * self._occurrences) / units[3])
        return self._by_occurrence.take(self._lane_starts + occurrence), ids


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in strips that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP_SIZE):
        result[:, start : start + _STRIP_SIZE] = matrix[start : start + _STRIP_SIZE].T
    return result


def _iter_ids_by_position(ids: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """Yield every block's id at each position, padding the last block with the last id."""
    block_starts = np.arange(0, len(ids), steps)[:, None]
    for start in range(0, steps, _STRIP_SIZE):
        yield from ids.take(
            block_starts + np.arange(start, min(start + _STRIP_SIZE, steps)),
            mode="clip",
        ).T


def _ids_to_symbols(ids: np.ndarray, steps: int, vocab_size: int) -> np.ndarray:
    """Number the distinct ids of each block from 1, in order of first appearance."""
    block_starts = range(0, len(ids), steps)
    symbols = np.empty((len(block_starts), steps), np.uint16)
    positions = np.arange(steps, dtype=np.uint16)
    first_pos_by_id = np.empty(vocab_size, np.uint16)
    for start, block_symbols in zip(block_starts, symbols):
        block = ids[start : start + steps].astype(np.intp)
        if len(block) < steps:
            block = np.pad(block, (0, steps - len(block)), "edge")
        first_pos_by_id[block] = steps
        np.minimum.at(first_pos_by_id, block, positions)
        first_pos = first_pos_by_id.take(block)
        block_symbols[:] = np.cumsum(first_pos == positions, dtype=np.uint16).take(
            first_pos
        )
    return symbols


def _symbols_to_ids(symbols: np.ndarray, ids_if_new: np.ndarray) -> np.ndarray:
    """Map each block's symbols back to the ids decoded at their first appearance."""
    blocks = np.empty(symbols.shape, ids_if_new.dtype)
    for lane, block_symbols in enumerate(symbols):
        first_pos = np.flatnonzero(run_starts(np.maximum.accumulate(block_symbols)))
        blocks[lane] = ids_if_new[first_pos, lane].take(block_symbols - 1, mode="clip")
    return blocks


def _iter_intervals(
    ids: np.ndarray, steps: int, vocab_size: int
) -> Iterator[np.ndarray]:
    """Yield the interval start and width of every block's id at each position."""
    symbols = _blocked_transpose(_ids_to_symbols(ids, steps, vocab_size))
    model = _Mixer(symbols, int(symbols.max()), vocab_size)
    for observation in zip(symbols, _iter_ids_by_position(ids, steps)):
        model.predict()
        yield model.observe(*observation)


def _encode_lanes(ids: np.ndarray, steps: int, vocab_size: int) -> Ragged:
    num_lanes = -(-len(ids) // steps)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    # One row per emitted word. Carries accumulate in the upper 32 bits and propagate at the end.
    words = np.zeros((steps + 3, num_lanes), np.uint64)
    flat_words = words.ravel()
    cursor = np.arange(num_lanes)
    for interval in _iter_intervals(ids, steps, vocab_size):
        start, width = interval * (width >> _TOTAL_BITS)
        low += start
        flat_words[cursor[(low < start).nonzero()] - num_lanes] += 1
        renorm_lanes = (width < _WORD_LIMIT).nonzero()
        prev_low = low[renorm_lanes]
        write_pos = cursor[renorm_lanes]
        flat_words[write_pos], low[renorm_lanes] = (
            prev_low >> _WORD_BITS,
            prev_low << _WORD_BITS,
        )
        cursor[renorm_lanes] = write_pos + num_lanes
        width[renorm_lanes] <<= _WORD_BITS
    flat_words[cursor], flat_words[cursor + num_lanes] = (
        low >> _WORD_BITS,
        low % _WORD_LIMIT,
    )
    lengths = cursor // num_lanes + 2
    for row in range(lengths.max() - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    by_lane = words[: lengths.max()].astype(WORD_DTYPE).T
    return Ragged(
        by_lane[np.arange(lengths.max()) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _decode_lanes(words: Ragged, steps: int, vocab_size: int) -> np.ndarray:
    num_lanes = len(words.offsets) - 1
    model = _SearchableMixer(np.zeros((steps, num_lanes), np.uint16), steps, vocab_size)
    high_word, low_word = (words.values.take(words.offsets[:-1] + i) for i in (0, 1))
    code = high_word.astype(np.uint64) << _WORD_BITS | low_word
    cursor = words.offsets[:-1] + 2
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    ids_if_new = np.empty((steps, num_lanes), np.min_scalar_type(vocab_size - 1))
    for step in range(steps):
        model.predict()
        unit = width >> _TOTAL_BITS
        symbols, ids = model.locate(
            ((code // unit).astype(np.int32) & 0xFFFFFF).astype(np.float32)
        )
        ids_if_new[step] = ids.astype(np.int32)
        start, width = model.observe(symbols, ids) * unit
        code -= start
        renorm_lanes = (width < _WORD_LIMIT).nonzero()
        read_pos = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words.values.take(
            read_pos, mode="clip"
        )
        width[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = read_pos + 1
    symbols = model.symbols
    del model
    return _symbols_to_ids(_blocked_transpose(symbols), ids_if_new)


def encode(
    ids: np.ndarray, vocab_size: int, block_size: int = IDS_PER_BLOCK
) -> EncodedBlocks:
    """Encode a non-empty array of ids below ``vocab_size``, in blocks of ``block_size`` ids."""
    if not (
        0 < vocab_size <= _MAX_VOCABULARY_SIZE and 0 < block_size <= _MAX_BLOCK_LENGTH
    ):
        raise ValueError("the vocabulary or the blocks are too large for this coder")
    if ids.max() >= vocab_size:
        raise ValueError(f"the id {ids.max()} lies outside the vocabulary")
    encoded_chunks = []
    for start in range(0, len(ids), LANES * block_size):
        chunk = ids[start : start + LANES * block_size]
        encoded_chunks.append(
            _encode_lanes(chunk, min(block_size, len(chunk)), vocab_size)
        )
    lengths = np.concatenate([chunk.lengths for chunk in encoded_chunks])
    words = Ragged(
        np.concatenate([chunk.values for chunk in encoded_chunks]),
        lengths_to_offsets(lengths),
    )
    return EncodedBlocks(words, _block_checksums(ids, block_size))


def decode(
    encoded: EncodedBlocks, count: int, vocab_size: int, block_size: int = IDS_PER_BLOCK
) -> np.ndarray:
    """Decode ``count`` ids from consecutive blocks.

    Raises ``CorruptDataError`` on a checksum mismatch.
    """
    ids = np.empty(count, ID_DTYPE)
    for block in range(0, len(encoded.checksums), LANES):
        chunk = ids[block * block_size : (block + LANES) * block_size]
        words = Ragged(
            encoded.words.values, encoded.words.offsets[block : block + LANES + 1]
        )
        chunk[:] = _decode_lanes(
            words, min(block_size, len(chunk)), vocab_size
        ).ravel()[: len(chunk)]
    corrupt_blocks = np.flatnonzero(
        _block_checksums(ids, block_size) != encoded.checksums
    )
    if len(corrupt_blocks):
        raise CorruptDataError(
            f"the ids of blocks {corrupt_blocks.tolist()} fail their checksums"
        )
    return ids


def _block_checksums(ids: np.ndarray, block_size: int) -> np.ndarray:
    blocks = (
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    )
    return np.array([crc32(block.astype(ID_DTYPE)) for block in blocks], WORD_DTYPE)
