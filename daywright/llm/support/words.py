"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daywright.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    splitmix64_mix,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def make_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_ASCII = [chr(code) for code in range(128)]
WHITESPACE_FOLDING_TABLE = make_folding_table(string.whitespace)
PUNCTUATION_FOLDING_TABLE = make_folding_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
NON_LETTER_FOLDING_TABLE = make_folding_table(
    "".join(char for char in _ASCII if not char.isalpha())
)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(rows: Ragged) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.offsets) - 1, buffers)


def _text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1


def text_portions(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, keeping working memory independent of batch size."""
    return (texts[chunk] for chunk in chunk_slices(_text_sizes(texts), max_bytes))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size, as :func:`text_portions` would split the concatenated input.

    This keeps fixed per-chunk overhead from growing when the input batches are small.
    """
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += _text_sizes(batch["text"]).sum()
        if pending_bytes > max_bytes:
            combined = pa.concat_batches(pending)
            sizes = _text_sizes(combined["text"])
            *full_chunks, remainder = chunk_slices(sizes, max_bytes)
            pending = [combined[remainder]]
            pending_bytes = sizes[remainder].sum()
            yield from (combined[chunk] for chunk in full_chunks)
    if pending:
        yield pa.concat_batches(pending)


def fold_texts(texts: pa.Array, folding_table: bytes) -> Ragged:
    """Prefix each text with a space and translate it with a :func:`make_folding_table` table."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = to_utf8_bytes(pc.binary_join_element_wise(space, raw, empty))
    return Ragged(
        np.frombuffer(data.tobytes().translate(folding_table), np.uint8), offsets
    )


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, folding_table: bytes) -> "Words":
        """Split texts into words on the separators of a :func:`make_folding_table` table."""
        data, text_offsets = fold_texts(texts, folding_table)
        data = np.append(data, np.full(8, SPACE, np.uint8))
        in_word = data != SPACE
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = bounds[::2] + 1
        return cls(
            data,
            starts,
            bounds[1::2] - bounds[::2],
            np.searchsorted(starts, text_offsets),
        )

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            Ragged(self.data[self.data != SPACE], lengths_to_offsets(self.lengths))
        )

    def hashes(self) -> Ragged:
        """Return each text's 64-bit word hashes. Whole words are hashed, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = splitmix64_mix(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            return splitmix64_mix(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_chunks)
            offset = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
            tail_hashes = hash_chunks(
                self.starts[word_idx] + offset, self.lengths[word_idx] - offset
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
            )
        return Ragged(hashes, self.offsets)
