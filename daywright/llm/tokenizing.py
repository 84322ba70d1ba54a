"""Encode texts as token ids with the ``tokenizers`` library, caching results per distinct word."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daywright.llm.support.arrays import Ragged, lengths_to_offsets, concat_ranges
from daywright.llm.support.words import SPACE, to_binary_array, to_utf8_bytes

_MOST_REMEMBERED_BYTES = 24 << 20
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 32
_WORDS_PER_CHUNK = 1 << 15
# Share NumPy's allocator. Arrow's default pool retains freed hash tables, which NumPy cannot reuse.
_MEMORY_POOL = pa.system_memory_pool()
# Tokenizer options that make a word's token ids depend on more than its own bytes.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)


def find_split_points(texts: Ragged) -> np.ndarray:
    """Return byte offsets where texts can be split without changing byte-level pre-tokenization.

    A pre-token never extends from a visible character into a space or newline, or from a letter
    into a comma or period, and never depends on the preceding text.
    """
    data = texts.values
    candidates = np.flatnonzero(
        (data == SPACE) | (data == ord("\n")) | (data | 2 == ord("."))
    )
    prev_bytes = data.take(candidates - 1)
    after_letter = (prev_bytes | 32) - ord("a") < 26
    is_safe = after_letter | ((data.take(candidates) <= SPACE) & (prev_bytes > SPACE))
    non_ascii = np.flatnonzero(prev_bytes > 127)
    is_safe[non_ascii] &= ~np.isin(
        data.take(candidates[non_ascii] - 2), _MULTIBYTE_SPACE_BYTES
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[candidates] = is_safe
    split_mask[texts.offsets] = True
    return np.flatnonzero(split_mask)


def _gather_token_ids(token_ids: Ragged, indices: np.ndarray) -> Ragged:
    """Compute ``token_ids.take(indices)`` in chunks to limit peak memory.

    A single ``take`` needs many times the memory of its result.
    """
    offsets = lengths_to_offsets(token_ids.lengths[indices])
    values = np.empty(offsets[-1], token_ids.values.dtype)
    for i in range(0, len(indices), _WORDS_PER_CHUNK):
        bounds = offsets[i : i + _WORDS_PER_CHUNK + 1]
        starts = token_ids.offsets.take(indices[i : i + _WORDS_PER_CHUNK])
        values[bounds[0] : bounds[-1]] = token_ids.values.take(
            concat_ranges(starts, np.diff(bounds))
        )
    return Ragged(values, offsets)


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    With a plain byte-level tokenizer, texts are split into words, whose token ids are stored in a
    cache bounded by size in bytes. Any other tokenizer receives the full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.vocabulary = max(vocab.values()) + 1
        self._id_type = np.min_scalar_type(self.vocabulary - 1)
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(self.vocabulary, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._by_words = self._may_cut(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null text produces an empty sequence."""
        data = to_utf8_bytes(texts)
        if not self._by_words:
            return self._ask(to_binary_array(data))
        split_points = find_split_points(data)
        words = pc.dictionary_encode(
            to_binary_array(Ragged(data.values, split_points)), memory_pool=_MEMORY_POOL
        )
        ids = _gather_token_ids(
            self._recall(words.dictionary), words.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(split_points, data.offsets)]
        )

    @staticmethod
    def _may_cut(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        contents = to_utf8_bytes(
            pa.array([f"a{token['content']}" for token in added_tokens], pa.string())
        )
        model = config["model"]
        return (
            not config.get("normalizer")
            and "merges" in model
            and not any(map(model.get, _MODEL_OPTIONS))
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token[option] for token in added_tokens for option in _TOKEN_OPTIONS
            )
            and all(token["content"].isascii() for token in added_tokens)
            and len(find_split_points(contents)) == len(contents.offsets)
        )

    def _ask(self, texts: pa.Array) -> Ragged:
        values, lengths = [np.empty(0, self._id_type)], []
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[i : i + _TEXTS_PER_CALL].cast(pa.large_string())
            strings = batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), self._id_type))
            lengths.extend(map(len, ids))
        return Ragged(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _ask_together(self, words: pa.Array) -> Ragged:
        """Tokenize words, concatenating them at safe split points to reduce per-text overhead."""
        data, offsets = to_utf8_bytes(words)
        merge_mask = np.isin(
            offsets, find_split_points(Ragged(data, offsets[[0, -1]])), kind="table"
        )
        merge_mask[::_WORDS_PER_TEXT] = merge_mask[-1] = False
        ids = self._ask(to_binary_array(Ragged(data, offsets[~merge_mask]))).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = self._ask(self._words)
        self._reused = np.zeros(0, bool)

    def _remembered_bytes(self) -> int:
        return sum(array.nbytes for array in (self._words, *self._ids, self._reused))

    def _make_room(self) -> None:
        """Evict words with no hits since the last eviction. Clear the cache if still too full."""
        retained = np.flatnonzero(self._reused)
        self._words, self._ids = self._words.take(retained), _gather_token_ids(
            self._ids, retained
        )
        self._reused = np.zeros(len(retained), bool)
        if self._remembered_bytes() > 0.75 * _MOST_REMEMBERED_BYTES:
            self._forget()

    def _recall(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, tokenizing only cache misses."""
        if self._remembered_bytes() > _MOST_REMEMBERED_BYTES:
            self._make_room()
        matches = pc.index_in(self._words, words, memory_pool=_MEMORY_POOL)
        input_indices = pc.fill_null(matches, len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        (values, offsets), new_ids = self._ids, self._ask_together(new_words)
        self._words = pa.concat_arrays(
            [self._words, new_words], memory_pool=_MEMORY_POOL
        )
        self._ids = Ragged(
            np.append(values, new_ids.values),
            np.append(offsets[:-1], new_ids.offsets + len(values)),
        )
        self._reused = np.append(
            self._reused | (input_indices < len(words)), np.zeros(len(misses), bool)
        )
        return _gather_token_ids(self._ids, cache_indices[:-1])
