"""A NumPy convolutional text classifier (Kim, 2014) over hashed word features.

Each word embedding concatenates three sub-embeddings. Two are indexed by different bits of the word
hash, so words that collide in one remain distinguishable. The third is indexed by the word's
prefix, which its inflected forms share. Filters of several widths are convolved over the
embeddings, max-pooled over the text, and fed to a logistic output unit.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from daywright.llm.support.arrays import Ragged, lengths_to_offsets, concat_ranges
from daywright.llm.support.words import Words

_PARTS, _PART_SIZE, _BUCKET_BITS = 3, 4, 18
_STEM_BYTES = 4
_EMBEDDING_SIZE = _PARTS * _PART_SIZE
_PADDING_ROW = _PARTS << _BUCKET_BITS
_WINDOWS_PER_CHUNK = 1 << 13

_TEXTS_PER_BATCH = 32
_WORD_DROPOUT, _COLLISION_RATE = 0.2, 0.05
_EMBEDDING_RATE, _DENSE_RATE = 0.3, 0.01
# Label associations below this many standard deviations are treated as noise.
_SIGNIFICANCE_THRESHOLD = 3.0


def encode_words(words: Words) -> Ragged:
    """Encode words as model input, packing each word's three hash buckets into one integer."""
    word_hashes, offsets = words.hashes()
    stem_hashes = (
        words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES)).hashes().values
    )
    return Ragged(
        word_hashes << _BUCKET_BITS | stem_hashes >> (64 - _BUCKET_BITS), offsets
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(float))


def _embedding_indices(codes: np.ndarray) -> np.ndarray:
    """Return the embedding table indices of each word's sub-embeddings."""
    parts = np.arange(_PARTS, dtype=np.uint64)
    buckets = (codes[:, None] >> parts * _BUCKET_BITS) & ((1 << _BUCKET_BITS) - 1)
    return (buckets + (parts << _BUCKET_BITS)).astype(np.int32)


def _label_association_scores(texts: Ragged, labels: np.ndarray) -> np.ndarray:
    """Score each embedding row's association with the positive class, weighted by significance."""
    observed = np.zeros((2, _PADDING_ROW + 1))
    for codes, label in zip(texts.rows(), labels):
        observed[label, np.unique(_embedding_indices(codes))] += 1
    expected = (
        observed.sum(axis=0) * (observed.sum(axis=1) / max(observed.sum(), 1))[:, None]
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    z_scores = np.sqrt(2 * np.abs((observed * np.log(ratios)).sum(axis=0)))
    purity = np.maximum(observed[1] - expected[1], 0) / np.maximum(expected[0], 1e-9)
    return purity * np.log1p(np.maximum(z_scores - _SIGNIFICANCE_THRESHOLD, 0))


class ConvNet:
    """Binary classifier for texts encoded by :func:`encode_words`. Predicts 0.5 until trained."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._widest = max(widths)
        filter_sizes = np.repeat(widths, filters_per_width) * _EMBEDDING_SIZE
        self._in_reach = (
            np.arange(self._widest * _EMBEDDING_SIZE) < filter_sizes[:, None]
        )
        filters = self._random.normal(0, 0.2, self._in_reach.shape) * self._in_reach
        self.embeddings = np.zeros((_PADDING_ROW + 1, _PART_SIZE), np.float32)
        self.filters = filters.astype(np.float32)
        self.biases = np.full(len(filter_sizes), 0.1, np.float32)
        self.weights = np.zeros(len(filter_sizes), np.float32)
        self.intercept = np.zeros(1, np.float32)

    def score(self, texts: Ragged) -> np.ndarray:
        """Return each text's positive-class probability, max-pooling over all of its windows."""
        indices, offsets = self._padded(texts)
        pooled = np.full((len(self.filters), len(offsets) - 1), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOWS_PER_CHUNK):
            end = min(start + _WINDOWS_PER_CHUNK, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            responses = self._responses(indices[start : end + self._widest - 1])
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            np.maximum(pooled[:, text_slice], chunk_max, out=pooled[:, text_slice])
        return _sigmoid(
            np.maximum(pooled.T + self.biases, 0) @ self.weights + self.intercept
        )

    def fit(self, texts: Ragged, labels: np.ndarray, steps: int) -> None:
        """Minimize log loss by gradient descent on class-balanced mini-batches.

        One dimension of each sub-embedding is initialized from its label association score. Max
        pooling only propagates gradients to the top window, so random initialization would be slow
        to discover rare but informative words.
        """
        ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, ids_by_class)):
            self.intercept[0] = np.log(
                (len(ids_by_class[1]) + 1) / (len(ids_by_class[0]) + 1)
            )
            return
        seen_indices = np.unique(_embedding_indices(np.unique(texts.values)))
        self.embeddings[seen_indices] = self._random.normal(
            0, 0.02, (len(seen_indices), _PART_SIZE)
        )
        self.embeddings[:, 0] = associations = _label_association_scores(texts, labels)

        dense_params = [self.filters, self.biases, self.weights, self.intercept]
        first_moments, second_moments = (
            [np.zeros_like(p) for p in dense_params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = np.hstack(
                [
                    self._random.choice(ids, _TEXTS_PER_BATCH // 2)
                    for ids in ids_by_class
                ]
            )
            indices, offsets = self._padded(texts.take(batch))
            self._disturb(Ragged(indices, offsets), associations)
            dense_grads, active_indices, embedding_grads = self._gradients(
                indices, offsets, labels[batch]
            )
            np.subtract.at(
                self.embeddings, active_indices, _EMBEDDING_RATE * embedding_grads
            )
            self.embeddings[_PADDING_ROW] = 0
            # Update the dense parameters with Adam.
            step_size = _DENSE_RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, m, v in zip(
                dense_params, dense_grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def _disturb(self, batch: Ragged, associations: np.ndarray) -> None:
        """Augment the batch in place with word dropout and simulated hash collisions.

        To keep labels valid, one informative word per text is never dropped, and collisions are
        injected only into negative examples.
        """
        indices = batch.values
        negative_end = batch.offsets[_TEXTS_PER_BATCH // 2]
        bounds = (negative_end, len(indices), _PARTS)
        count = int(_COLLISION_RATE * negative_end)
        targets, sources, parts = self._random.integers((0, 0, 1), bounds, (count, 3)).T
        indices[targets, parts] = indices[sources, parts]

        importance = associations[indices[:, 1]] * self._random.random(len(indices))
        dropout_mask = self._random.random(len(indices)) < _WORD_DROPOUT
        for start, end in pairwise(batch.offsets):
            dropout_mask[start + importance[start:end].argmax()] = False
        indices[dropout_mask] = _PADDING_ROW

    def _padded(self, texts: Ragged) -> Ragged:
        """Return embedding indices, left-padding each text so that no window spans two texts."""
        padding = self._widest
        offsets = lengths_to_offsets(texts.lengths + padding)
        indices = np.full((offsets[-1] + padding, _PARTS), _PADDING_ROW, np.int32)
        indices[concat_ranges(offsets[:-1] + padding, texts.lengths)] = (
            _embedding_indices(texts.values)
        )
        return Ragged(indices, offsets)

    def _responses(self, indices: np.ndarray) -> np.ndarray:
        """Return the convolution output, with one row per filter and one column per window."""
        embedded = self.embeddings.take(indices, axis=0).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, self.filters.shape[1]
        )
        return self.filters @ np.ascontiguousarray(windows[::_EMBEDDING_SIZE]).T

    def _gradients(
        self, indices: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the dense gradients, the embedding indices to update, and their gradients."""
        responses = self._responses(indices)
        max_positions = [
            start + responses[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
        active_indices = indices[
            np.array(max_positions)[:, :, None] + np.arange(self._widest)
        ]
        windows = self.embeddings[active_indices].reshape(
            len(labels), *self.filters.shape
        )
        hidden = np.maximum((windows * self.filters).sum(axis=2) + self.biases, 0)

        logit_grads = (_sigmoid(hidden @ self.weights + self.intercept) - labels) / len(
            labels
        )
        hidden_grads = (logit_grads[:, None] * self.weights * (hidden > 0)).astype(
            np.float32
        )
        filter_grads = (hidden_grads[:, :, None] * windows).sum(axis=0) * self._in_reach
        embedding_grads = (hidden_grads[:, :, None] * self.filters).reshape(
            -1, _PART_SIZE
        )
        dense_grads = [
            filter_grads,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(),
        ]
        return dense_grads, active_indices.ravel(), embedding_grads
