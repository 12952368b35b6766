"""A text classifier that runs a recurrent network over overlapping sliding windows of words.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams and
prefixes, which handle misspelt, inflected and out-of-vocabulary words. Window scores are combined
by noisy-OR pooling: one positive window makes the text positive, weaker evidence accumulates across
windows, and training needs only document-level labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberquake.llm import batches, gru
from emberquake.llm.trees import sigmoid

WINDOW, STRIDE = 32, 24

_IS_WORD_BYTE = batches.make_byte_mask(
    (string.ascii_letters + string.digits).encode()
) | (np.r_[:256] > 127)
_BUCKET_BITS, _WIDTH, _UNITS = 18, 8, 12
_NGRAM_BYTES = (5, 8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_LABEL = 12
_MIN_LOGIT = -500.0

# Besides its learned embeddings, each word has three log-count ratio features (cues): the word's
# own ratio, and the maximum and normalized sum of its n-gram ratios.
_CUES, _FOLDS = 3, 10
_CUE_DEVIATIONS, _CUE_SMOOTHING = 1.5, 0.5


class _EncodedTexts(NamedTuple):
    """Tokenized texts, with the embedding indices of each distinct word and its n-grams."""

    words: batches.WordBatch
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        """Tokenize texts and hash each distinct word, its byte n-grams and its prefixes.

        Each word is prefixed with a start marker before its n-grams are extracted.
        """
        words = batches.split_words(pc.utf8_lower(texts), _IS_WORD_BYTE)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
        )
        data, offsets = batches.to_buffers(
            pc.binary_join_element_wise(b"", words.distinct, b" ")
        )
        counts = np.diff(offsets) - 1
        starts = batches.concat_ranges(offsets[:-1], counts)
        sizes = np.minimum((offsets[1:].repeat(counts) - starts)[:, None], _NGRAM_BYTES)
        masks = ~np.uint64(0) >> (64 - 8 * sizes).astype(np.uint64)
        grams = batches.sliding_uint64(data)[starts, None] & masks
        grams = (
            np.column_stack([grams, _prefix_hashes(data[starts + 1], counts)])
            * _HASH_MULTIPLIER
        )
        rows = [
            (h >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
            for h in (hashes, grams)
        ]
        return cls(
            words,
            rows[0],
            rows[1].ravel(),
            batches.lengths_to_offsets(counts * grams.shape[1]),
        )

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram embedding indices for the given word codes, and the count per word."""
        counts = self.gram_offsets[codes + 1] - self.gram_offsets[codes]
        return (
            self.gram_rows[batches.concat_ranges(self.gram_offsets[codes], counts)],
            counts,
        )

    def windows(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes of shape (step, window) and the window offsets of each text.

        Each text must contain words. Its last window is aligned with its end, so only a text
        shorter than one window is padded, with -1.
        """
        starts = self.words.offsets[text_ids]
        ends = self.words.offsets[text_ids + 1]
        max_shift = np.maximum(ends - starts - WINDOW, 0)
        offsets = batches.lengths_to_offsets(1 + -(-max_shift // STRIDE))
        group_ids = batches.offsets_to_group_ids(offsets)
        shift = np.minimum(
            (np.arange(len(group_ids)) - offsets[group_ids]) * STRIDE,
            max_shift[group_ids],
        )
        indices = starts[group_ids] + shift + np.arange(WINDOW)[:, None]
        return (
            np.where(
                indices < ends[group_ids],
                self.words.codes.take(indices, mode="clip"),
                -1,
            ),
            offsets,
        )


def _prefix_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the word prefix ending at each byte of the concatenated words."""
    starts = batches.lengths_to_offsets(lengths)[:-1].repeat(lengths)
    terms = ((np.arange(len(data)) - starts + 1) << 8 | data).astype(
        np.uint64
    ) * _HASH_MULTIPLIER
    terms = (terms ^ terms >> np.uint64(29)) * _HASH_MULTIPLIER
    prefix_sums = terms.cumsum()
    return prefix_sums - (prefix_sums - terms)[starts]


@dataclass(frozen=True)
class WindowClassifier:
    """Hashed word and n-gram embeddings, log-count ratios, GRU weights and the prior log-odds."""

    word_table: np.ndarray
    gram_table: np.ndarray
    cues: np.ndarray
    network: gru.Weights
    prior: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability, or 0 if it has no words."""
        inputs = _EncodedTexts.of(texts)
        scores = np.zeros(len(texts))
        nonempty_ids = np.flatnonzero(np.diff(inputs.words.offsets))
        if len(nonempty_ids):
            vectors = self.embed(inputs, np.arange(len(inputs.word_rows)))
            codes, offsets = inputs.windows(nonempty_ids)
            window_batches = np.array_split(
                codes, -(-offsets[-1] // _WINDOW_BATCH_SIZE), axis=1
            )
            logits = np.concatenate(
                [self.read(vectors, batch).logits for batch in window_batches]
            )
            scores[nonempty_ids] = sigmoid(
                self.prior + pool_windows(logits, offsets)[0]
            )
        return scores

    def embed(self, inputs: _EncodedTexts, codes: np.ndarray) -> np.ndarray:
        """Return an input vector for each word code, followed by a zero vector for padding."""
        words, (grams, counts) = inputs.word_rows[codes], inputs.grams_of(codes)
        starts = batches.lengths_to_offsets(counts)[:-1]
        norm = np.sqrt(counts)
        gram_ratios = self.cues[1].take(grams)
        features = [
            self.word_table[words],
            np.add.reduceat(self.gram_table.take(grams, 0), starts) / norm[:, None],
            self.cues[0, words],
            np.maximum.reduceat(gram_ratios, starts),
            np.add.reduceat(gram_ratios, starts) / norm,
        ]
        return np.pad(np.column_stack(features).astype(np.float32), ((0, 1), (0, 0)))

    def read(
        self, vectors: np.ndarray, windows: np.ndarray, learn: bool = False
    ) -> gru.ForwardCache:
        """Run the forward pass over windows of indices into ``vectors``."""
        words = np.ascontiguousarray(vectors.take(windows, axis=0).mT)
        return gru.forward(self.network, words, windows >= 0, learn)


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, prior: float, steps: int, seed: int = 0
) -> WindowClassifier:
    """Train on class-balanced mini-batches; ``prior`` restores the true class odds at inference.

    If either class has no examples with words, every text with words gets the prior probability.
    """
    rng = np.random.default_rng(seed)
    inputs = _EncodedTexts.of(texts)
    network = gru.initial_weights(2 * _WIDTH + _CUES, _UNITS, rng)
    has_words = np.diff(inputs.words.offsets) > 0
    ids_by_label = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    n_folds = max(min(_FOLDS, *map(len, ids_by_label)), 1)
    folds = [[ids[fold::n_folds] for ids in ids_by_label] for fold in range(n_folds)]
    fold_freqs = [_document_frequencies(inputs, fold) for fold in folds]
    total_freqs = sum(fold_freqs)
    tables = np.zeros((2, 1 << _BUCKET_BITS, _WIDTH), np.float32)
    model = WindowClassifier(*tables, _log_count_ratios(total_freqs), network, prior)
    if not all(map(len, ids_by_label)):
        network.readers.fill(0)
        return model

    # Train on out-of-fold log-count ratios to avoid target leakage, so they are as reliable as
    # they will be on unseen texts. The fold models share all learned weights.
    fold_models = [
        replace(model, cues=_log_count_ratios(total_freqs - freqs))
        for freqs in fold_freqs
    ]
    optimizer = _Adam(network)
    targets = np.repeat([0, 1], _TEXTS_PER_LABEL)
    for step in range(steps):
        fold = step % n_folds
        batch = np.concatenate(
            [rng.choice(ids, _TEXTS_PER_LABEL) for ids in folds[fold]]
        )
        _train_step(
            fold_models[fold], optimizer, inputs, batch, targets, pace=1 - step / steps
        )
    return model


def _document_frequencies(
    inputs: _EncodedTexts, ids_by_label: list[np.ndarray]
) -> np.ndarray:
    """Return document frequencies indexed by (label, word or n-gram, hash bucket)."""
    doc_freqs = np.zeros((2, 2, 1 << _BUCKET_BITS), np.float32)
    offsets = inputs.words.offsets
    for label, text_ids in enumerate(ids_by_label):
        for text_id in text_ids:
            codes = inputs.words.codes[offsets[text_id] : offsets[text_id + 1]]
            doc_freqs[label, 0, inputs.word_rows[codes]] += 1
            doc_freqs[label, 1, inputs.grams_of(codes)[0]] += 1
    return doc_freqs


def _log_count_ratios(doc_freqs: np.ndarray) -> np.ndarray:
    """Return the positive-to-negative log-count ratio of each word and n-gram, floored at zero.

    Ratios with little support are shrunk towards zero. They are needed because a few hundred
    labelled texts are too few for gradient descent alone to identify the informative words.
    """
    totals = doc_freqs.sum(axis=2, keepdims=True) + 1
    expected = (doc_freqs[0] + 1) * totals[1] / totals[0]
    discounted = doc_freqs[1] - _CUE_DEVIATIONS * np.sqrt(expected)
    return np.log(np.maximum(discounted / (expected + _CUE_SMOOTHING), 1))


class _Adam:
    """Adam optimizer that updates the network's weights in place."""

    def __init__(self, weights: gru.Weights) -> None:
        self.weights, self.steps = weights, 0
        self.moments = [np.zeros((2, *param.shape), np.float32) for param in weights]

    def update(self, gradients: gru.Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, (mean, mean_sq), gradient in zip(
            self.weights, self.moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-6)


_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 1.0


def _train_step(
    model: WindowClassifier,
    optimizer: _Adam,
    inputs: _EncodedTexts,
    text_ids: np.ndarray,
    labels: np.ndarray,
    pace: float,
) -> None:
    """Take one gradient step on the mean cross-entropy, scaling the learning rates by ``pace``.

    Embeddings use plain SGD rather than Adam, so rare ones receive smaller updates.
    """
    codes, offsets = inputs.windows(text_ids)
    mask = codes >= 0
    unique_codes, codes[mask] = np.unique(codes[mask], return_inverse=True)
    cache = model.read(model.embed(inputs, unique_codes), codes, learn=True)
    logits, pool_grads = pool_windows(cache.logits, offsets)
    d_logits = ((sigmoid(logits) - labels) / len(text_ids)).repeat(
        np.diff(offsets)
    ) * pool_grads
    gradients, d_words = gru.backward(model.network, cache, d_logits.astype(np.float32))
    optimizer.update(gradients, pace * _NETWORK_RATE)

    d_embeddings = d_words.swapaxes(0, 1)[: 2 * _WIDTH]
    grad_sums = [np.bincount(codes[mask], grad[mask]) for grad in d_embeddings]
    delta = np.stack(grad_sums, axis=1, dtype=np.float32) * np.float32(
        pace * _EMBEDDING_RATE
    )
    grams, counts = inputs.grams_of(unique_codes)
    gram_delta = delta[:, _WIDTH:] / np.sqrt(counts, dtype=np.float32)[:, None]
    for dim in range(_WIDTH):
        np.subtract.at(
            model.word_table[:, dim], inputs.word_rows[unique_codes], delta[:, dim]
        )
        np.subtract.at(
            model.gram_table[:, dim], grams, gram_delta[:, dim].repeat(counts)
        )


def pool_windows(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's noisy-OR pooled logit and its gradient with respect to each window logit.

    Each window's odds are divided by the number of windows to avoid a bias towards long texts.
    """
    counts = np.diff(offsets)
    adjusted_logits = np.maximum(logits - np.log(counts).repeat(counts), _MIN_LOGIT)
    neg_log_p_none = np.add.reduceat(np.logaddexp(0, adjusted_logits), offsets[:-1])
    p_any = -np.expm1(-neg_log_p_none)
    p_window = np.exp(-np.logaddexp(0, -adjusted_logits))
    return neg_log_p_none + np.log(p_any), p_window / p_any.repeat(counts)
