"""A fastText-style binary text classifier on averaged subword embeddings, in NumPy.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017, with the
character n-grams of Bojanowski et al., 2017. A word vector is the mean of the word's own embedding
and its n-gram embeddings. A text vector is the mean of its word vectors and feeds a linear softmax
layer. An out-of-vocabulary misspelling still shares most of its n-grams with the correct spelling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from levyline.llm.arrays import (
    binary_parts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from levyline.llm.learning import Adam, softmax
from levyline.llm.texts import Texts, Words, split_terms, hash_word_windows

BUCKET_BITS = 21
NGRAM_SIZES = (3, 4, 5, 6)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    `min_evidence` is the feature selection threshold: how much a subword's frequency must differ
    between the classes, in standard errors. `weight_decay` is divided by the number of texts, so
    larger samples are regularised less.
    """

    dimensions: int = 16
    steps: int = 150
    learning_rate: float = 0.1
    weight_decay: float = 1e-3
    min_evidence: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """A batch of texts as two sparse matrices: texts by distinct words, and words by subwords."""

    n_texts: int
    text: np.ndarray
    word: np.ndarray
    share_of_text: np.ndarray
    subword: np.ndarray
    word_of_subword: np.ndarray
    subwords_per_word: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> SubwordBags:
        terms = split_terms(texts)
        encoded = pc.dictionary_encode(pa.array(terms.hashes()))
        word_ids = encoded.indices.to_numpy()
        n_words = len(encoded.dictionary)
        packed_keys, counts = np.unique(
            offsets_to_segment_ids(terms.offsets) << 32 | word_ids, return_counts=True
        )
        term_indices = np.zeros(n_words, np.int64)
        term_indices[word_ids] = np.arange(len(word_ids))
        vocabulary = Words(
            terms.data,
            terms.starts[term_indices],
            terms.ends[term_indices],
            np.array([0, n_words]),
        )

        features = [
            (encoded.dictionary.to_numpy(), np.arange(n_words)),
            *_hash_char_ngrams(vocabulary.spellings()),
        ]
        buckets = np.concatenate([_hash_to_bucket(hashes) for hashes, _ in features])
        parent_word_ids = np.concatenate([ids for _, ids in features], dtype=np.int32)
        term_freq = counts / terms.counts[packed_keys >> 32]
        subwords_per_word = np.bincount(parent_word_ids, minlength=n_words)
        return cls(
            len(texts),
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            term_freq,
            buckets,
            parent_word_ids,
            subwords_per_word,
        )

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences across the distinct words of each selected text."""
        doc_freq = np.bincount(
            self.word[text_mask[self.text]], minlength=len(self.subwords_per_word)
        )
        return np.bincount(
            self.subword, doc_freq[self.word_of_subword], 1 << BUCKET_BITS
        )

    def weights(
        self, bucket_to_row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text id, embedding row, pooling weight) arrays for buckets with an embedding."""
        subword_rows = bucket_to_row[self.subword]
        known_indices = np.flatnonzero(subword_rows >= 0)
        known_indices = known_indices[
            np.argsort(self.word_of_subword[known_indices], kind="stable")
        ]
        known_per_word = np.bincount(
            self.word_of_subword[known_indices], minlength=len(self.subwords_per_word)
        )
        repeats = known_per_word[self.word]
        weights = self.share_of_text / self.subwords_per_word[self.word]
        embedding_rows = subword_rows[known_indices][
            concat_ranges(lengths_to_offsets(known_per_word)[self.word], repeats)
        ]
        packed_keys, inverse = np.unique(
            np.repeat(self.text, repeats) << 32 | embedding_rows, return_inverse=True
        )
        return (
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            np.bincount(inverse, np.repeat(weights, repeats)),
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier with one `embeddings` row per entry in `buckets`; other subwords map to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return each text's probability of class 1. Texts with no words use the bias alone."""
        text_ids, embedding_rows, weights = SubwordBags.of(texts).weights(
            _build_bucket_index(self.buckets)
        )
        return softmax(self.logits(text_ids, embedding_rows, weights, len(texts)))[:, 1]

    def logits(
        self,
        text_ids: np.ndarray,
        embedding_rows: np.ndarray,
        weights: np.ndarray,
        n_texts: int,
    ) -> np.ndarray:
        # Mean pooling is linear, so project each embedding once instead of once per occurrence.
        return (
            _sparse_matmul(
                text_ids,
                embedding_rows,
                weights,
                self.embeddings @ self.output,
                n_texts,
            )
            + self.bias
        )


def fit_classifier(
    batches: Sequence[tuple[Texts, np.ndarray]],
    class_sizes: Sequence[float],
    config: Training = Training(),
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer on batches of texts and 0/1 labels.

    The loss is reweighted to match `class_sizes`, so the minority class can be oversampled.
    In a long text, mean pooling would dilute a few predictive words among subwords that correlate
    with the labels by chance. Each embedding's prior scale is therefore its subword's evidence.
    """
    evidence = _compute_log_ratios(batches, config.min_evidence)
    buckets = np.flatnonzero(evidence)
    scale = evidence[buckets, None]
    labels = np.concatenate([np.zeros(0, np.int64), *(labels for _, labels in batches)])
    text_ids, embedding_rows, weights = _build_design_matrix(
        batches, _build_bucket_index(buckets)
    )

    prior = (np.asarray(class_sizes) + [1.0, 0.5]) / (sum(class_sizes) + 1.5)
    sample_weights = (prior / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels, None
    ]
    rng = np.random.default_rng(config.seed)
    unscaled = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    output = rng.normal(0, 1, (config.dimensions, 2))
    bias = np.log(prior)
    optimiser = Adam([unscaled, output, bias])
    decay = config.weight_decay / max(len(labels), 1)
    for _ in range(config.steps):
        model = SubwordClassifier(buckets, scale * unscaled, output, bias)
        logit_grads = sample_weights * (
            softmax(model.logits(text_ids, embedding_rows, weights, len(labels)))
            - np.eye(2)[labels]
        )
        bucket_grads = _sparse_matmul(
            embedding_rows, text_ids, weights, logit_grads, len(buckets)
        )
        gradients = [
            scale * (bucket_grads @ output.T) + decay * unscaled,
            model.embeddings.T @ bucket_grads + decay * output,
            logit_grads.sum(axis=0),
        ]
        optimiser.step(gradients, config.learning_rate)
    return SubwordClassifier(buckets, scale * unscaled, output, bias)


def _hash_char_ngrams(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the character n-grams of each "<word>", returning (hashes, word ids) per n-gram size."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    utf32 = binary_parts(delimited)[0].tobytes().decode().encode("utf-32-le")
    char_hashes = mix64(np.frombuffer(utf32, "<u4"))
    offsets = lengths_to_offsets(pc.utf8_length(delimited).to_numpy())
    return [hash_word_windows(char_hashes, offsets, size)[::2] for size in NGRAM_SIZES]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    return bucket_to_row


def _compute_log_ratios(
    batches: Sequence[tuple[Texts, np.ndarray]], n_std_errors: float
) -> np.ndarray:
    """Return the absolute log-ratio of each bucket's frequency in the two classes.

    Each value is reduced by `n_std_errors` standard errors and clipped at zero.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for texts, labels in batches:
        bags = SubwordBags.of(texts)
        for label in (0, 1):
            counts[label] += bags.uses(labels == label)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(1 << BUCKET_BITS)
    counts += totals / totals.max()
    log_ratio = np.log(counts[1] / counts[0] * totals[0] / totals[1])
    return np.maximum(
        np.abs(log_ratio) - n_std_errors * np.sqrt((1 / counts).sum(axis=0)), 0
    )


def _build_design_matrix(
    batches: Sequence[tuple[Texts, np.ndarray]], bucket_to_row: np.ndarray
) -> tuple[np.ndarray, ...]:
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    text_offset = 0
    for texts, _ in batches:
        text_ids, embedding_rows, weights = SubwordBags.of(texts).weights(bucket_to_row)
        parts.append((text_offset + text_ids, embedding_rows, weights))
        text_offset += len(texts)
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _sparse_matmul(
    rows: np.ndarray,
    cols: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply the sparse COO matrix (`rows`, `cols`, `weights`) by the matrix `dense`."""
    return np.stack(
        [
            np.bincount(rows, weights * dense_column[cols], n_rows)
            for dense_column in dense.T
        ],
        axis=1,
    )
