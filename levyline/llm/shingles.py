"""Word n-gram (shingle) sets with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from levyline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    run_start_mask,
    run_offsets,
)
from levyline.llm.texts import Texts, split_words, hash_word_windows

# Maximum number of cells per block of the dense incidence matrix used to count overlaps.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text; text i has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> ShingleSets:
        """Build the set of `width`-word shingles for each text.

        A text with fewer than `width` words has one shingle, and a text with no words has none.
        """
        words = split_words(texts)
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        hashes, _, text_ids = hash_word_windows(
            padded, lengths_to_offsets(words.counts + padding), width
        )
        hashes = mix64(hashes)
        for segment in np.split(hashes, run_offsets(text_ids)[1:-1]):
            segment.sort()
        is_first = run_start_mask(text_ids, hashes)
        return cls(
            hashes[is_first],
            lengths_to_offsets(np.bincount(text_ids[is_first], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit digests per text that together fingerprint its shingle set."""
        sums = (
            segment_sums(hashes, self.offsets, np.uint64)
            for hashes in (self.hashes, mix64(self.hashes))
        )
        return tuple(total.view(np.int64) for total in sums)

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each text's MinHash signature, with one 16-bit value per permutation."""
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        shingles = self.hashes.astype(np.uint32) | np.uint32(1)
        multipliers = (
            mix64(
                np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((n_permutations, len(non_empty)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
        return np.ascontiguousarray(mix64(min_hashes.T), np.uint16)

    def closeness_to_centre(self) -> tuple[int, np.ndarray]:
        """Return a digest of the consensus set and each text's Jaccard similarity to that set.

        The consensus set contains the shingles that occur in more than half of the texts.
        """
        unique_hashes, inverse, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        in_consensus = 2 * doc_freq > len(self.sizes)
        n_shared = segment_sums(in_consensus[inverse], self.offsets)
        digest = unique_hashes[in_consensus].sum(keepdims=True).view(np.int64).item()
        return digest, n_shared / np.maximum(
            self.sizes + in_consensus.sum() - n_shared, 1
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of `left` and `right` texts."""
        order = np.argsort(self.hashes)
        doc_freq = np.diff(run_offsets(self.hashes[order]))
        text_ids = offsets_to_segment_ids(self.offsets)[order][
            np.repeat(doc_freq > 1, doc_freq)
        ]
        column_offsets = lengths_to_offsets(doc_freq[doc_freq > 1])
        counts = np.zeros((len(left), len(right)), np.int64)
        block_size = max(MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, len(column_offsets) - 1, block_size):
            block_offsets = column_offsets[start : start + block_size + 1]
            incidence = np.zeros((len(self.sizes), len(block_offsets) - 1), np.float32)
            incidence[
                text_ids[block_offsets[0] : block_offsets[-1]],
                offsets_to_segment_ids(block_offsets),
            ] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts
