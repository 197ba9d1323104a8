"""Encode texts as word or byte sequences and compute a seed for each sliding window.

A window's seed is its minimizer (Roberts et al., 2004): the n-gram inside it with the smallest
hash. Identical windows have the same seed, as do most adjacent windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from levyline.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_view,
    binary_array,
    binary_parts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from levyline.llm.texts import Texts, split_words

# Hashing needs dozens of bytes per window, so even a single large text is chunked to bound memory.
WINDOWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class SequenceEncoding:
    """Defines how to encode texts as a sequence with offsets, and how to hash its n-grams."""

    dtype: type
    split: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    run_hashes: Callable[[np.ndarray, int], np.ndarray]

    @property
    def size(self) -> int:
        return np.dtype(self.dtype).itemsize


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.offsets


def _hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    if width < 8:
        return window_hashes(mix64(data), width)
    n_windows = max(len(data) - width + 1, 0)
    block_hashes = sliding_byte_view(data, "<u8") * GOLDEN_GAMMA
    block_hashes ^= block_hashes >> np.uint64(32)
    hashes = block_hashes[width - 8 : width - 8 + n_windows].copy()
    for offset in range(0, width - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += block_hashes[offset : offset + n_windows]
    return hashes


WORDS = SequenceEncoding(np.uint64, _hash_words, window_hashes)
BYTES = SequenceEncoding(np.uint8, binary_parts, _hash_byte_windows)


@dataclass(frozen=True)
class SeedSpans:
    """Spans of a batch's sequence, each covering consecutive same-seed windows of one text."""

    seeds: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __getitem__(self, index: np.ndarray) -> SeedSpans:
        return SeedSpans(*(values[index] for values in vars(self).values()))

    def joined(self) -> SeedSpans:
        """Merge overlapping spans that have the same text and seed."""
        ordered = self[np.lexsort((self.seeds, self.text))]
        is_start = run_start_mask(ordered.text, ordered.seeds)
        is_start[1:] |= ordered.starts[1:] >= ordered.ends[:-1]
        return replace(ordered[is_start], ends=ordered.ends[np.roll(is_start, -1)])

    def passages(
        self, batch: pa.RecordBatch, sequence: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.Table:
        """Convert the spans to a passage table, using each span's seed as its `route`.

        `doc_offsets` gives the start of each row's document relative to `sequence`.
        """
        lengths = self.ends - self.starts
        return pa.table(
            {
                "route": self.seeds,
                "doc_id": batch["doc_id"].take(self.text),
                "text_hash": batch["text_hash"].take(self.text),
                "start": self.starts - doc_offsets[self.text],
                "end": self.ends - doc_offsets[self.text],
                "content": binary_array(
                    sequence[concat_ranges(self.starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
            }
        )


@dataclass(frozen=True)
class MinimizerScheme:
    """The seed of a `window` is the smallest hash of any `width` consecutive units in it."""

    units: SequenceEncoding
    window: int
    width: int

    def stretches(self, sequence: np.ndarray, offsets: np.ndarray) -> SeedSpans:
        n_windows = max(len(sequence) - self.window + 1, 0)
        is_start = np.zeros(n_windows, bool)
        is_start[offsets[offsets < n_windows]] = True
        seeds = [np.zeros(0, np.uint64)]
        for chunk_offset in range(0, n_windows, WINDOWS_PER_CHUNK):
            chunk = sequence[
                chunk_offset : chunk_offset + WINDOWS_PER_CHUNK + self.window - 1
            ]
            hashes = self.units.run_hashes(chunk, self.width) * GOLDEN_GAMMA
            minimizers = _sliding_minimum(hashes, self.window - self.width + 1)
            is_start_view = is_start[chunk_offset : chunk_offset + WINDOWS_PER_CHUNK]
            is_start_view |= run_start_mask(minimizers)
            seeds.append(minimizers[is_start_view])
        starts = np.flatnonzero(is_start)
        text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        ends = np.minimum(
            np.append(starts, n_windows)[1:] - 1 + self.window, offsets[text_ids + 1]
        )
        spans = SeedSpans(
            mix64(np.concatenate(seeds)).view(np.int64), text_ids, starts, ends
        )
        return spans[ends - starts >= self.window]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
