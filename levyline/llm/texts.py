"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from levyline.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_view,
    binary_array,
    binary_parts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
    window_hashes,
)

Texts = pa.Array | pa.ChunkedArray

LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte ranges in a batch of UTF-8 texts. Text i has the ranges `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each range that depends only on its bytes."""
        blocks = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & LOW_BYTES[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_tail = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
        tail_blocks = blocks[self.starts[word_idx] + byte_offsets]
        tail_blocks &= LOW_BYTES[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        tail_blocks = mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(n_tail)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def spellings(self) -> pa.Array:
        """Return the bytes of each range as a binary array."""
        lengths = self.ends - self.starts
        return binary_array(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a blank, or one of tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def split_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace without normalising them. Null texts yield no words."""
    data, offsets = binary_parts(texts)
    return _words_from_mask(data, offsets, ~is_space(data))


def split_lines(texts: Texts) -> Words:
    """Split texts on line feeds, dropping empty lines."""
    data, offsets = binary_parts(texts)
    return _words_from_mask(data, offsets, data != 0x0A)


def split_terms(texts: Texts) -> Words:
    """Split texts into lowercase alphanumeric terms, folding "ß" to "ss" to match uppercase text.

    All non-ASCII characters count as letters, except the Latin-1 (U+0080 to U+00BF), general
    (U+2000 to U+207F) and CJK (U+3000 to U+303F) punctuation blocks.
    """
    data, offsets = binary_parts(pc.utf8_lower(texts))
    data = data.copy()
    accented = np.flatnonzero(data == 0xC3)
    sharp_s = accented[data[accented + 1] == 0x9F]
    data[sharp_s] = data[sharp_s + 1] = ord("s")
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    latin, general, cjk = (
        np.flatnonzero(data == lead_byte) for lead_byte in (0xC2, 0xE2, 0xE3)
    )
    three_byte = np.concatenate(
        [general[data[general + 1] <= 0x81], cjk[data[cjk + 1] == 0x80]]
    )
    word_mask[
        np.concatenate([latin, latin + 1, three_byte, three_byte + 1, three_byte + 2])
    ] = False
    return _words_from_mask(data, offsets, word_mask)


def hash_word_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, first word index and text index of each `width`-word n-gram in each text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return (
        window_hashes(hashes, width)[starts],
        starts,
        offsets_to_segment_ids(lengths_to_offsets(counts)),
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = find_true_runs(word_mask)
    boundaries = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    split_points = boundaries[word_mask[boundaries] & word_mask[boundaries - 1]]
    starts = np.insert(starts, np.searchsorted(starts, split_points), split_points)
    ends = np.insert(ends, np.searchsorted(ends, split_points), split_points)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
