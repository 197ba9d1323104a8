"""An incremental index of byte strings, stored as suffix arrays of geometrically increasing size.

This is the logarithmic method of Bentley and Saxe, 1980. Each new batch gets its own suffix
array, which is scanned against the existing levels to find long matches. It is then added as a
level, and levels of the same size class are merged, as in a binary counter. This leaves only about
log n levels, and each suffix is moved about log n times.

Only matches of a fixed length, `depth`, matter. Suffixes are therefore sorted and deduplicated
by their first `depth` bytes, keeping the earliest occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from levyline.llm.arrays import concat_ranges, run_start_mask


@dataclass(frozen=True)
class SuffixArray:
    """Text positions sorted by suffix, with each suffix's leading bytes packed into `heads`."""

    positions: np.ndarray
    heads: np.ndarray

    def __len__(self) -> int:
        return len(self.positions)

    def __getitem__(self, indices: np.ndarray) -> SuffixArray:
        return SuffixArray(self.positions[indices], self.heads[indices])


class SuffixArrayFamily:
    """Suffix array `levels`, largest first, over a shared text buffer of up to `capacity` bytes."""

    def __init__(self, depth: int, capacity: int) -> None:
        self.depth = depth
        self.levels: list[SuffixArray] = []
        self._size = 0
        self._text = np.zeros(capacity + depth + 8, np.uint8)
        self._owners = np.zeros(capacity, np.int64)
        self._eights = np.ndarray(capacity + depth, ">u8", self._text, strides=(1,))
        self._prefixes = np.ndarray(capacity, f"S{depth}", self._text, strides=(1,))

    def add_batch(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Index the strings in `data` delimited by `offsets`. `doc_ids` must never decrease.

        Returns the positions in `data` of `depth`-byte substrings also seen under a smaller id.
        """
        base, self._size = self._size, self._size + len(data)
        self._text[base : self._size] = data
        self._owners[base : self._size] = np.repeat(doc_ids, np.diff(offsets))
        starts = concat_ranges(
            base + offsets[:-1], np.maximum(np.diff(offsets) - self.depth + 1, 0)
        )
        batch, is_run_start = self._sorted(starts)

        run_starts = np.flatnonzero(is_run_start)
        distinct = SuffixArray(
            np.minimum.reduceat(batch.positions, run_starts), batch.heads[run_starts]
        )
        earliest = distinct.positions.copy()
        unmatched = np.arange(len(distinct))
        for level in self.levels:
            indices, found = self._merge_scan(level, distinct[unmatched])
            earliest[unmatched[found]] = level.positions[indices[found]]
            unmatched = unmatched[~found]
        self._push(distinct[unmatched])

        first_doc_ids = self._owners[earliest][np.cumsum(is_run_start) - 1]
        return batch.positions[first_doc_ids < self._owners[batch.positions]] - base

    def _key(self, positions: np.ndarray, offset: int, width: int) -> np.ndarray:
        """Pack up to `width` bytes of each suffix, starting at `offset`, into an integer key."""
        unused_bits = 8 * (8 - min(width, self.depth - offset))
        return self._eights[positions + offset].astype(np.uint64) >> np.uint64(
            unused_bits
        )

    def _sorted(self, positions: np.ndarray) -> tuple[SuffixArray, np.ndarray]:
        """Return the suffix array of `positions` and a start mask for its runs of equal suffixes.

        Sorting by head orders most suffixes. Ties are broken on the full `depth`-byte prefix.
        """
        heads = self._key(positions, 0, 8)
        order = np.argsort(heads)
        positions, heads = positions[order], heads[order]
        is_run_start = run_start_mask(heads)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        prefixes = self._prefixes[positions[tied]]
        order = np.argsort(prefixes, kind="stable")
        positions[tied] = positions[tied][order]
        is_run_start[tied] = run_start_mask(prefixes[order])
        return SuffixArray(positions, heads), is_run_start

    def _merge_scan(
        self, level: SuffixArray, queries: SuffixArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query suffix's insertion index in `level` and whether it is already present.

        Both arrays are sorted, so one pass over the heads aligns them. Ties between heads are
        resolved by binary search on the text.
        """
        low = np.searchsorted(level.heads, queries.heads)
        found = np.zeros(len(queries), bool)
        pending = np.flatnonzero(
            level.heads[low.clip(max=len(level) - 1)] == queries.heads
        )
        high = np.searchsorted(level.heads, queries.heads[pending], "right")
        targets = self._prefixes[queries.positions[pending]]
        while len(pending):
            middle = (low[pending] + high) >> 1
            candidates = self._prefixes[level.positions[middle]]
            is_equal = candidates == targets
            is_less = candidates < targets
            found[pending[is_equal]] = True
            low[pending] = np.where(is_equal | is_less, middle + is_less, low[pending])
            high = np.where(is_less, high, middle)
            is_active = low[pending] < high
            pending = pending[is_active]
            high = high[is_active]
            targets = targets[is_active]
        return low, found

    def _push(self, level: SuffixArray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            prev_level = self.levels.pop()
            insert_idx, _ = self._merge_scan(prev_level, level)
            level = SuffixArray(
                np.insert(prev_level.positions, insert_idx, level.positions),
                np.insert(prev_level.heads, insert_idx, level.heads),
            )
        if len(level):
            self.levels.append(level)
