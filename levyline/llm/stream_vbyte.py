"""Stream VByte codec (Lemire, Kurz and Rupp, 2018) for unsigned 32-bit integers.

Each value takes one to four bytes. Lengths are stored separately from the data as 2-bit codes,
packed four per control byte, least significant bits first. This lets the decoder read all lengths
from a lookup table without branching per value.
"""

from __future__ import annotations

import numpy as np

from levyline.llm.arrays import sliding_byte_view, lengths_to_offsets

FIELD_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables by control byte: the byte lengths of its four values and their truncation masks.
LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> FIELD_SHIFTS) & 3) + 1
MASKS = ((1 << 8 * LENGTHS.astype(np.int64)) - 1).astype("<u4")


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and little-endian data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        length_codes[: len(values)] += values > limit
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    byte_mask = MASKS.take(control, axis=0).ravel()[: len(values)].view(np.uint8) != 0
    return control, values.view(np.uint8).compress(byte_mask)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control and data bytes produced by `encode`."""
    offsets = lengths_to_offsets(LENGTHS.take(control, axis=0).ravel()[:count])
    if len(offsets) != count + 1 or offsets[-1] != len(data):
        raise ValueError("The control bytes do not match the data bytes.")
    values = sliding_byte_view(data, "<u4")[offsets[:-1]]
    values &= MASKS.take(control, axis=0).ravel()[:count]
    return values
