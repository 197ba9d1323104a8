"""Bulk tokenisation that runs the tokenizer only once per distinct word.

A byte-level BPE tokenizer pre-tokenises text with a fixed regex and never merges across the
splits. Texts can therefore be split wherever that regex is guaranteed to split, and identical
pieces share their token ids. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from levyline.llm.arrays import (
    binary_array,
    binary_parts,
    lengths_to_offsets,
    concat_ranges,
)
from levyline.llm.texts import Texts, is_space

CLAUSE_MARKS = b".,;:!?"

# An optional space followed by Latin, Greek or Cyrillic letters. The pre-tokenizer never splits it.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - PRINTABLE_BYTES)
BYTE_ALPHABET = "".join(
    chr(byte if byte in PRINTABLE_BYTES else 0x100 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

PIECES_PER_CALL = 4096


class BulkTokenizer:
    """Bulk `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        """Load a tokenizer from the contents of its JSON file."""
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _splits_at_words(json.loads(tokenizer_json))

    def encode(
        self, batches: Sequence[Texts]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each batch."""
        splits = [self._cut(texts) for texts in batches]
        # Use the system allocator so the large hash table is released as soon as encoding finishes.
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([pa.array([b""]), *(pieces for pieces, _ in splits)]),
            memory_pool=pa.system_memory_pool(),
        )
        batch_text_offsets = [text_offsets for _, text_offsets in splits]
        del splits
        ids, offsets = self._encode_distinct(
            dict_encoded.chunk(0).dictionary.cast(pa.string())
        )
        lengths = np.diff(offsets)
        dict_encoded = dict_encoded[1:]
        for text_offsets in batch_text_offsets:
            indices = (
                dict_encoded[: text_offsets[-1]].combine_chunks().indices.to_numpy()
            )
            dict_encoded = dict_encoded[text_offsets[-1] :]
            n_tokens = lengths[indices]
            yield ids[concat_ranges(offsets[indices], n_tokens)], lengths_to_offsets(
                n_tokens
            )[text_offsets]

    def _cut(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        data, offsets = binary_parts(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self.by_word and len(data) > 2:
            split_mask[2:-1] = _safe_split_mask(data[:-2], data[1:-1], data[2:])
        split_mask[offsets] = True
        split_points = np.flatnonzero(split_mask)
        return binary_array(data, split_points), np.searchsorted(split_points, offsets)

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), array("q", [0])
        tokenize_word = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        for start in range(0, len(pieces), PIECES_PER_CALL):
            chunk = pieces[start : start + PIECES_PER_CALL]
            plain_mask = pc.match_substring_regex(chunk, PLAIN_WORD_PATTERN).to_pylist()
            for piece, is_plain in zip(chunk.cast(pa.binary()).to_pylist(), plain_mask):
                if is_plain and self.by_word:
                    byte_level_word, _ = codecs.charmap_decode(
                        piece, "strict", BYTE_ALPHABET
                    )
                    ids.extend([token.id for token in tokenize_word(byte_level_word)])
                else:
                    ids.extend(encode(piece.decode(), add_special_tokens=False).ids)
                offsets.append(len(ids))
        return np.asarray(ids, np.uint32), np.asarray(offsets, np.int64)


def _safe_split_mask(
    prev2: np.ndarray, prev: np.ndarray, current: np.ndarray
) -> np.ndarray:
    """Return a mask of where the pre-tokenizer splits before `current`, regardless of context."""
    prev_is_printable = _between(prev, 0x21, 0x7E) | _between(prev2, 0xC3, 0xDF)
    is_punctuation = np.logical_or.reduce([current == mark for mark in CLAUSE_MARKS])
    after_single_newline = _between(prev2, 0x21, 0x7E) & (prev == 0x0A)
    return (
        (prev_is_printable & is_space(current))
        | (_between(prev | 0x20, ord("a"), ord("z")) & is_punctuation)
        | (
            after_single_newline
            & (_between(current, 0x21, 0x7E) | _between(current, 0xC3, 0xDF))
        )
    )


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )
