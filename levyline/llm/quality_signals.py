"""Count-based text quality signals, computed in a single pass over each full document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    binary_parts,
    merge_spans,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
)
from levyline.llm.corpus import select_id_and_text, map_texts, ensure_min_parallelism
from levyline.llm.texts import (
    Words,
    is_space,
    split_lines,
    split_words,
    hash_word_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA_COUNTS = ["n_lines", "n_capitals"]


def compute_quality_signals(documents: DataFrame, stratum: Column) -> DataFrame:
    """Return `doc_id`, `stratum` as a string, the counts below and `base_failed` per input row.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their code points.
    - `n_symbols`, `n_capitals`: characters in `SYMBOLS`, and in A-Z.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than
      once in the text, including its first occurrence.

    A text fails the base rules if it has too few words or too many repeated words. A null or
    empty text has all counts 0 and fails. Lines and n-grams are compared by 64-bit hash.
    """
    texts = ensure_min_parallelism(
        select_id_and_text(documents, stratum.cast("string").alias("stratum"))
    )
    counts_schema = ", ".join(f"{name} long" for name in BASE_COUNTS + EXTRA_COUNTS)
    n_words = F.col("n_words")
    return map_texts(
        texts, _compute_batch_counts, f"doc_id long, stratum string, {counts_schema}"
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    )


def _compute_batch_counts(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
    data, offsets = binary_parts(batch["text"])
    words = split_words(batch["text"])
    is_char_start = (data & 0xC0) != 0x80
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    n_lines, n_dup_lines = _count_lines(split_lines(batch["text"]), words)
    return {
        "doc_id": batch["doc_id"],
        "stratum": batch["stratum"],
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start & ~is_space(data), offsets),
        "n_symbols": segment_sums(is_symbol, offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": segment_sums(data - np.uint8(ord("A")) < 26, offsets),
    }


def _count_lines(lines: Words, words: Words) -> tuple[np.ndarray, np.ndarray]:
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_ids = offsets_to_segment_ids(lines.offsets)[has_words]
    _, unique_indices = np.unique(
        lines.hashes()[has_words] + mix64(text_ids), return_index=True
    )
    n_lines = np.bincount(text_ids, minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(
        text_ids[unique_indices], minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, window_starts, text_ids = hash_word_windows(
        words.hashes(), words.offsets, REPEAT_WINDOW
    )
    hashes += mix64(text_ids)
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    repeat_starts = window_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    starts, ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[concat_ranges(starts, ends - starts)] = True
    return segment_sums(is_repeated, words.offsets)
