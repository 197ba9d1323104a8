"""Word-level substring deduplication across documents using suffix automata.

The corpus is matched against itself, sharded by the routing keys from `passages`. Each passage is
streamed through its shard's automaton to compute matching statistics against documents with a
smaller id. Maximal matches that meet the length threshold are removed.

As in a broadcast join, data is broadcast only after a size check. The hottest routes, up to a
fixed word count, form one shard whose automaton is broadcast, so their passages are matched
without a shuffle. The remaining passages are shuffled to tasks that build their shard's automaton.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    binary_parts,
    list_array,
    lengths_to_offsets,
    segment_sums,
)
from levyline.llm.corpus import map_texts, split_batches, settle
from levyline.llm.minimizers import WORDS
from levyline.llm.passages import ROUTE_BYTES, Passages, find_shared_passages
from levyline.llm.spans import SPAN_SCHEMA, compute_removal_mask, with_spans
from levyline.llm.suffix_automaton import SuffixAutomaton
from levyline.llm.texts import split_words

# An automaton uses about 500 bytes per word in a task, and a tenth of that when broadcast.
SHARD_WORDS = 200_000


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 13,
    shard_words: int = SHARD_WORDS,
    route_bytes: int = ROUTE_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `text` (the remaining words, joined by single spaces),
    `n_words`, `n_removed` and the maximal removed `spans` (zero-based word offsets `start` and
    exclusive `end`). Words are split on ASCII whitespace, not normalised, and compared by 64-bit
    hash. Matching uses the original input, so the first document containing a sequence keeps it,
    and repeats within a single document are preserved. Null text is treated as empty. Rows with
    the same id are not matched against each other, and rows with a null id are excluded from
    matching.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    passages = find_shared_passages(documents, WORDS, min_words, route_bytes)
    spans = settle(
        _find_matching_spans(passages, min_words, shard_words), "matched-words"
    )
    return map_texts(
        with_spans(documents, spans.unionByName(passages.copies)),
        _remove_spans,
        """doc_id long, text string, n_words long, n_removed long,
        spans array<struct<start: long, end: long>>""",
    )


def _find_matching_spans(
    passages: Passages, min_words: int, shard_words: int
) -> DataFrame:
    shard_bytes = shard_words * WORDS.size
    sort_cols = [F.desc("load"), F.asc("route")]
    # Each route has at least `min_words` words, which bounds how many routes fit in one shard.
    hot_routes = (
        passages.loads.orderBy(*sort_cols)
        .limit(shard_words // min_words)
        .withColumn("total", F.sum("load").over(Window.orderBy(*sort_cols)))
        .where(F.col("total") <= shard_bytes)
    )
    route_literals = ", ".join(f"{row.route}L" for row in hot_routes.collect())
    is_hot = F.expr(f"route IN ({route_literals})") if route_literals else F.lit(False)

    def match_shard(shard: pa.Table) -> pa.Table:
        return _find_maximal_matches(_build_automaton(shard), shard, min_words)

    return (
        replace(passages, originals=passages.originals.where(~is_hot))
        .in_shards(shard_bytes)
        .applyInArrow(match_shard, SPAN_SCHEMA)
        .unionByName(_match_by_broadcast(passages.originals.where(is_hot), min_words))
    )


def _match_by_broadcast(shard: DataFrame, min_words: int) -> DataFrame:
    state = pickle.dumps(
        vars(_build_automaton(shard.select("doc_id", "content").toArrow()))
    )
    broadcast_state = shard.sparkSession.sparkContext.broadcast(state)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in split_batches(batches, "content"):
            if automaton is None:
                automaton = SuffixAutomaton()
                vars(automaton).update(pickle.loads(broadcast_state.value))
            yield from _find_maximal_matches(automaton, batch, min_words).to_batches()

    return shard.mapInArrow(match_partition, SPAN_SCHEMA)


def _iter_sequences(
    passages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[list[int], int]]:
    words, offsets = binary_parts(passages["content"], WORDS.dtype)
    for doc_id, start, end in zip(passages["doc_id"].to_pylist(), offsets, offsets[1:]):
        yield words[start:end].tolist(), doc_id


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    for words, doc_id in _iter_sequences(shard.sort_by("doc_id")):
        automaton.add(words, doc_id)
    return automaton


def _find_maximal_matches(
    automaton: SuffixAutomaton, passages: pa.Table | pa.RecordBatch, min_words: int
) -> pa.Table:
    """Return matches of at least `min_words` words that cannot be extended to the right."""
    statistics = [
        automaton.matching_statistics(*sequence)
        for sequence in _iter_sequences(passages)
    ]
    offsets = lengths_to_offsets(
        np.array([len(passage_stats) for passage_stats in statistics])
    )
    match_lengths = np.concatenate(statistics)
    last_indices = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    row_ids = np.searchsorted(offsets, last_indices, "right") - 1
    ends = passages["start"].to_numpy()[row_ids] + last_indices + 1 - offsets[row_ids]
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(row_ids),
            "text_hash": passages["text_hash"].take(row_ids),
            "start": ends - match_lengths[last_indices],
            "end": ends,
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    keep_mask, spans = compute_removal_mask(batch, words.offsets)
    n_kept = segment_sums(keep_mask, words.offsets)
    kept_words = list_array(
        words.spellings().filter(keep_mask), lengths_to_offsets(n_kept)
    )
    return {
        "doc_id": batch["doc_id"],
        "text": pc.binary_join(kept_words, b" ").view(pa.string()),
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "spans": spans,
    }
