"""Exact substring deduplication using suffix arrays.

Removes long byte strings that also occur in an earlier document. A single index would be many
times the size of the corpus and would not fit on one machine, so the routing keys from `passages`
partition it into independent shards. Within a shard, passages are processed in batches in
document order. Each batch is matched against the shard's `SuffixArrayFamily`, then merged into it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from levyline.llm.arrays import (
    binary_array,
    binary_parts,
    lengths_to_offsets,
    segment_sums,
    run_offsets,
)
from levyline.llm.corpus import map_texts, split_batches, settle
from levyline.llm.minimizers import BYTES
from levyline.llm.passages import ROUTE_BYTES, find_shared_passages
from levyline.llm.spans import SPAN_SCHEMA, compute_removal_mask, with_spans
from levyline.llm.suffix_arrays import SuffixArrayFamily

SHARD_BYTES = 1 << 20
BATCH_BYTES = 256 << 10


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    batch_bytes: int = BATCH_BYTES,
    route_bytes: int = ROUTE_BYTES,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns one row per input row: `doc_id`, `kept` (the remaining UTF-8 bytes; a removal may split
    a character), `n_bytes`, `n_removed` and the maximal removed `spans` (zero-based `start` and
    exclusive `end`). Matches never cross document boundaries and are computed on the original
    input, so the earliest document keeps its copy and repeats within one document are retained.
    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    passages = find_shared_passages(documents, BYTES, min_bytes, route_bytes)

    def find_duplicate_spans(shard: pa.Table) -> pa.Table:
        index = SuffixArrayFamily(min_bytes, capacity=shard["content"].nbytes)
        batches = split_batches(
            shard.sort_by("doc_id").to_batches(), "content", batch_bytes
        )
        return pa.concat_tables(_find_matching_spans(index, batch) for batch in batches)

    shards = passages.in_shards(shard_bytes)
    spans = settle(
        shards.applyInArrow(find_duplicate_spans, SPAN_SCHEMA), "matched-bytes"
    )
    return map_texts(
        with_spans(documents, spans.unionByName(passages.copies)),
        _remove_spans,
        """doc_id long, kept binary, n_bytes long, n_removed long,
        spans array<struct<start: long, end: long>>""",
    )


def _find_matching_spans(index: SuffixArrayFamily, batch: pa.RecordBatch) -> pa.Table:
    """Index a batch of passages and merge matches at consecutive byte positions into spans."""
    data, offsets = binary_parts(batch["content"])
    matches = np.sort(index.add_batch(data, offsets, batch["doc_id"].to_numpy()))
    row_idx = np.searchsorted(offsets, matches, "right") - 1
    runs = run_offsets(row_idx, matches - np.arange(len(matches)))
    row_idx = row_idx[runs[:-1]]
    starts = batch["start"].to_numpy()[row_idx] + matches[runs[:-1]] - offsets[row_idx]
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "start": starts,
            "end": starts + np.diff(runs) + index.depth - 1,
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = binary_parts(batch["text"])
    keep_mask, spans = compute_removal_mask(batch, offsets)
    n_kept = segment_sums(keep_mask, offsets)
    return {
        "doc_id": batch["doc_id"],
        "kept": binary_array(data[keep_mask], lengths_to_offsets(n_kept)),
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(offsets) - n_kept,
        "spans": spans,
    }
