"""Helpers for removing word or byte spans from their source documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    list_array,
    unpack_list_array,
    merge_spans,
    offsets_to_segment_ids,
    concat_ranges,
)
from levyline.llm.corpus import DOCUMENT_KEY, select_id_and_text, text_hash

SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `text` with its span `starts` and `ends` (null if none)."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("all")
    )
    return (
        select_id_and_text(documents, text_hash())
        .join(spans_by_doc, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "text",
            F.col("all.start").alias("starts"),
            F.col("all.end").alias("ends"),
        )
    )


def compute_removal_mask(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask and each row's merged removal spans for a batch of `with_spans` rows.

    The mask is True for the words or bytes to keep.
    """
    starts, span_offsets = unpack_list_array(batch["starts"])
    ends, _ = unpack_list_array(batch["ends"])
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = padded_offsets[offsets_to_segment_ids(span_offsets)]
    starts, ends = merge_spans(starts + shift, ends + shift)
    row_offsets = np.searchsorted(starts, padded_offsets)
    row_ids = offsets_to_segment_ids(row_offsets)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[concat_ranges(starts - row_ids, ends - starts)] = False
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_ids], ends - padded_offsets[row_ids]],
        ["start", "end"],
    )
    return keep_mask, list_array(spans, row_offsets)
