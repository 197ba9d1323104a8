"""Co-locate candidate duplicate passages without an all-pairs comparison of the texts.

A window cannot be a duplicate if its seed (see `minimizers`) occurs in no other document. Every
other window is assigned a partition key, `route`: the smallest id of a document with its seed.
Adjacent windows usually share a route and are shuffled as one passage.

Identical windows from different documents are guaranteed to be in passages with the same `route`.
The caller finds the actual matches by building an index over each route.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    binary_array,
    binary_parts,
    slice_by_size,
    lookup_sorted,
    run_start_mask,
    run_offsets,
)
from levyline.llm.corpus import (
    DOCUMENT_KEY,
    MAX_BATCH_BYTES,
    select_id_and_text,
    group_by_partition,
    get_partition_count,
    split_batches,
    settle,
    count_text_bytes,
    text_hash,
)
from levyline.llm.minimizers import MinimizerScheme, SequenceEncoding
from levyline.operators.relational import broadcast_if_small, join_summary, union_all

BLOCK_BYTES = 16 << 20

# Routes with more distinct content than this are split to keep their size bounded.
ROUTE_BYTES = 1 << 20

PASSAGE_SCHEMA = (
    "route long, doc_id long, text_hash long, start long, end long, content binary"
)


@dataclass(frozen=True)
class Passages:
    """Candidate passages, deduplicated within each route.

    `originals` holds each distinct passage of a route from its first document (`PASSAGE_SCHEMA`).
    `copies` holds the spans (`doc_id`, `text_hash`, `start`, `end`) of exact duplicates in later
    documents, so a passage is indexed once however many there are. `loads` has the `load` of
    each `route`: the total size of its originals in bytes.
    """

    originals: DataFrame
    copies: DataFrame
    loads: DataFrame

    def in_shards(self, shard_bytes: int) -> GroupedData:
        """Group the originals into shards of about `shard_bytes` without splitting any route."""
        n_shards = get_partition_count(
            self.loads, self.loads.agg(F.sum("load")).first()[0], shard_bytes
        )
        return group_by_partition(self.originals, F.xxhash64("route"), n_shards)


def find_shared_passages(
    documents: DataFrame,
    encoding: SequenceEncoding,
    window: int,
    route_bytes: int = ROUTE_BYTES,
) -> Passages:
    """Find passages covering every run of `window` units shared by two documents. Skips null ids.

    A route becomes skewed when many documents share its seeds but differ around them. It is then
    split and rerouted: first by seed, which breaks large groups of near duplicates into identical
    pieces, and then by whole window, which spreads out the contexts of a common short line.
    """
    if window < 1:
        raise ValueError("A window holds at least one unit.")
    scheme = MinimizerScheme(encoding, window, width=max(3 * window // 5, 1))
    passages = _split_originals_and_copies(_route_passages(documents, scheme))
    completed = []
    for finer_scheme in (scheme, replace(scheme, width=window)):
        skewed_routes = passages.loads.where(F.col("load") > route_bytes)
        if skewed_routes.isEmpty():
            break
        skewed_routes = broadcast_if_small(settle(skewed_routes, "crowded-routes"))
        unskewed_df = passages.originals.join(skewed_routes, "route", "left_anti")
        loads = passages.loads.where(F.col("load") <= route_bytes)
        completed.append(Passages(unskewed_df, passages.copies, loads))
        skewed_df = passages.originals.join(skewed_routes, "route", "left_semi")
        passages = _split_originals_and_copies(
            _reroute_passages(skewed_df, finer_scheme)
        )
    dfs_by_field = zip(*(vars(part).values() for part in [*completed, passages]))
    return Passages(*map(union_all, dfs_by_field))


def _route_passages(documents: DataFrame, scheme: MinimizerScheme) -> DataFrame:
    """Shuffle each document block's seeds to buckets, find shared seeds and extract their passages.

    A block emits at most two entries per seed, even for a hot seed that occurs in a third of all
    documents. Seeds are shuffled as packed arrays, one row per block and bucket. The high 32 bits
    select the bucket and only the low 32 bits are sent: the resulting collisions can add extra
    passages but never drop one.
    """
    df = select_id_and_text(documents, text_hash()).where("doc_id IS NOT NULL")
    n_blocks = get_partition_count(df, count_text_bytes(df), BLOCK_BYTES)
    blocks = group_by_partition(df, F.xxhash64("doc_id"), n_blocks)

    def bucket_seeds(seeds: np.ndarray) -> np.ndarray:
        return ((seeds >> 33 & 0x7FFFFFFF) * n_blocks >> 31) << 32 | seeds & 0xFFFFFFFF

    def emit_seeds(block: pa.Table) -> pa.Table:
        seeds, doc_ids = [], []
        for chunk in split_batches(block.to_batches()):
            spans = scheme.stretches(*scheme.units.split(chunk["text"]))
            seeds.append(bucket_seeds(spans.seeds))
            doc_ids.append(chunk["doc_id"].to_numpy()[spans.text])
        seeds, min_doc_ids, is_shared = _first_document_per_seed(
            np.concatenate(seeds), np.concatenate(doc_ids)
        )
        seeds = np.repeat(seeds, 1 + is_shared)
        min_doc_ids = np.repeat(min_doc_ids, 1 + is_shared)
        return _pack_seed_messages(
            seeds >> 32, block["part"][0].as_py(), seeds, min_doc_ids
        )

    def find_shared_seeds(bucket: pa.Table) -> pa.Table:
        block_ids, seeds, doc_ids = _unpack_seed_messages(bucket)
        order = np.argsort(seeds)
        offsets = run_offsets(seeds[order])
        counts = np.diff(offsets)
        doc_ids[order] = np.repeat(
            np.minimum.reduceat(doc_ids[order], offsets[:-1]), counts
        )
        shared = np.sort(order[np.repeat(counts > 1, counts)])
        return _pack_seed_messages(
            block_ids[shared], bucket["to"][0].as_py(), seeds[shared], doc_ids[shared]
        )

    def extract_passages(block: pa.Table, responses: pa.Table) -> pa.Table:
        bucket_ids, seeds, routes = _unpack_seed_messages(responses)
        seeds = bucket_ids << 32 | seeds.astype(np.int64) & 0xFFFFFFFF
        order = np.argsort(seeds)
        seeds, routes = seeds[order], routes[order]
        tables = []
        for chunk in split_batches(block.to_batches()):
            sequence, offsets = scheme.units.split(chunk["text"])
            spans = scheme.stretches(sequence, offsets)
            indices, is_shared = lookup_sorted(seeds, bucket_seeds(spans.seeds))
            routed_spans = replace(spans[is_shared], seeds=routes[indices[is_shared]])
            tables.append(routed_spans.joined().passages(chunk, sequence, offsets))
        return pa.concat_tables(tables)

    message_schema = "to int, sender int, seeds binary, doc_ids binary"
    requests = group_by_partition(
        blocks.applyInArrow(emit_seeds, message_schema), F.col("to"), n_blocks
    )
    responses = group_by_partition(
        requests.applyInArrow(find_shared_seeds, message_schema), F.col("to"), n_blocks
    )
    return blocks.cogroup(responses).applyInArrow(extract_passages, PASSAGE_SCHEMA)


def _first_document_per_seed(
    seeds: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct seeds, each seed's smallest doc id, and whether it is shared."""
    order = np.argsort(seeds)
    seeds, doc_ids = seeds[order], doc_ids[order]
    run_starts = run_offsets(seeds)[:-1]
    min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    return (
        seeds[run_starts],
        min_doc_ids,
        np.maximum.reduceat(doc_ids, run_starts) > min_doc_ids,
    )


def _pack_seed_messages(
    recipients: np.ndarray, sender: int, seeds: np.ndarray, doc_ids: np.ndarray
) -> pa.Table:
    offsets = run_offsets(recipients)
    return pa.table(
        {
            "to": recipients[offsets[:-1]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "seeds": binary_array(seeds.astype(np.int32), offsets),
            "doc_ids": binary_array(doc_ids, offsets),
        }
    )


def _unpack_seed_messages(messages: pa.Table) -> tuple[np.ndarray, ...]:
    seeds, offsets = binary_parts(messages["seeds"], np.int32)
    senders = np.repeat(
        messages["sender"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    return senders, seeds, binary_parts(messages["doc_ids"], np.int64)[0].copy()


def _reroute_passages(passages: DataFrame, scheme: MinimizerScheme) -> DataFrame:
    def split_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "content"):
            sequence, offsets = binary_parts(chunk["content"], scheme.units.dtype)
            doc_offsets = offsets[:-1] - chunk["start"].to_numpy()
            spans = scheme.stretches(sequence, offsets)
            for span_slice in slice_by_size(
                spans.ends - spans.starts, 8 * MAX_BATCH_BYTES
            ):
                yield from _deduplicate_locally(
                    spans[span_slice].passages(chunk, sequence, doc_offsets)
                ).to_batches()

    return passages.mapInArrow(split_by_seed, PASSAGE_SCHEMA)


def _deduplicate_locally(passages: pa.Table) -> pa.Table:
    """Deduplicate passages map-side to avoid shuffling duplicate content.

    Copies get null content, and consecutive copies within a document are merged into one row.
    """
    doc_ids, text_hashes, starts, ends = (
        passages[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "end")
    )
    content_ids = (
        pc.dictionary_encode(passages["content"]).combine_chunks().indices.to_numpy()
    )
    min_doc_ids = np.full(len(passages), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_copy = doc_ids > min_doc_ids[content_ids]
    is_start = run_start_mask(doc_ids, text_hashes, is_copy) | ~is_copy
    is_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    columns = {name: passages[name].filter(is_start) for name in passages.column_names}
    columns["end"] = np.maximum.reduceat(ends, np.flatnonzero(is_start))
    columns["content"] = pc.if_else(is_copy[is_start], None, columns["content"])
    return pa.table(columns)


def _split_originals_and_copies(passages: DataFrame) -> Passages:
    """Split passages into originals and copies. Null content marks an already identified copy."""
    passages = settle(passages, "passages")
    has_content = F.isnotnull("content")
    hashed_df = passages.where(has_content).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    min_doc_ids = hashed_df.groupBy("route", "digest").agg(
        F.min("doc_id").alias("first")
    )
    marked_df = settle(
        join_summary(hashed_df, min_doc_ids, ["route", "digest"])
        .withColumn(
            "content", F.when(F.col("doc_id") == F.col("first"), F.col("content"))
        )
        .select(*passages.columns),
        "marked-passages",
    )
    copies = marked_df.unionByName(passages).where(~has_content)
    originals = marked_df.where(has_content)
    loads = originals.groupBy("route").agg(
        F.sum(F.octet_length("content")).alias("load")
    )
    return Passages(
        originals, copies.select(*DOCUMENT_KEY, "start", "end"), settle(loads, "loads")
    )
