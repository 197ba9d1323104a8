"""Find documents that leak a benchmark item, even with its parts reordered or spread out.

A seed is the Karp-Rabin hash of `min_match` consecutive terms. Joining documents to items on
their seeds gives an upper bound on each document's coverage of an item. Pairs that could reach
the threshold are verified by greedy string tiling (Wise, "String Similarity via Greedy String
Tiling and Running Karp-Rabin Matching", 1993).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import (
    list_array,
    mix64,
    run_offsets,
    find_true_runs,
    window_hashes,
)
from levyline.llm.corpus import (
    DOCUMENT_KEY,
    select_id_and_text,
    map_texts,
    ensure_min_parallelism,
    settle,
    text_hash,
)
from levyline.llm.texts import Texts, split_terms, hash_word_windows
from levyline.operators.relational import broadcast_if_small, join_summary
from levyline.sources.scratch import stash

# Size of the Bloom filter of benchmark seeds, in 64-bit words (8 MB). The size is fixed, so a
# larger benchmark sends more false positives to the join, but no match is lost.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_FILTER_SHIFTS = (20, 26, 32, 38)

# Seeds that occur more often than this in the benchmark are treated as part of an item template.
TEMPLATE_FREQUENCY_THRESHOLD = 8

Tile = tuple[int, int, int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return one row per input row, with `doc_id`, `contaminated` and the match details.

    Texts are compared as lowercase alphanumeric terms. Tiles are common runs of at
    least `min_match` terms that overlap in neither text. A document is contaminated if its tiles
    cover at least `min_coverage` of the terms of some item in `benchmark` (`item_id`, `text`).
    `n_items` counts those items. `item_id`, `coverage` and `tiles` (`item_start`, `doc_start`,
    `length`, in terms, zero-based) describe the item with the highest coverage, with ties broken
    by lowest id, and are null for a clean document. A null text, or one shorter than `min_match`,
    matches nothing. Items are deduplicated by text, keeping the lowest id.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    leaks = find_leaked_items(documents, benchmark, min_match, min_coverage)
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    leak_summary = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    doc_keys = select_id_and_text(documents, text_hash()).drop("text")
    join_condition = [
        doc_keys[key].eqNullSafe(leak_summary[key]) for key in DOCUMENT_KEY
    ]
    return doc_keys.join(leak_summary, join_condition, "left").select(
        doc_keys["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows of `documents` that `find_contamination` flags, preserving all columns."""
    leaks = find_leaked_items(documents, benchmark, min_match, min_coverage).select(
        *DOCUMENT_KEY
    )
    join_condition = documents["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        text_hash() == leaks["text_hash"]
    )
    return documents.join(broadcast_if_small(leaks), join_condition, "left_anti")


def find_leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return every document-item pair that reaches `min_coverage`, with `coverage` and `tiles`."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = benchmark.groupBy(
        F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    ).agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
    items = stash(items.withColumn("item", F.monotonically_increasing_id()), "items")
    seeds = stash(_extract_item_seeds(items, min_match), "item-seeds")
    seeds = stash(_drop_template_seeds(seeds, min_match, min_coverage), "telling-seeds")
    candidate_docs = stash(
        _find_candidate_documents(documents, _build_bloom_filter(seeds), min_match),
        "suspects",
    )

    # Upper bound: tiles can only cover item terms in shared seeds or dropped template seeds (`assumed`).
    max_coverage = (
        _count_covered_terms("places", min_match) + F.col("assumed")
    ) / F.col("n_terms")
    candidate_pairs = (
        candidate_docs.select(
            *DOCUMENT_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
        )
        .join(broadcast_if_small(seeds), "seed")
        .groupBy(
            "text_hash",
            F.col("doc_id").alias("candidate"),
            "item",
            "n_terms",
            "assumed",
        )
        .agg(F.collect_set("place").alias("places"))
        .where(max_coverage >= min_coverage)
        .select("candidate", F.col("text_hash").alias("candidate_hash"), "item")
    )
    is_candidate = F.col("doc_id").eqNullSafe(F.col("candidate")) & (
        F.col("text_hash") == F.col("candidate_hash")
    )
    pairs = (
        candidate_docs.join(candidate_pairs, is_candidate)
        .join(broadcast_if_small(items.withColumnRenamed("text", "item_text")), "item")
        .select(*DOCUMENT_KEY, "text", "item", "item_id", "item_text")
    )
    leaks = _compute_tiles(pairs, min_match).where(F.col("coverage") >= min_coverage)
    return settle(leaks.distinct().drop("item"), "leaks")


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two hash sequences, returning (pattern start, text start, length) in marking order.

    The longest common run of unmarked terms is repeatedly marked in both sequences. Ties are
    broken by the earliest start in the pattern, then in the text. The search length is halved
    on each pass, so the many short matches inside a long one are never examined.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = min_match
    while 2 * search_length <= min(len(pattern), len(text), 64):
        search_length *= 2
    while search_length >= min_match and pattern_unmarked.sum() >= min_match:
        heap = list(
            _maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        heapify(heap)
        while heap:
            neg_len, pat_pos, text_pos = heappop(heap)
            unmarked = (
                pattern_unmarked[pat_pos : pat_pos - neg_len]
                & text_unmarked[text_pos : text_pos - neg_len]
            )
            if unmarked.all():
                pattern_unmarked[pat_pos : pat_pos - neg_len] = text_unmarked[
                    text_pos : text_pos - neg_len
                ] = False
                tiles.append((pat_pos, text_pos, -neg_len))
                continue
            for start, end in zip(
                *(edges.tolist() for edges in find_true_runs(unmarked))
            ):
                if end - start >= search_length:
                    heappush(heap, (start - end, pat_pos + start, text_pos + start))
        search_length //= 2
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for unmarked matches of at least `search_length`."""
    pattern_positions, pattern_hashes = _unmarked_windows(
        pattern, pattern_unmarked, search_length
    )
    text_positions, text_hashes = _unmarked_windows(text, text_unmarked, search_length)
    is_shared = np.isin(text_hashes, pattern_hashes)
    pattern_windows = dict(zip(pattern_positions.tolist(), pattern_hashes.tolist()))
    text_windows = dict(
        zip(text_positions[is_shared].tolist(), text_hashes[is_shared].tolist())
    )
    positions_by_hash = defaultdict(list)
    for pat_pos, window_hash in pattern_windows.items():
        positions_by_hash[window_hash].append(pat_pos)

    def windows_match(pat_pos: int, text_pos: int) -> bool:
        return pat_pos in pattern_windows and pattern_windows[
            pat_pos
        ] == text_windows.get(text_pos)

    for text_pos, window_hash in text_windows.items():
        for pat_pos in positions_by_hash[window_hash]:
            if not windows_match(pat_pos - 1, text_pos - 1):
                extension = 0
                while windows_match(pat_pos + extension + 1, text_pos + extension + 1):
                    extension += 1
                yield -(search_length + extension), pat_pos, text_pos


def _unmarked_windows(
    hashes: np.ndarray, free: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_cumsum = np.append(0, np.cumsum(~free))
    positions = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    return positions, window_hashes(hashes, width)[positions]


def _extract_seeds(texts: Texts, min_match: int) -> tuple[np.ndarray, ...]:
    """Return all seeds, with each one's text index, position in that text, and text term count."""
    terms = split_terms(texts)
    hashes, starts, text_idx = hash_word_windows(
        terms.hashes(), terms.offsets, min_match
    )
    return (
        mix64(hashes).view(np.int64),
        text_idx,
        starts - terms.offsets[text_idx],
        terms.counts[text_idx],
    )


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    def extract_batch_seeds(batch: pa.RecordBatch) -> dict:
        seeds, text_idx, positions, n_terms = _extract_seeds(batch["text"], min_match)
        return {
            "seed": seeds,
            "item": batch["item"].take(text_idx),
            "place": positions,
            "n_terms": n_terms,
        }

    return map_texts(
        items, extract_batch_seeds, "seed long, item long, place long, n_terms long"
    )


def _drop_template_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop an item's template seeds if they cannot reach `min_coverage` on their own.

    They would join every document containing the template to every item. No leak is missed, since
    it must also share another seed, and the template's terms are then `assumed` to be covered.
    """
    template_seeds = (
        seeds.groupBy("seed")
        .count()
        .where(F.col("count") > TEMPLATE_FREQUENCY_THRESHOLD)
    )
    prunable_positions = (
        join_summary(seeds, template_seeds, ["seed"], "left_semi")
        .groupBy("item", "n_terms")
        .agg(F.collect_set("place").alias("places"))
        .withColumn("assumed", _count_covered_terms("places", min_match))
        .where(F.col("assumed") / F.col("n_terms") < min_coverage)
    )
    return (
        seeds.join(prunable_positions, ["item", "n_terms"], "left")
        .where(F.isnull("places") | ~F.array_contains("places", F.col("place")))
        .select(*seeds.columns, F.coalesce("assumed", F.lit(0)).alias("assumed"))
    )


def _count_covered_terms(places: str, min_match: int) -> Column:
    """Count the distinct terms covered by seeds starting at the positions in the `places` array."""
    spans = F.transform(places, lambda start: F.sequence(start, start + min_match - 1))
    return F.size(F.array_distinct(F.flatten(spans)))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits pick a word, and higher bits set four bits in it."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    words = (
        seeds.groupBy(F.pmod("seed", F.lit(BLOOM_FILTER_WORDS)).alias("word"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _find_candidate_documents(
    documents: DataFrame, bloom: np.ndarray, min_match: int
) -> DataFrame:
    """Return the documents that may share a seed with the benchmark, along with those `seeds`."""
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom)

    def filter_batch(batch: pa.RecordBatch) -> dict:
        seeds, text_idx, _, _ = _extract_seeds(batch["text"], min_match)
        words = bloom_broadcast.value[seeds & (BLOOM_FILTER_WORDS - 1)]
        for shift in BLOOM_FILTER_SHIFTS:
            hits = np.flatnonzero((words >> ((seeds >> shift) & 63)) & 1)
            seeds = seeds[hits]
            text_idx = text_idx[hits]
            words = words[hits]
        offsets = run_offsets(text_idx)
        candidates = batch.take(text_idx[offsets[:-1]])
        return dict(
            zip(candidates.schema.names, candidates.columns),
            seeds=list_array(seeds, offsets),
        )

    rows = ensure_min_parallelism(select_id_and_text(documents, text_hash()))
    rows = rows.withColumn("text", F.make_valid_utf8("text"))
    return map_texts(
        rows,
        filter_batch,
        "doc_id long, text string, text_hash long, seeds array<long>",
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    def hash_terms(texts: Texts) -> list[np.ndarray]:
        terms = split_terms(texts)
        return np.split(terms.hashes(), terms.offsets[1:-1])

    def tile_batch(batch: pa.RecordBatch) -> dict:
        items = hash_terms(batch["item_text"])
        tiles = [
            sorted(greedy_string_tiling(item, text, min_match))
            for item, text in zip(items, hash_terms(batch["text"]))
        ]
        coverage = [
            sum(tile[2] for tile in pair_tiles) / len(item)
            for pair_tiles, item in zip(tiles, items)
        ]
        return dict(
            zip(batch.schema.names, batch.columns), coverage=coverage, tiles=tiles
        )

    schema = """doc_id long, text_hash long, item long, item_id long, coverage double,
        tiles array<struct<item_start: int, doc_start: int, length: int>>"""
    return map_texts(pairs, tile_batch, schema)
