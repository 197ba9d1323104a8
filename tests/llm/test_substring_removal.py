"""Test word- and byte-level substring deduplication and their indexes against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levyline.llm import queries
from levyline.llm.arrays import lengths_to_offsets
from levyline.llm.minimizers import WORDS
from levyline.llm.passages import find_shared_passages
from levyline.llm.substring_dedup import remove_repeated_words
from levyline.llm.suffix_array_dedup import remove_repeated_bytes
from levyline.llm.suffix_arrays import SuffixArrayFamily
from levyline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def bytes_of(text):
    return (text or "").encode()


def compute_reference_removals(rows, tokenize, width):
    """Yield (doc_id, unit count, retained units, removed spans) for each row, by brute force."""
    rows = [(doc_id, tuple(tokenize(text))) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, units in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (hash(units[i : i + width]), doc_id) for i in range(len(units) - width + 1)
        )
    for doc_id, units in rows:
        removal_mask = bytearray(len(units))
        for i in range(len(units) - width + 1) if doc_id is not None else ():
            if min_doc_ids[hash(units[i : i + width])] < doc_id:
                removal_mask[i : i + width] = b"\x01" * width
        retained = tuple(
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        )
        yield doc_id, len(units), retained, tuple(
            match.span() for match in re.finditer(b"\x01+", removal_mask)
        )


def make_repeated_substring_rows():
    """Build exact and near duplicates, shared passages and lines, and two-word-vocabulary texts."""
    rng = random.Random(1)
    base = generate_text(1, 120)
    line = generate_text(2, 9)
    texts = [base, base, *(replace_random_words(base, seed, 3) for seed in range(12))]
    for seed in range(30):
        start = rng.randrange(100)
        excerpt = " ".join(base.split()[start : start + rng.randint(5, 20)])
        texts.append(
            f"{generate_text(100 + seed, 15)} {line}\n{generate_text(200 + seed, 8)}  {excerpt}"
        )
    texts += [" ".join(rng.choices(["yes", "no"], k=150)) for _ in range(25)]
    texts += ["again " * 20, "w" * 60]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def summarize_removals(rows, count_col, get_retained_units):
    assert all(
        row.n_removed == row[count_col] - len(get_retained_units(row)) for row in rows
    )
    return Counter(
        (
            row.doc_id,
            row[count_col],
            tuple(get_retained_units(row)),
            tuple(map(tuple, row.spans)),
        )
        for row in rows
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 300, "route_bytes": 4000}])
def test_remove_repeated_words_matches_brute_force(spark, sizes):
    result = remove_repeated_words(
        make_documents_df(spark, make_repeated_substring_rows()), **sizes
    ).collect()
    actual = summarize_removals(
        result, "n_words", lambda row: row.text.split(" ") if row.text else []
    )
    assert actual == Counter(
        compute_reference_removals(make_repeated_substring_rows(), words_of, 13)
    )


@pytest.mark.parametrize("sizes", [{}, {"batch_bytes": 300, "route_bytes": 3000}])
def test_remove_repeated_bytes_matches_brute_force(spark, sizes):
    result = remove_repeated_bytes(
        make_documents_df(spark, make_repeated_substring_rows()), **sizes
    ).collect()
    actual = summarize_removals(result, "n_bytes", lambda row: row.kept)
    assert actual == Counter(
        compute_reference_removals(make_repeated_substring_rows(), bytes_of, 50)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


def test_removal_queries_hash_deduplicated_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert sorted(queries.repeated_word_removal(spark, data_dir).collect()) == [
        (
            doc_id,
            count,
            count - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, count, retained, _ in compute_reference_removals(rows, words_of, 13)
    ]
    assert sorted(queries.repeated_byte_removal(spark, data_dir).collect()) == [
        (
            doc_id,
            count,
            count - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, count, retained, spans in compute_reference_removals(
            rows, bytes_of, 50
        )
    ]


def test_shared_lines_and_duplicate_texts_do_not_skew_routes(spark):
    line = generate_text(3, 11)
    duplicate = generate_text(4, 60)
    texts = [
        f"{generate_text(seed, 14)} {line} {generate_text(-seed - 5000, 14)}"
        for seed in range(10, 400)
    ]
    passages = find_shared_passages(
        make_documents_df(spark, enumerate(texts + [duplicate] * 400)), WORDS, 13, 2000
    )
    route_sizes_df = passages.originals.groupBy("route").agg(
        F.sum(F.octet_length("content"))
    )
    assert max(size for _, size in route_sizes_df.collect()) <= 2000
    assert passages.copies.where("`end` - start = 60").count() == 399


@given(st.lists(st.tuples(st.integers(0, 3), st.text("abc", max_size=12)), max_size=6))
def test_matching_statistics_return_longest_matches_in_earlier_documents(documents):
    automaton = SuffixAutomaton()
    for doc_id, text in sorted(documents):
        automaton.add(text.encode(), doc_id)
    for doc_id, text in documents:
        earlier_texts = [
            "",
            *(other for other_id, other in documents if other_id < doc_id),
        ]
        assert automaton.matching_statistics(text.encode(), doc_id) == [
            max(
                end - start
                for start in range(end + 1)
                if any(text[start:end] in other for other in earlier_texts)
            )
            for end in range(1, len(text) + 1)
        ]
    assert len(automaton.moves) <= 1 + 2 * sum(len(text) for _, text in documents)


@given(
    st.lists(
        st.lists(st.text("\x00a", max_size=30), min_size=1, max_size=3), max_size=8
    ),
    st.sampled_from([3, 8, 11]),
)
def test_suffix_arrays_find_exactly_the_substrings_seen_in_earlier_documents(
    batches, depth
):
    suffix_arrays, indexed_docs = SuffixArrayFamily(depth, 1000), []
    for texts in batches:
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        doc_ids = np.arange(len(indexed_docs), len(indexed_docs) + len(texts)) // 2
        indexed_docs += zip(doc_ids, texts)
        actual = suffix_arrays.add_batch(
            np.frombuffer("".join(texts).encode(), np.uint8), offsets, doc_ids
        )
        assert sorted(actual) == [
            offset + i
            for offset, doc_id, text in zip(offsets, doc_ids, texts)
            for i in range(len(text) - depth + 1)
            if any(
                text[i : i + depth] in other
                for other_id, other in indexed_docs
                if other_id < doc_id
            )
        ]


def test_levels_stay_sorted_and_merge_like_a_binary_counter():
    suffix_arrays = SuffixArrayFamily(10, 10_000)
    rng = random.Random(5)
    batches = [rng.randbytes(73) for _ in range(13)]
    for doc_id, data in enumerate(batches):
        suffix_arrays.add_batch(
            np.frombuffer(data, np.uint8), np.array([0, 73]), np.array([doc_id])
        )
    assert [len(level) for level in suffix_arrays.levels] == [8 * 64, 4 * 64, 64]
    for level in suffix_arrays.levels:
        suffixes = [b"".join(batches)[start : start + 10] for start in level.positions]
        assert suffixes == sorted(suffixes)
