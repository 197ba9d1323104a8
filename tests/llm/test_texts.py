"""Test vectorised text splitting and hashing against a Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from levyline.llm.arrays import slice_by_size, merge_spans
from levyline.llm.texts import split_terms, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text(" \t\n\rab\x00é漢🙂 ", max_size=40), max_size=6)


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    word_hash_pairs = set(zip(expected, words.hashes().tolist()))
    assert (
        len(word_hash_pairs) == len(set(expected)) == len(set(words.hashes().tolist()))
    )


def test_word_hash_depends_on_every_byte_and_its_position():
    base = "abcdefghijklmnopqrstuvwxyz0123456789"
    variants = {base[:i] + "!" + base[i + 1 :] for i in range(len(base))}
    variants |= {
        base,
        base[:8] + base[16:24] + base[8:16] + base[24:],
        "a",
        "a\x00",
        "a\x00\x00",
    }
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes())) == len(
        variants
    )


def test_split_terms_ignores_case_and_punctuation():
    terms = split_terms(pa.array(["“Éa”—don't¿x2。漢字", None, "Z"]))
    decoded_terms = [term.decode() for term in terms.spellings().to_pylist()]
    assert decoded_terms == ["éa", "don", "t", "x2", "漢字", "z"]
    assert terms.counts.tolist() == [5, 0, 1]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_returns_contiguous_covered_ranges(spans):
    starts = np.array([start for start, _ in spans], np.int64)
    ends = starts + np.array([length for _, length in spans], np.int64)
    coverage_mask = "".join(
        "x" if ((starts <= i) & (i < ends)).any() else " " for i in range(40)
    )
    assert list(zip(*merge_spans(starts, ends))) == [
        match.span() for match in re.finditer("x+", coverage_mask)
    ]


def test_slice_by_size_isolates_oversized_items():
    slices = slice_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
