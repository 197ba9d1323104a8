"""Test that token files round-trip the exact IDs produced by the tokenizers library."""

import json
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from levyline.llm import queries, stream_vbyte
from levyline.llm.token_files import (
    RANKS_FILE,
    default_tokenizer_path,
    read_token_files,
    write_token_files,
)
from levyline.llm.tokenizing import BulkTokenizer
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r.,!?'aZ9é×ß漢🙂 \u0085 ́\x00\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def bulk(request):
    return BulkTokenizer(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    )


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_bulk_tokenizer_matches_reference_token_ids(bulk, texts):
    batch = pa.array(texts, pa.string())
    for ids, offsets in bulk.encode([batch, batch]):
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [encode_text(bulk.tokenizer, text) for text in texts]


def test_added_token_with_space_disables_word_splitting():
    config = json.loads(Path(default_tokenizer_path()).read_text("utf-8"))
    assert BulkTokenizer(json.dumps(config)).by_word
    config["added_tokens"][0]["content"] = "<end of text>"
    assert not BulkTokenizer(json.dumps(config)).by_word


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([255, 256, 0x010203, 0x01020304, 0]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 3, 2, 1, 4, 3, 2, 1, 0]
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 5)


def test_writes_all_rows_in_id_order_and_ranks_tokens_by_frequency(
    spark, tokenizer, tmp_path
):
    output_dir = tmp_path / "with a blank"
    rows = [
        *((doc_id * 7 % 50, generate_text(doc_id, 40)) for doc_id in range(50)),
        *make_edge_case_rows(),
    ]
    shards_df = write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        default_tokenizer_path(),
        70_000,
        shard_bytes=999,
    )
    assert {shard.file for shard in shards_df.collect()} | {RANKS_FILE} == set(
        os.listdir(output_dir)
    )

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, (*encode_text(tokenizer, text), 70_000)) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    counts = Counter(token for _, ids in expected for token in ids)
    ranked_tokens = np.fromfile(output_dir / RANKS_FILE, "<u4").tolist()
    assert ranked_tokens == sorted(
        range(70_001), key=lambda token: (-counts[token], token)
    )


def test_empty_table_round_trips_and_non_empty_output_dir_is_rejected(spark, out):
    with pytest.raises(ValueError, match="no finished"):
        read_token_files(spark, out)
    write_token_files(make_documents_df(spark, []), out, default_tokenizer_path(), 2)
    assert read_token_files(spark, out).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(
            make_documents_df(spark, []), out, default_tokenizer_path(), 2
        )


def test_token_file_index_matches_sample_documents(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for row in (
        queries.table(spark, sample_dir("sf0.001"), "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*encode_text(tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(queries.token_file_index(spark, sample_dir("sf0.001")).collect())
        == expected
    )
