"""End-to-end tests that the token files reflect the output of every pipeline stage."""

import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from levyline.llm import queries
from levyline.llm.token_files import default_tokenizer_path
from tests.llm.corpora import replace_random_words, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import INSULTS, generate_toxic_text
from tests.support import force_many_partitions


def test_filters_bad_documents_and_tokenizes_the_rest_in_mix_order(
    spark, tmp_path, out, monkeypatch
):
    benchmark_text = generate_text(1, 30)
    clean_rows = [
        (doc_id, generate_text(30_000 + doc_id, 80), "ab"[doc_id // 100])
        for doc_id in range(200)
    ]
    toxic_rows = [
        (200 + seed, generate_toxic_text(seed, INSULTS), "a") for seed in range(50)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "a"),
        (301, replace_random_words(clean_rows[1][1], 1, 1), "b"),
        clean_rows[2],
    ]
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in make_edge_case_rows()[:8]
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        (400, f"{generate_text(2, 50)} {benchmark_text}", "b"),
        *edge_case_rows,
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).selectExpr("*", "1 AS row")
    labels = [(row[0], int(row in toxic_rows)) for row in clean_rows + toxic_rows[:40]]
    tables = {
        "documents": input_df,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_outputs = []
    original_settle = corpus_pipeline.settle

    def capture_stage_output(*args):
        stage_outputs.append(original_settle(*args))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", capture_stage_output)
    with force_many_partitions(spark):
        index_rows = (
            corpus_pipeline.run(spark, str(tmp_path), out).orderBy("start").collect()
        )
    assert [stage_df.count() for stage_df in stage_outputs] == [
        212,
        209,
        208,
        8 + 2 * 70,
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_outputs)

    rows_by_id = {row[0]: row for row in clean_rows + edge_case_rows}
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    sources = "".join(rows_by_id[row.doc_id][2] or "" for row in index_rows)
    assert sources == "ab" * 70
    for row in index_rows:
        token_ids = tokenizer.encode(
            rows_by_id[row.doc_id][1] or "", add_special_tokens=False
        ).ids
        assert row.ids_crc32 == zlib.crc32(
            np.array([*token_ids, queries.END_OF_DOCUMENT], "<u4").tobytes()
        )


def test_every_stage_handles_empty_input(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    empty_df = queries.table(spark, data_dir, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
