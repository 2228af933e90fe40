"""End-to-end tests for the corpus pipeline and its stage outputs."""

import hashlib

import pytest

import corpus_pipeline
from hazardcast.llm.secret_scan import MASK
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents_df,
    make_near_duplicate,
    plain_tokenizer,
    generate_text,
)
from tests.support import assert_same_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    original = generate_text(1, 300)
    benchmark_text = generate_text(2, 30)
    # Fake credential used only for this test.
    secret = hashlib.sha1(b"made up").hexdigest()
    texts = [
        original,
        "again and again " * 40,
        None,
        original,
        make_near_duplicate(original, 1, 2),
    ]
    texts += [
        f"{generate_text(3, 50)} {benchmark_text}",
        f'{generate_text(4, 50)} token = "{secret}"',
        generate_text(5, 900),
    ]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "'web' AS source", "length(text) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        [row.doc_id for row in collect_sorted_by_id(df)] for df in stage_dfs[:-1]
    ]
    assert ids_by_stage == [[0, 3, 4, 5, 6, 7], [0, 5, 6, 7], [0, 6, 7], [0, 6, 7]]
    redacted_texts = {
        doc_id: texts[doc_id].replace(secret, MASK) for doc_id in ids_by_stage[-1]
    }
    expected_counts = {
        doc_id: len(plain_tokenizer().encode(text)) + 1
        for doc_id, text in redacted_texts.items()
    }
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected_counts


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, empty
):
    duplicate_text = generate_text(1, 40)
    null_id_text = generate_text(2, 40)
    long_text = generate_text(3, 60_000)
    benchmark_text = generate_text(4, 30)
    expected_rows = (
        [] if empty else [(1, duplicate_text), (1, long_text), (None, null_id_text)]
    )
    dropped_rows = (
        []
        if empty
        else [
            (1, duplicate_text),
            (None, duplicate_text),
            (2, None),
            (3, ""),
            (4, benchmark_text),
        ]
    )
    conflicting_columns = [
        f"string(NULL) AS {name}"
        for name in "source key row kept scan ids start".split()
    ]
    docs = spark.createDataFrame(
        expected_rows + dropped_rows, "doc_id long, text string"
    )
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars", *conflicting_columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(None, benchmark_text), (1, None), (1, "")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    cleaned_df = spark.read.parquet(f"{tmp_path}/out/secret_redaction")
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected_rows)
    expected_counts = [
        (doc_id, len(plain_tokenizer().encode(text)) + 1)
        for doc_id, text in expected_rows
    ]
    token_counts_df = (
        pieces_df.groupBy("doc_id", "doc_tokens").sum("length").drop("doc_tokens")
    )
    assert_same_rows(token_counts_df, expected_counts)
