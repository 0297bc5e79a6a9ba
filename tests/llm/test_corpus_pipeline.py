"""Tests for the corpus pipeline. The credential and benchmark item are synthetic."""

import corpus_pipeline
from bloomtide.llm.sentence_pieces import load_piece_model, make_piece_decoder
from bloomtide.session import materialize
from tests.llm.corpora import make_documents, edge_case_rows, text
from tests.support import assert_rows, physical_plan

BENCHMARK_ITEM = text("item", 30)


def write_benchmark(spark, data_dir):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(doc_id, text(doc_id, 40)) for doc_id in range(12)]
    rows = [
        *(
            (doc_id, f"{content}\nAll rights reserved {doc_id}")
            for doc_id, content in clean_rows
        ),
        (20, "too short"),
        (21, None),
        (22, f"{clean_rows[3][1]} again"),
        (23, f"{text('leak', 50)} {BENCHMARK_ITEM}"),
        *[(24, f"{text('secret', 30)} token = abcdef123")] * 2,
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))
    decoded_df = encoded_df.select(
        "doc_id", make_piece_decoder(spark, load_piece_model())("ids")
    )
    assert_rows(decoded_df, [*clean_rows, (24, f"{text('secret', 30)} [SECRET]")])


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    rows = [*edge_case_rows(), (1, f"{text('secret', 30)} token = abcdef123")]
    docs = materialize(make_documents(spark, rows))
    data_dir = write_benchmark(spark, tmp_path)
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        result_rows = result_df.collect()
        assert all(
            row.n_chars == len(row.text or "") and row.kept == "kept"
            for row in result_rows
        )
        row_counts[name] = len(result_rows)
    assert row_counts == {
        "quality_rules": 11,
        "near_duplicates": 14,
        "decontamination": 20,
        "secret_scan": 20,
    }


def test_stages_evaluate_python_udf_once(spark):
    docs = materialize(make_documents(spark, [(1, text(1, 40))]))
    for stage in (corpus_pipeline.filter_by_quality, corpus_pipeline.encode_pieces):
        assert physical_plan(stage(spark, docs, "")).count(") ArrowEvalPython") == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).collect() == []
