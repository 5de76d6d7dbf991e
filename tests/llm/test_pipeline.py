"""End-to-end tests for the corpus pipeline on synthetic tables."""

from pathlib import Path

import corpus_pipeline
from tests.building import rows
from tests.llm.test_tokens import reference_tokenization, tokenizer_path
from tests.llm.texts import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)


def write_tables(spark, data_dir: Path, entries, labels) -> str:
    benchmark_df = documents(spark, [(0, generate_text(7, 20))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    documents(spark, entries).write.parquet(str(data_dir / "documents.parquet"))
    make_labels_df(spark, "quality", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path):
    entries = [(n, generate_text(n, 100 + n), "ab"[n % 5 == 0]) for n in range(100)]
    entries += [
        (100, generate_text(3, 103), "a"),
        (101, generate_text(101, 99).replace(" ", " | "), "a"),
    ]
    labels = [(doc_id, int(doc_id != 101)) for doc_id in range(102)]
    data_dir = write_tables(spark, tmp_path, entries + make_edge_case_rows(), labels)
    token_files = corpus_pipeline.build(spark, data_dir, str(tmp_path / "out"))

    stage_names = [name for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in stage_names
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        [n for (n,) in rows(df, "doc_id")] for df in stage_dfs
    )
    assert filtered_ids == [None, *range(101), 1007, 1008, 1008]
    assert deduped_ids == [None, *range(100), 1007, 1008]
    assert decontaminated_ids == [doc_id for doc_id in deduped_ids if doc_id != 7]
    assert set(mixed_ids) <= set(decontaminated_ids) and mixed_ids.count(5) == 3
    expected = reference_tokenization(
        rows(stage_dfs[-1], "doc_id", "text"), tokenizer_path()
    )
    assert rows(token_files.documents()) == expected

    output_paths = set((tmp_path / "out").rglob("*"))
    corpus_pipeline.build(spark, data_dir, str(tmp_path / "out"))
    assert set((tmp_path / "out").rglob("*")) == output_paths


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, None), (None, "")], [])
    )
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
