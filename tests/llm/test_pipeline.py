"""End-to-end tests for the corpus pipeline, using the sample documents and synthetic variants of them."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from almanac.cli import find_jobs, main
from almanac.llm.quality import read_training_labels
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def write_corpus(corpus_dir, table):
    pq.write_table(table, corpus_dir / "documents.parquet")
    (corpus_dir / "labels.parquet").symlink_to(f"{get_sample_dir()}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_its_injected_defect_and_retains_other_documents(
    spark, tmp_path
):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    longest, second_longest, third_longest = sorted(
        {texts[doc_id] for doc_id in labels if labels[doc_id]}, key=len
    )[:-4:-1]
    unique_text = " ".join(reversed(third_longest.split(" ")))
    injected_docs = {
        10_001: second_longest.replace(" ", "$$$ "),
        10_002: second_longest.replace(" ", "  ", 5),
        10_003: longest.replace("e", "E", 1),
        10_004: f"{unique_text[:2000]}\f{second_longest[500:1500]}\f{unique_text[2000:4000]}",
    }
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*texts.items(), *injected_docs.items(), *edge_case_documents()[9:11]],
        )
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df = docs_df
        stage(spark, docs_df, get_sample_dir()).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            {doc_id for (doc_id,) in docs_df.select("doc_id").collect()}
        )
        assert stage_input_df.columns == columns

    assert [sorted(ids & injected_docs.keys()) for ids in ids_by_stage] == [
        [*injected_docs][n:] for n in (1, 2, 3, 3, 3)
    ]
    high_quality_ids = {doc_id for doc_id in labels if labels[doc_id]}
    assert len(high_quality_ids & ids_by_stage[0]) >= 0.99 * len(high_quality_ids)
    assert (
        len(ids_by_stage[3]) >= 0.95 * len(ids_by_stage[1])
        and ids_by_stage[4] == ids_by_stage[3]
    )
    [(text, n_chars)] = collect_sorted_rows(
        stage_input_df.filter("doc_id = 10004"), "text", "n_chars"
    )
    assert (text, n_chars) == (
        f"{unique_text[:2000]}\f\f{unique_text[2000:4000]}",
        4002,
    )


@pytest.mark.parametrize("n_sample_rows", [0, 300])
def test_full_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, n_sample_rows
):
    table = pq.read_table(f"{get_sample_dir()}/documents.parquet").slice(
        0, n_sample_rows
    )
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in edge_case_documents()
        if n_sample_rows
    ]
    table = pa.concat_tables(
        [table, table, pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, table["lang"])
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, table))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert 0.7 * n_sample_rows <= packed_df.filter("piece = 0").count() <= n_sample_rows


@pytest.mark.parametrize("n_labelled", [0, 1])
def test_preserves_rows_and_columns_when_a_label_class_is_missing(spark, n_labelled):
    labelled_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            read_training_labels(spark, get_sample_dir()), "doc_id"
        )[:n_labelled]
    ]
    docs_df = documents(
        spark, [(doc_id, "$$$ made-up junk") for doc_id in [-2, -1, *labelled_ids]]
    )
    with pytest.warns(UserWarning, match="No document is filtered"):
        filtered_df = corpus_pipeline.filter_quality(spark, docs_df, get_sample_dir())
    assert collect_sorted_rows(
        corpus_pipeline.cut_repeated_passages(spark, filtered_df, get_sample_dir())
    ) == collect_sorted_rows(docs_df)


def test_jobs_run_from_cli(spark, tmp_path):
    assert all(job.__doc__ for job in find_jobs(["almanac.llm"]).values())
    main(
        [
            "count_tokens",
            get_sample_dir(),
            "--limit",
            "0",
            "--output",
            str(tmp_path / "out"),
        ],
        ["almanac.llm"],
    )
    assert all(pq.read_table(tmp_path / "out")["over_limit"].to_pylist())
