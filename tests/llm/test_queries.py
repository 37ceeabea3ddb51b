"""Integration tests for the corpus queries and pipeline on the sample tables."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df
from tests.support import assert_matches, row_multiset, make_df, run_sql
from workferry.llm import duckdb_sql, queries
from workferry.llm.decontamination import find_contamination
from workferry.sources.scratch import materialize
from workferry.sources.tables import read_table, table_path


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.benchmark_contamination]
)
def test_query_matches_duckdb_reference(spark, small_dir, query):
    reference_sql = getattr(duckdb_sql, query.__name__.upper())
    assert_matches(query(spark, small_dir).toArrow(), run_sql(small_dir, reference_sql))


@pytest.mark.parametrize(
    "query, fold, truth, answer, least",
    [
        (queries.document_languages, (3, 1), "lang FROM documents", "lang_pred", 0.98),
        (queries.quality_scores, (4, 2), "quality FROM labels", "predicted", 0.95),
        (queries.toxicity_scores, (5, 0), "toxic FROM labels", "predicted", 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_dir, query, fold, truth, answer, least
):
    rows = query(spark, medium_dir).collect()
    labels = dict(row_multiset(run_sql(medium_dir, f"SELECT doc_id, {truth}")).keys())
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
    is_correct = [
        row[answer] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    assert sum(is_correct) / len(is_correct) >= least


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    stage_dfs = [read_table(spark, small_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(transform(spark, stage_dfs[-1], small_dir)))
    raw, lang_filtered, deduplicated, decontaminated, mixed, tokenized = (
        row_multiset(df) for df in stage_dfs
    )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    assert (
        mixed.keys()
        <= decontaminated.keys()
        < deduplicated.keys()
        < lang_filtered.keys()
        == raw.keys()
    )

    components = run_sql(small_dir, duckdb_sql.NEAR_DUPLICATE_CLASSES)
    assert {row[0] for row in deduplicated} == set(
        components["component_id"].to_pylist()
    )
    contamination_rows = find_contamination(
        stage_dfs[2], read_table(spark, small_dir, "benchmark")
    ).collect()
    assert {row[0] for row in decontaminated} == {
        row.doc_id for row in contamination_rows if not row.contaminated
    }
    assert set(mixed.values()) == {1, 2}
    assert sorted(row[0] for row in tokenized) == sorted(
        row[0] for row in mixed.elements()
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], set()),
        (
            [
                (1, "ab " * 9000, "aa"),
                (1, "ab " * 9000, "aa"),
                (2, None),
                (3, ""),
                (None, "ab"),
            ],
            {1, None},
        ),
    ],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows, kept):
    make_documents_df(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    make_df(spark, [], "item_id long, text string").write.parquet(
        table_path(tmp_path, "benchmark")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept
