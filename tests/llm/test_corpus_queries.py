"""Tests for the queries and the pipeline against the recorded corpus and an empty corpus."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartload.llm import queries, queries_sql
from cartload.llm.secret_scan import REDACTED
from cartload.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

TABLE_BY_QUERY = {
    queries.url_verdicts: "pages",
    queries.simhash_classes: "documents",
    queries.embedding_classes: "embeddings",
    queries.cross_entropy_scores: "documents",
    queries.archived_pages: "pages",
    queries.redacted_secrets: "documents",
    queries.quality_scores: "documents",
    queries.pseudonymized_documents: "documents",
    queries.source_mix: "documents",
    queries.benchmark_leaks: "documents",
}
SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.embedding_classes: queries_sql.EMBEDDING_CLASSES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def run_queries(spark, data_dir, query_fns) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).collect(), query_fns),
            )
        )


@pytest.fixture(scope="module")
def results(spark, medium_data) -> dict:
    return run_queries(spark, medium_data, TABLE_BY_QUERY)


@pytest.fixture(scope="module")
def texts(medium_data) -> dict[int, str]:
    return read_column_by_id(medium_data, "documents", "text")


@pytest.mark.parametrize("query", TABLE_BY_QUERY, ids=lambda query: query.__name__)
def test_returns_one_result_per_input_row(results, medium_data, query):
    ids = pq.read_table(f"{medium_data}/{TABLE_BY_QUERY[query]}.parquet")[0].to_pylist()
    assert sorted(row[0] for row in results[query]) == sorted(ids)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_results_match_reference_sql(results, medium_data, query):
    table = TABLE_BY_QUERY[query]
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert expected.columns == list(results[query][0].asDict())
        assert sorted(results[query]) == sorted(expected.fetchall())


def test_quality_and_cross_entropy_scores_separate_held_out_documents_by_quality(
    results, medium_data
):
    labels = read_column_by_id(medium_data, "labels", "quality")
    held_out = [
        r for r in results[queries.quality_scores] if r.held_out and r.doc_id in labels
    ]
    num_correct = sum(row.predicted == labels[row.doc_id] for row in held_out)
    assert num_correct >= 0.97 * len(held_out) > 50

    predicted = {row.doc_id: row.predicted for row in results[queries.quality_scores]}
    unlabelled = [
        row for row in results[queries.cross_entropy_scores] if row.doc_id not in labels
    ]
    junk_scores, good_scores = (
        [r.score for r in unlabelled if predicted[r.doc_id] == label]
        for label in (0, 1)
    )
    assert sum(g < j for g in good_scores for j in junk_scores) > 0.75 * len(
        good_scores
    ) * len(junk_scores)


def test_detects_all_verbatim_benchmark_items_and_credentials(
    results, texts, medium_data
):
    items = read_column_by_id(medium_data, "benchmark", "text").values()
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )
    ids_with_token = {
        doc_id for doc_id, text in texts.items() if 'token = "' in text.lower()
    }
    assert {
        row.doc_id for row in results[queries.redacted_secrets] if row.secrets
    } == ids_with_token


def test_pseudonymization_changes_only_documents_with_pii(results, texts):
    for row in results[queries.pseudonymized_documents]:
        assert (row.text != texts[row.doc_id]) == bool(row.pii)
        assert not any(
            email in row.text for email in re.findall(r"\S+@\S+", texts[row.doc_id])
        )


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert not any(
        run_queries(
            spark, str(tmp_path), [corpus_pipeline.run, *TABLE_BY_QUERY]
        ).values()
    )


def test_each_stage_processes_previous_stage_output(spark, results, texts, medium_data):
    excluded_ids = {
        row.doc_id for row in results[queries.quality_scores] if row.score < 0.999
    }
    excluded_ids |= {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    }
    excluded_ids |= {
        row.doc_id for row in results[queries.redacted_secrets] if row.secrets
    }
    excluded_ids |= {
        r.doc_id for r in results[queries.simhash_classes] if r.doc_id != r.component_id
    }
    clean_texts = [
        text
        for doc_id, text in texts.items()
        if doc_id not in excluded_ids and len(text) > 3000
    ]
    item = read_column_by_id(medium_data, "benchmark", "text")[0]
    # The credential and the spam text are synthetic.
    text_with_secret = (
        f'{clean_texts[2]} token = "{random.Random(0).randbytes(20).hex()}"'
    )
    input_texts = [
        clean_texts[0],
        "buy### now$$$ " * 99,
        clean_texts[0],
        f"{clean_texts[1]} {item}",
        text_with_secret,
        clean_texts[3],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, input_texts + EDGE_CASE_TEXTS)
    )

    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_data))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.where("doc_id < 6").collect()
        )
        assert docs_df.columns == columns
    assert ids_by_stage == {
        "quality": [0, 2, 3, 4, 5],
        "near_duplicates": [0, 3, 4, 5],
        "decontamination": [0, 4, 5],
        "secrets": [0, 4, 5],
    }
    redacted = docs_df.where("doc_id = 4").first()
    assert redacted.text == f'{clean_texts[2]} token = "{REDACTED}"'
    assert redacted.n_chars == len(redacted.text)
    _, mix_sources = corpus_pipeline.STAGES[-1]
    assert_conflicting_columns_preserved(
        mix_sources(spark, docs_df, medium_data).collect()
    )
