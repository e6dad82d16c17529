"""Test the corpus jobs against their reference SQL, on empty tables, and end to end in the pipeline."""

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.comparing import assert_rows_equal, get_reference_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    document_row,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tracetide.cli import build_parser
from tracetide.llm import queries
from tracetide.llm.tables import CORPUS_SCHEMAS
from tracetide.llm.token_store import TokenStore
from tracetide.plans import discover_jobs
from tracetide.sources.workspace import materialize_as_parquet

JOBS = discover_jobs(queries)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_jobs_match_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_reference_sql(JOBS[name]))
        actual = JOBS[name](spark, medium_dir)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_cli_parses_job_subcommand_and_options():
    args = build_parser(JOBS).parse_args(
        ["source_mix", "corpus", "--weights", "3", "1"]
    )
    assert (args.job, args.weights) == (queries.source_mix, [3.0, 1.0])


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    clean_rows = [
        (100 + n, generate_text(100 + n, 400, lang), lang, f"site{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    benchmark_text = generate_text(999, 12)
    duplicates = [
        clean_rows[2],
        (200, *clean_rows[0][1:]),
        (201, clean_rows[1][1].replace(" ", "\n"), "bb"),
    ]
    rows = [
        *clean_rows,
        *duplicates,
        (202, f"{generate_text(998, 200)} {benchmark_text}", "aa"),
        *EDGE_CASE_ROWS[:3],
        (5, "12 345 !!!"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=map(document_row, rows), benchmark=[("1", benchmark_text)]
    )

    docs_df = with_conflicting_columns(documents(spark, rows))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_as_parquet(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = result_df, sorted(
            row.doc_id for row in result_df.collect()
        )
    clean_ids = [row[0] for row in clean_rows]
    assert ids_by_stage["language_id"] == sorted([*clean_ids, 102, 200, 201, 202])
    assert ids_by_stage["simhash_near_dedup"] == [*clean_ids, 202]
    assert ids_by_stage["benchmark_decontamination"] == clean_ids
    assert [
        sum(doc_id % 3 == remainder for doc_id in ids_by_stage["source_mixing"])
        for remainder in (1, 2, 0)
    ] == [20, 17, 8]

    manifest_df = corpus_pipeline.run(
        spark, corpus_dir, store_dir=str(tmp_path / "store")
    )
    assert [
        row.doc_id for row in manifest_df.orderBy("start").collect()
    ] == ids_by_stage["source_mixing"]
    reopened_store = TokenStore(spark, str(tmp_path / "store"))
    assert_rows_equal(
        reopened_store.manifest(),
        corpus_pipeline.store_token_ids(spark, docs_df, corpus_dir),
    )


def test_failed_pipeline_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls, failing_stages = [], {"second"}

    def make_stage(name, dropped_id):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(
                f"doc_id <> {dropped_id} AND assert_true({name not in failing_stages}) IS NULL"
            )

        return name, stage

    def run_and_collect_ids():
        calls.clear()
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, corpus_dir, work_dir=f"{tmp_path}/work"
            ).collect()
        )

    stages = [
        make_stage("first", 1),
        make_stage("second", 2),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = [document_row((doc_id, generate_text(doc_id, 5))) for doc_id in range(5)]
    corpus_dir = write_corpus(tmp_path, documents=rows[:4])
    with pytest.raises(SparkRuntimeException):
        run_and_collect_ids()
    failing_stages.clear()
    assert (run_and_collect_ids(), calls) == ([0, 3], ["second"])
    write_corpus(tmp_path, documents=rows)
    assert (run_and_collect_ids(), calls) == ([0, 3, 4], ["first", "second"])
