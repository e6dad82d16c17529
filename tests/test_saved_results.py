"""Tests for the files and tables that jobs write to the results directory."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tests.made_up import HANDWRITTEN_RECORDS, record, write_data_folder
from tests.metering import metered
from tests.stopping import Stopped
from tracetide.cli import build_parser, run
from tracetide.plans import bounds, jobs, records, repair, series
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.saved_results import read_extract
from tracetide.sources.sinks import (
    lookup_by_key,
    read_versioned_table,
    write_versioned_table,
)


def read_visible_files(folder):
    rel_paths = [
        path.relative_to(folder) for path in folder.rglob("*") if path.is_file()
    ]
    visible_paths = [
        path for path in rel_paths if all(part[0] not in "._" for part in path.parts)
    ]
    return {
        str(path): (folder / path).read_text().splitlines() for path in visible_paths
    }


def test_series_is_single_sorted_file_overwritten_on_rerun(spark, hand_dir, tmp_path):
    other_dir = write_data_folder(tmp_path / "other", task_usage=[record(0, 9_000)])
    results_dir = tmp_path / "results"
    series.cluster_usage_series(
        spark, other_dir, step_s=300, results_dir=str(results_dir)
    )
    (results_dir / "resources/all/notes.txt").write_text("kept")
    series.cluster_usage_series(
        spark, hand_dir, step_s=300, results_dir=str(results_dir)
    )
    assert read_visible_files(results_dir) == {
        "resources/all/notes.txt": ["kept"],
        "resources/all/300000000_ms.csv": [
            "0.75,0.75,0.75,0.125,0.75,600000000",
            "1.0,1.0,1.0,0.25,1.0,900000000",
            "6.0,6.0,6.0,,6.0,1200000000",
            ",,,,,1500000000",
            "0.125,0.125,0.125,,0.125,1800000000",
        ],
    }


def test_table_overwrite_is_atomic_and_retains_previous_version(
    spark, hand_dir, empty_dir, tmp_path
):
    catalog_path = tmp_path / "tables/job_catalog"
    first_version = jobs.job_catalog(spark, hand_dir, results_dir=str(tmp_path))
    with pytest.raises(PySparkException):
        write_versioned_table(
            spark.range(9).selectExpr("1 div (id - 8) AS job_id"), str(catalog_path)
        )
    assert read_versioned_table(spark, str(catalog_path)).count() == 2

    assert jobs.job_catalog(spark, empty_dir, results_dir=str(tmp_path)).count() == 0
    assert (
        first_version.count(),
        read_versioned_table(spark, str(catalog_path)).count(),
    ) == (2, 0)


def test_interrupted_directory_swap_is_recovered_on_next_read(
    spark, hand_dir, tmp_path
):
    original_move = FileSystem.move
    extract_dir = str(tmp_path / "extracts/1")

    def fail_on_final_move(fs, source, target, **options):
        if target == extract_dir:
            raise Stopped
        original_move(fs, source, target, **options)

    data_dir = write_data_folder(tmp_path / "data", task_usage=[record(0, 1)])
    jobs.job_usage_extract(spark, data_dir, job_id=1, results_dir=str(tmp_path))
    with pytest.raises(Stopped), mock.patch.object(
        FileSystem, "move", fail_on_final_move
    ):
        jobs.job_usage_extract(spark, hand_dir, job_id=1, results_dir=str(tmp_path))
    assert read_extract(spark, extract_dir).count() == 3


def test_writes_bounds_files(spark, tmp_path):
    late_records = [
        record(300, 400, job=2, file_no=3),
        record(None, 50, job=2, file_no=4),
    ]
    data_dir = write_data_folder(
        tmp_path / "data", task_usage=HANDWRITTEN_RECORDS + late_records
    )
    results_dir = tmp_path / "results"
    bounds.part_time_bounds(spark, data_dir, results_dir=str(results_dir))
    bounds.job_time_bounds(spark, data_dir, job_id=1, results_dir=str(results_dir))
    bounds.scan_bounds_index(spark, data_dir, results_dir=str(results_dir))
    saved = read_visible_files(results_dir / "bounds")
    assert [line[0] for line in saved["all.csv"]] == ["3", "0", "1", "2", "4"]
    assert saved["1.csv"] == ["0,600.0,1500.0", "1,,", "2,,", "3,,", "4,,"]
    assert saved["two_columns.csv"] == [
        "300.0,400.0",
        "600.0,1500.0",
        "1200.0,1500.0",
        "1800.0,2100.0",
    ]


def test_series_derives_grid_from_saved_index(spark, hand_dir, empty_dir, tmp_path):
    bounds.part_time_bounds(spark, hand_dir, results_dir=str(tmp_path))
    index_file = str(tmp_path / "bounds/all.csv")
    from_index = series.cluster_usage_series(
        spark, hand_dir, index_file=index_file, results_dir=str(tmp_path)
    )
    assert_rows_equal(from_index, series.cluster_usage_series(spark, hand_dir))
    assert (
        series.cluster_usage_series(spark, empty_dir, index_file=index_file).count()
        == 3
    )

    (two_column_index := tmp_path / "bare.csv").write_text("0.0,700.5\n6.0E2,1801.0\n")
    assert (
        series.cluster_usage_series(
            spark, hand_dir, index_file=str(two_column_index)
        ).count()
        == 4
    )
    parsed_index = bounds.scan_bounds_index(
        spark, empty_dir, index_file=str(two_column_index)
    )
    assert_rows_equal(
        parsed_index,
        [
            (0, 0.0, 700.5, 0, 700_000_000),
            (1, 600.0, 1801.0, 600_000_000, 1_801_000_000),
        ],
    )


def test_extract_writes_one_sorted_file_per_input_file_and_removes_stale_files(
    spark, hand_dir, tmp_path
):
    results_dir = tmp_path / "results"
    jobs.job_usage_extract(spark, hand_dir, job_id=2, results_dir=str(results_dir))
    assert sorted(read_visible_files(results_dir)) == [
        f"extracts/2/part-0000{i}-of-00500.csv" for i in range(3)
    ]

    unsorted_records = [
        record(start_s, 5_000, job=2, file_no=1) for start_s in (1_000, None, 99.5, -4)
    ]
    data_dir = write_data_folder(tmp_path / "data", task_usage=unsorted_records)
    jobs.job_usage_extract(spark, data_dir, job_id=2, results_dir=str(results_dir))
    start_times = {
        name: [line.split(",")[0] for line in lines]
        for name, lines in read_visible_files(results_dir).items()
    }
    assert start_times == {
        "extracts/2/part-00001-of-00500.csv": ["", "-4.0", "99.5", "1000.0"]
    }
    assert not list(results_dir.rglob("_staging*"))


def test_skewed_extract_merges_task_outputs_into_sorted_file_with_single_scan(
    spark, tmp_path
):
    start_times = [i * 37 % 1_000 for i in range(1_000)]
    usage = (
        [record(start_s, 5_000, file_no=7) for start_s in start_times]
        + [record(0, 1)]
        + [record(0, 1, job=0)] * 20_000
    )
    data_dir = write_data_folder(tmp_path / "data", task_usage=usage)
    results_dir = tmp_path / "results"
    with metered(spark, tmp_path) as metrics:
        jobs.job_usage_extract(
            spark, data_dir, job_id=1, results_dir=str(results_dir)
        ).collect()
    saved = read_visible_files(results_dir / "extracts/1")
    assert sorted(saved) == ["part-00000-of-00500.csv", "part-00007-of-00500.csv"]
    assert [
        float(line.split(",")[0]) for line in saved["part-00007-of-00500.csv"]
    ] == sorted(start_times)
    assert len(usage) <= metrics.n_scanned < 2 * len(usage)


def test_writes_job_totals_and_profile(spark, hand_dir, tmp_path):
    jobs.job_usage_totals(spark, hand_dir, job_id=1, results_dir=str(tmp_path))
    jobs.job_profile_series(spark, hand_dir, job_id=1, results_dir=str(tmp_path))
    saved = {
        name: [line.split(",") for line in lines]
        for name, lines in read_visible_files(tmp_path).items()
    }
    assert [fields[:4] for fields in saved["totals/1/part-00000-of-00500.csv"]] == [
        ["1", "3", "3", "3.5"]
    ]
    ticks = [fields[18] for fields in saved["profiles/1/300_seconds/profile.csv"]]
    assert ticks == ["600000000", "900000000", "1200000000"]


def test_batched_series_output_matches_individual_runs(spark, hand_dir, tmp_path):
    batched_dir = str(tmp_path / "together")
    individual_dir = str(tmp_path / "alone")
    series.multi_step_series(
        spark, hand_dir, steps_s=[60, 300], results_dir=batched_dir
    )
    series.longest_jobs_aligned_series(
        spark, hand_dir, n_jobs=1, step_s=300, results_dir=batched_dir
    )
    for job_id, step_s in [(None, 60), (None, 300), (2, 300)]:
        series.job_usage_series(
            spark, hand_dir, job_id=job_id, step_s=step_s, results_dir=individual_dir
        )
    assert read_visible_files(tmp_path / "together") == read_visible_files(
        tmp_path / "alone"
    )


def test_series_lookup_by_job_id(spark, hostile_dir, tmp_path):
    stored = series.all_jobs_series(
        spark, hostile_dir, results_dir=str(tmp_path)
    ).collect()
    for job_id in (1, None, 404):
        fetched = lookup_by_key(
            spark, str(tmp_path / "tables/job_series"), "job_id", job_id
        )
        assert_rows_equal(fetched, [row for row in stored if row.job_id == job_id])


def test_requests_are_stored_or_rejected_with_a_reason(spark, tmp_path):
    requests = [
        {"step_s": 600},
        {"step_s": None},
        {"step_s": 0},
        {"step_s": 60, "from_time": 9, "to_time": 9},
    ]
    requests = [request | {"request_id": i} for i, request in enumerate(requests)]
    data_dir = write_data_folder(
        tmp_path, task_usage=HANDWRITTEN_RECORDS, series_requests=requests
    )
    series.requested_series_batch(spark, data_dir, results_dir=data_dir)
    fetched = lookup_by_key(
        spark, f"{data_dir}/tables/requested_series", "request_id", 0
    )
    assert_rows_equal(
        fetched.drop("request_id"), series.cluster_usage_series(spark, data_dir)
    )
    rejected = read_versioned_table(
        spark, f"{data_dir}/tables/rejected_requests"
    ).select("request_id", "reason")
    assert_rows_equal(
        rejected, [(1, "missing_step"), (2, "step_not_positive"), (3, "no_ticks")]
    )


def test_repair_writes_output_without_modifying_corrupt_files(spark, tmp_path):
    # Synthetic corrupt series: unsorted rows, ticks split across rows, NaNs, a missing tick and a truncated line.
    corrupt_lines = [
        "1,1,1,1,1,4.0E6",
        "1,nan,,2,2,1000000.0",
        "2,NaN,,,2,1000000",
        ",,,,,4000000",
        "7,7,7",
    ]
    path = tmp_path / "resources/7/1500000_ms.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(corrupt_lines))
    repair.repair_series(spark, str(tmp_path), results_dir=str(tmp_path))
    assert read_visible_files(tmp_path) == {
        "resources/7/1500000_ms.csv": corrupt_lines,
        "repaired/resources/7/1500000_ms.csv": [
            "3.0,,,2.0,4.0,1000000,1.0",
            ",,,,,2500000,2.5",
            "1.0,1.0,1.0,1.0,1.0,4000000,4.0",
        ],
    }


def test_repair_names_files_on_executors_and_publishes_directory_once(spark, tmp_path):
    lines = [
        {
            "line_id": job,
            "file_path": f"resources/{job}/60_ms.csv",
            "line": "1,1,1,1,1,0",
        }
        for job in range(200)
    ]
    data_dir = write_data_folder(tmp_path / "data", series_lines=lines)
    with mock.patch.object(
        FileSystem, "move", autospec=True, side_effect=FileSystem.move
    ) as mock_move:
        repair.repair_series(
            spark, data_dir, results_dir=str(tmp_path / "résultats 100%")
        )
    assert (
        len(read_visible_files(tmp_path / "résultats 100%")),
        mock_move.call_count,
    ) == (200, 2)


def test_sample_output_is_usable_as_data_dir(spark, hand_dir, tmp_path):
    records.sample_whole_tasks(spark, hand_dir, fraction=1.0, results_dir=str(tmp_path))
    assert_rows_equal(
        jobs.agg_by_job(spark, str(tmp_path / "tables/sample")),
        jobs.agg_by_job(spark, hand_dir),
    )


def test_cli_passes_parameters_and_writes_result(spark, hand_dir, tmp_path):
    output = str(tmp_path / "output")
    arguments = [
        "multi_step_series",
        hand_dir,
        "--steps-s",
        "300",
        "900",
        "--results-dir",
        str(tmp_path),
    ]
    run(spark, build_parser().parse_args([*arguments, "--output", output]))
    assert_rows_equal(
        spark.read.parquet(output).groupBy("step_s").count(), [(300, 5), (900, 2)]
    )
    assert (tmp_path / "resources/all/900000000_ms.csv").is_file()


def test_cli_runs_sql_query(spark, hand_dir, capsys):
    query = "SELECT count(*) * 111 FROM usage WHERE job_id = :job_id"
    run(
        spark,
        build_parser().parse_args(
            ["sql_over_view", hand_dir, "--text", query, "--job-id", "2"]
        ),
    )
    assert "555" in capsys.readouterr().out
