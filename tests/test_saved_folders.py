"""Tests for jobs that read from an index, an extract or a download. The corrupt files are synthetic."""

import gzip
import math

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import HANDWRITTEN_RECORDS, to_csv_line, record, write_input_folder
from tests.metering import metered
from tracetide.plans import jobs
from tracetide.plans.saved_folders import (
    indexed_folder_series,
    job_folder_to_profile,
    load_download,
)
from tracetide.sources.sinks import read_versioned_table
from tracetide.sources.tables import read_usage

INDEX = "600.0,1500.0\n1200.0,1500.0\n1800.0,2100.0\n"


@pytest.fixture
def series_by_index(spark, tmp_path):
    input_dir = write_input_folder(tmp_path / "input", HANDWRITTEN_RECORDS)

    def build_series(index, **options):
        (index_file := tmp_path / "index.csv").write_text(index)
        series = indexed_folder_series(
            spark,
            input_dir,
            index_file=str(index_file),
            results_dir=str(tmp_path),
            **options,
        )
        assert index_file.read_text() == index
        return sorted(
            series.selectExpr(
                "time_stamp div 1000000", "mean_cpu_usage", "n_files"
            ).collect()
        )

    return build_series


def test_index_prunes_files_that_cover_no_tick(spark, tmp_path, series_by_index):
    (tmp_path / "input/part-00001-of-00500.csv").write_text(
        f"{to_csv_line(record(0, 9_000))}\n" * 5_000
    )
    with metered(spark, tmp_path) as metrics:
        assert series_by_index(INDEX, step_s=1_200) == [
            (600, 0.75, 1),
            (1_800, 0.125, 1),
        ]
    assert metrics.n_scanned < 1_000
    saved = (tmp_path / "resources/all/1200000000_ms.csv").read_text()
    assert (
        saved
        == "0.75,0.75,0.75,0.125,0.75,600000000\n0.125,0.125,0.125,,0.125,1800000000\n"
    )


def test_job_and_time_filters_preserve_index_grid(series_by_index):
    assert series_by_index(INDEX, step_s=300, job_id=2, from_s=901, to_s=1_800) == [
        (1_200, 4.0, 2),
        (1_500, None, 0),
    ]


@pytest.mark.parametrize("index", ["600.0,1500.0\n", "600.0,1499.5\n,\n,\n"])
def test_inconsistent_index_disables_file_pruning(series_by_index, index):
    assert series_by_index(index, step_s=600) == [(600, 0.75, 1), (1_200, 6.0, 1)]


def test_empty_file_keeps_its_index_entry(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path / "input", [record(0, 1.5), record(7, None, file_no=2)]
    )
    (tmp_path / "input/part-00001-of-00500.csv").touch()
    assert (
        indexed_folder_series(spark, input_dir, results_dir=str(tmp_path)).count() == 1
    )
    assert (tmp_path / "bounds/by_name.csv").read_text() == "0.0,1.5\n,\n7.0,\n"


def test_invalid_step_is_rejected_before_reading_input(spark):
    with pytest.raises(ValueError, match="positive whole number"):
        indexed_folder_series(spark, "nowhere", step_s=0.5)


def test_extract_is_readable_as_usage_input(spark, hostile_dir, tmp_path):
    jobs.job_usage_extract(spark, hostile_dir, job_id=1, results_dir=str(tmp_path))
    extract = read_usage(spark, str(tmp_path / "extracts/1"))
    assert_rows_equal(
        extract, read_usage(spark, hostile_dir).filter("job_id = 1"), tolerance=0
    )


def test_job_folder_produces_totals_and_gapless_profile(spark, tmp_path):
    row, job_dir = record(0, 0, job=7), tmp_path / "7"
    job_dir.mkdir()
    (job_dir / "a.csv").write_text(
        "\n".join(
            to_csv_line(row, start_time=start, end_time="900")
            for start in ("600", "6.0E2", "")
        )
    )
    (job_dir / "b.csv").write_text(
        to_csv_line(
            row, start_time="1199.999999", end_time="1201.0", mean_cpu_usage="NaN"
        )
    )
    profile = job_folder_to_profile(
        spark, "unused", job_id=7, job_dir=str(job_dir), results_dir=str(tmp_path)
    )
    actual = profile.selectExpr(
        "job_id", "time_stamp div 1000000", "n_task_index", "mean_cpu_usage"
    )
    assert_rows_equal(
        actual, [(7, 600, 2, 2.0), (7, 900, 0, None), (7, 1_200, 1, math.nan)]
    )
    assert (tmp_path / "totals/7/a.csv").read_text() == "7,3,3" + ",3.0" * 15 + "\n"
    assert sorted(path.name for path in job_dir.iterdir()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize(
    ("pattern", "n_admitted"), [(None, 1), (r"part-.*\.csv(\.gz)?", 2)]
)
def test_pattern_includes_compressed_files_and_skipped_files_are_reported(
    spark, tmp_path, pattern, n_admitted
):
    input_dir = write_input_folder(tmp_path / "input", [record(5, 6)])
    (tmp_path / "input/part-00002-of-00500.csv.gz").write_bytes(
        gzip.compress(to_csv_line(record(1.5, 2)).encode())
    )
    (tmp_path / "input/bad.gz").write_text("not an archive")
    files = [
        ("part-00000-of-00500.csv", 1, 1, 5.0, 6.0),
        ("part-00002-of-00500.csv.gz", 1, 1, 1.5, 2.0),
        ("bad.gz",),
    ]
    assert_rows_equal(
        load_download(spark, input_dir, str(tmp_path), pattern), files[:n_admitted]
    )
    assert_rows_equal(
        read_versioned_table(spark, f"{tmp_path}/tables/files_left_out"),
        [file[:1] for file in files[n_admitted:]],
    )
    index_lines = [
        f"{name},{start},{end}" for name, _, _, start, end in files[:n_admitted]
    ]
    assert (tmp_path / "bounds/downloaded.csv").read_text().splitlines() == index_lines[
        ::-1
    ]
