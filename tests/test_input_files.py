"""Tests for reading raw input. The malformed lines and unusual file names are synthetic."""

import gzip
import math

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import (
    HANDWRITTEN_RECORDS,
    to_csv_line,
    record,
    to_spark,
    write_input_folder,
)
from tracetide.plans.input_files import (
    input_folder_inventory,
    series_from_folder,
    validate_usage_lines,
)
from tracetide.plans.series import job_usage_series
from tracetide.session import create_child_session
from tracetide.sources import usage_csv
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.tables import read_usage, read_usage_lines

VALID_RECORD = record(600, 900, job=7, cpu=0.5)


def parse(spark, lines, *columns):
    lines_df = to_spark(spark, [{"line": line} for line in lines], "line string")
    return {
        row[0]: tuple(row[1:])
        for row in usage_csv.parse_lines(lines_df).select("line", *columns).collect()
    }


def test_integers_are_parsed_strictly(spark):
    valid_inputs = {
        "+7": 7,
        "-0": 0,
        '"12"': 12,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "5": 5,
        "": None,
        '""': None,
    }
    invalid_inputs = [
        " 7",
        "7 ",
        "600.0",
        "1e3",
        "9223372036854775808",
        "٧",
        "7L",
        "-",
        " ",
    ]
    expected = {
        to_csv_line(VALID_RECORD, job_id=text): (value, 0.5, None)
        for text, value in valid_inputs.items()
    }
    expected |= {
        to_csv_line(VALID_RECORD, job_id=text): (None, 0.5, "bad_number")
        for text in invalid_inputs
    }
    assert parse(spark, expected, "job_id", "cpi", "reason") == expected


def test_floats_are_parsed_strictly(spark):
    valid_inputs = {
        " 1.5 ": 1.5,
        "25e-2": 0.25,
        "-.5": -0.5,
        "+2.": 2.0,
        '"4"': 4.0,
        "1e50": math.inf,
    }
    invalid_inputs = [
        "nan",
        "Inf",
        "Infinity",
        "1f",
        "0x1p3",
        "1.2.3",
        '"1,5"',
        "\t1",
        "e5",
        '"1',
    ]
    expected = {
        to_csv_line(VALID_RECORD, cpi=text): (value, 0.5, None)
        for text, value in valid_inputs.items()
    }
    expected |= {
        to_csv_line(VALID_RECORD, cpi=text): (None, 0.5, "bad_number")
        for text in invalid_inputs
    }
    assert parse(spark, expected, "cpi", "mai", "reason") == expected


def test_nan_is_a_valid_metric_value(spark):
    lines = [to_csv_line(VALID_RECORD, cpi=text) for text in ("NaN", " NaN ", '"NaN"')]
    assert_rows_equal(
        parse(spark, lines, "cpi", "reason").values(), [(math.nan, None)] * 3
    )


def test_first_matching_rejection_reason_is_reported(spark):
    expected = {
        "5,x,7": (7, "field_count"),
        to_csv_line(VALID_RECORD) + ",": (7, "field_count"),
        to_csv_line(VALID_RECORD) + ',"a"' * 20_000: (7, "field_count"),
        to_csv_line(VALID_RECORD).replace(",", ";"): (None, "field_count"),
        to_csv_line(VALID_RECORD, start_time="", cpi="?"): (7, "bad_number"),
        to_csv_line(VALID_RECORD, end_time=""): (7, "missing_time"),
        to_csv_line(VALID_RECORD, end_time="5"): (7, "inverted_interval"),
        to_csv_line(VALID_RECORD, end_time="600000000"): (7, None),
    }
    assert parse(spark, [*expected, "", " \t "], "job_id", "reason") == expected


@pytest.mark.parametrize("arrow_can_write", [True, False])
@pytest.mark.parametrize("write", [usage_csv.write_lines, usage_csv.write_download])
def test_file_names_round_trip_without_path_traversal(
    spark, tmp_path, monkeypatch, write, arrow_can_write
):
    if not arrow_can_write:
        monkeypatch.setattr(FileSystem, "uri", lambda self, path: f"unknown://{path}")
    file_names = [
        "part-00001-of-00500.csv",
        "a b+c%20.txt",
        "_SUCCESS",
        ".hidden",
        "../escape",
        "x.gz",
        "ż:*",
        "hex~41",
        "",
    ]
    file_names += ["_hidden.gz", "twice.gz.gz"]
    lines = [
        {"line_id": -i, "file_name": name, "line": f" line {i}"}
        for name in file_names
        for i in range(3)
    ]
    folder = tmp_path / "input"
    write(
        to_spark(spark, lines, "line_id bigint, file_name string, line string"),
        str(folder),
    )
    assert_rows_equal(
        usage_csv.read_lines(spark, str(folder)),
        [(line["file_name"], line["line"]) for line in lines],
    )
    assert (folder / file_names[0]).read_text() == " line 2\n line 1\n line 0\n"
    assert list(tmp_path.iterdir()) == [folder]


def test_raw_csv_folder_can_be_read_as_trace(spark, tmp_path, hand_dir):
    folder = write_input_folder(tmp_path, HANDWRITTEN_RECORDS)
    (tmp_path / "part-00000-of-00500 (1).csv").write_text(to_csv_line(VALID_RECORD))
    (tmp_path / "copy.csv.gz").write_bytes(
        gzip.compress(f"{to_csv_line(VALID_RECORD)}\r\n".encode())
    )
    assert_rows_equal(read_usage(spark, folder), read_usage(spark, hand_dir))
    non_part_file_df = usage_csv.read_usage_folder(spark, folder).filter(
        "file_no IS NULL"
    )
    expected = [("part-00000-of-00500 (1).csv", 0.5), ("copy.csv.gz", 0.5)]
    assert_rows_equal(
        non_part_file_df.select("file_name", "sampled_cpu_usage"), expected
    )
    status_counts_df = input_folder_inventory(spark, folder).groupBy("status").count()
    assert_rows_equal(
        status_counts_df, [("present", 3), ("missing", 497), ("stray", 2)]
    )


def test_non_part_files_are_not_opened(spark, tmp_path):
    (tmp_path / "broken.csv.gz").write_text("not an archive")
    assert usage_csv.read_part_files(
        spark, write_input_folder(tmp_path, HANDWRITTEN_RECORDS)
    ).count() == len(HANDWRITTEN_RECORDS)


def test_folder_without_trace_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_usage(spark, str(tmp_path))


@pytest.mark.parametrize("job_id", [None, 1])
def test_series_from_folder_writes_index_and_series(spark, tmp_path, hand_dir, job_id):
    folder = write_input_folder(tmp_path / "input", HANDWRITTEN_RECORDS)
    results_dir = tmp_path / "results"
    series_df = series_from_folder(spark, folder, str(results_dir), 300, job_id)
    assert_rows_equal(
        series_df, job_usage_series(spark, hand_dir, job_id=job_id, step_s=300)
    )
    assert (
        results_dir / "bounds/all.csv"
    ).read_text() == "0,600.0,1500.0,0\n1,1200.0,1500.0,1\n2,1800.0,2100.0,2\n"
    assert (results_dir / f"resources/{job_id or 'all'}/300000000_ms.csv").is_file()


def test_series_from_folder_rejects_invalid_step_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="positive whole number"):
        series_from_folder(
            spark,
            write_input_folder(tmp_path, HANDWRITTEN_RECORDS),
            str(tmp_path / "results"),
            0,
        )
    assert not (tmp_path / "results").exists()


def test_every_line_is_accepted_quarantined_or_blank(spark, hostile_dir, tmp_path):
    validate_usage_lines(spark, hostile_dir, results_dir=str(tmp_path))
    lines_by_id = dict(
        spark.read.parquet(f"{hostile_dir}/usage_lines.parquet")
        .select("line_id", "line")
        .collect()
    )
    accepted = spark.read.parquet(
        str(tmp_path / "tables/checked_lines/v000001/verdict=accepted")
    ).collect()
    quarantined = spark.read.parquet(
        str(tmp_path / "tables/checked_lines/v000001/verdict=quarantined")
    ).collect()
    assert all(row.line == lines_by_id[row.line_id] for row in quarantined)
    assert sorted(row.line_id for row in accepted + quarantined) == [
        line_id for line_id in sorted(lines_by_id) if lines_by_id[line_id].strip()
    ]


def test_raw_line_id_matches_line_number_across_input_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 301))
        )
    lines_df = read_usage_lines(
        create_child_session(spark, {"spark.sql.files.maxPartitionBytes": 200}),
        str(tmp_path),
    )
    assert_rows_equal(
        lines_df,
        [
            (line_no, name, f"{name}{line_no}")
            for name in "ab"
            for line_no in range(1, 301)
        ],
    )
