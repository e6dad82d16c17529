"""Tests for streaming jobs with unusual micro-batch boundaries, late data and failure recovery."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal
from tests.made_up import HANDWRITTEN_RECORDS, record, write_input_folder, write_parquet
from tests.metering import metered
from tests.stopping import fail_before_commit
from tracetide import session
from tracetide.functions.time import SECOND
from tracetide.schema import USAGE_SCHEMA
from tracetide.sources.usage_csv import read_lines_stream
from tracetide.streaming.ingest import CsvIngestStream, DeduplicationStream
from tracetide.streaming.jobs import JobCatalogStream
from tracetide.streaming.tasks import LatestTaskStateStream, TaskSessionsStream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends records to the source directory and returns a streaming DataFrame over it."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def append_records(rows):
        write_parquet(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            rows,
            USAGE_SCHEMA,
        )
        return spark.readStream.schema(USAGE_SCHEMA).parquet(str(source_dir))

    return append_records


def test_late_record_merges_sessions_that_end_on_different_days(
    spark, tmp_path, deliver
):
    job = TaskSessionsStream(spark, str(tmp_path / "job"), gap_s=300)
    with job.running(
        deliver([record(0, 86_300), record(200_300, 200_400, cpu=3.0)])
    ) as query:
        query.processAllAvailable()
        assert job.read().count() == 2
        deliver([record(86_600, 200_000)])
        query.processAllAvailable()
    assert_rows_equal(job.read(), [(1, 0, 0, 200_400 * SECOND, 3, 3.0)])


@pytest.mark.parametrize("kind", [JobCatalogStream, LatestTaskStateStream])
def test_unchanged_partitions_are_not_rewritten(spark, tmp_path, deliver, kind):
    job = kind(spark, str(tmp_path / "job"))
    job.catch_up(deliver([record(0, 300, job=1), record(90_000, 90_300, job=2)]))
    first_day_files = job.table.read([0]).inputFiles()
    job.catch_up(deliver([record(180_000, 180_300, job=2)]))
    assert (job.table.partitions, job.read().count()) == ({0, 2}, 2)
    assert job.table.read([0]).inputFiles() == first_day_files


def test_deduplication_shuffles_batch_once_with_bounded_task_size(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500, raising=False)
    no_coalesce_spark = session.create_child_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [record(20 * i, 20 * i + 300, job=i) for i in range(10_000)]
    job = DeduplicationStream(no_coalesce_spark, str(tmp_path / "job"))
    batch = rows + rows[::7]
    job.catch_up(deliver(rows[:1_000]))
    deliver(batch)
    with metered(spark, tmp_path) as metrics:
        job.catch_up(
            job.source_session()
            .readStream.schema(USAGE_SCHEMA)
            .parquet(str(tmp_path / "inbox"))
        )
    assert (metrics.n_written, job.read().count()) == (9_000, 10_000)
    assert metrics.n_shuffled < 2 * len(rows)
    assert metrics.most_in_a_task < 1_000


def test_deduplication_handles_nulls_nans_and_signed_zeros(spark, tmp_path, deliver):
    job = DeduplicationStream(spark, str(tmp_path / "job"))
    null_time_record = record(None, None)
    nan_record = record(0, 300, cpu=math.nan)
    job.catch_up(deliver([null_time_record, nan_record, record(0, 300, cpu=-0.0)]))
    job.catch_up(deliver([null_time_record]))
    job.catch_up(
        deliver([nan_record, record(0, 300, cpu=-0.0), record(0, 300, cpu=2.0)])
    )
    assert job.read().count() == 4


def test_ingest_is_exactly_once_after_failure_between_sink_commits(spark, tmp_path):
    job = CsvIngestStream(spark, str(tmp_path / "job"))
    source_dir = tmp_path / "inbox"
    source = read_lines_stream(
        spark, write_input_folder(source_dir, HANDWRITTEN_RECORDS)
    )
    (source_dir / "notes.txt").write_text("not a record\n\n")
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_commit(
        job.table
    ):
        job.catch_up(source)
    job.catch_up(source)
    assert job.read().count() == len(HANDWRITTEN_RECORDS)
    assert_rows_equal(
        job.quarantine.read(), [("notes.txt", "not a record", "field_count")]
    )


def test_resuming_with_different_settings_raises(spark, tmp_path, deliver):
    source = deliver(HANDWRITTEN_RECORDS)
    TaskSessionsStream(spark, str(tmp_path / "job"), gap_s=300).catch_up(source)
    with pytest.raises(ValueError, match="was begun with"):
        TaskSessionsStream(spark, str(tmp_path / "job"), gap_s=60).catch_up(source)
