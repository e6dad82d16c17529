"""Tests for stored tables under interrupted writes, retries and overlapping loads."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.made_up import HANDWRITTEN_RECORDS, record, to_spark, write_input_folder
from tests.stopping import Stopped, fail_before_commit
from tracetide.functions.time import SECOND
from tracetide.maintenance.corrected_trace import CorrectedTrace
from tracetide.maintenance.indexed_trace import IndexedTrace
from tracetide.maintenance.job_catalog import JobCatalog
from tracetide.maintenance.saved_series import RefreshableSeries, StagedSeries
from tracetide.maintenance.usage_table import UsageTable
from tracetide.operators.grid import TickGrid
from tracetide.operators.series import build_resource_series
from tracetide.schema import RESEND_SCHEMA
from tracetide.session import create_child_session
from tracetide.sources.stored_table import RETAINED_VERSIONS_CONF_KEY, VersionedTable

SECONDS_PER_DAY = 86_400


def make_resends_df(spark, delivery_no, *rows):
    resend_rows = [
        row | {"delivery_no": delivery_no, "resend_id": i - 10 * delivery_no}
        for i, row in enumerate(rows)
    ]
    return to_spark(spark, resend_rows, RESEND_SCHEMA)


def test_upsert_rewrites_only_affected_partitions_and_preserves_earlier_snapshots(
    spark, tmp_path
):
    schema = "key int, day int, value int"
    table = VersionedTable(spark, str(tmp_path), schema, col("day"))
    assert table.read().collect() == []
    table.append(spark.createDataFrame([(1, 0, 1), (2, -1, 2), (3, None, 3)], schema))
    snapshot_df = table.read()
    table.upsert(
        spark.createDataFrame([(3, None, 30), (4, 5, 40)], schema), ["key"], note="done"
    )
    assert_rows_equal(snapshot_df, [(1, 0, 1), (2, -1, 2), (3, None, 3)])
    assert_rows_equal(table.read(), [(1, 0, 1), (2, -1, 2), (3, None, 30), (4, 5, 40)])
    assert set(table.read([0, -1]).inputFiles()) < set(snapshot_df.inputFiles())
    assert (table.partitions, table.progress) == ({0, -1, None, 5}, {"note": "done"})
    assert len(table.unused_folders()) == 1


def test_compaction_preserves_rows_and_progress(spark, tmp_path):
    writer, reader = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for batch_no in range(2):
        writer.append(spark.range(4), batch_no=batch_no)
        assert reader.progress == {"batch_no": batch_no}
    writer.compact(writer.partitions)
    assert (
        len(reader.read().inputFiles()),
        reader.read().count(),
        reader.progress,
    ) == (1, 8, {"batch_no": 1})


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    table = VersionedTable(
        create_child_session(spark, {RETAINED_VERSIONS_CONF_KEY: 1}),
        str(tmp_path),
        "id bigint",
    )
    for n_rows in range(2, 6):
        table.commit(spark.range(n_rows), table.partitions)
    assert [
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ] == [1, 4]
    assert table.read().count() == 5


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(2), n=1)
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(9).selectExpr("1 div (id - 8) AS id"), table.partitions, n=2
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.progress == {"n": 1}


def test_reloading_file_replaces_only_its_records(spark, tmp_path):
    folder = tmp_path / "input"
    table = UsageTable(spark, str(tmp_path / "table"))
    initial_records = [
        record(0, 1, job=1),
        record(0, 1, job=2, file_no=1),
        record(None, 1, job=3, file_no=2),
    ]
    table.load(write_input_folder(folder, initial_records))
    write_input_folder(folder, [record(3 * SECONDS_PER_DAY, 1, job=4, file_no=1)] * 2)
    (folder / "part-00002-of-00500.csv").write_text("")
    table.load(str(folder), first=1)
    assert_rows_equal(table.read().select("job_id"), [(1,), (4,), (4,)])
    assert table.table.partitions == {0, 3}


def test_deliveries_can_be_interrupted_and_replayed_in_any_order(
    spark, tmp_path, capsys
):
    trace = CorrectedTrace(spark, str(tmp_path))
    trace.load(to_spark(spark, [record(0, 300, machine=None)] * 2 + [record(0, 300)]))
    first_delivery_df = make_resends_df(
        spark, 1, record(0, 300, machine=None, cpu=2.0), record(0, 300, job=None)
    )
    second_delivery_df = make_resends_df(
        spark,
        2,
        record(0, 300, machine=None, cpu=3.0),
        record(0, 200, machine=None, cpu=None),
    )

    def read_current_state():
        return trace.read().select("machine_id", "mean_cpu_usage", "delivery_no")

    trace.merge(first_delivery_df)
    with pytest.raises(Stopped), fail_before_commit(trace.table):
        trace.merge(second_delivery_df)
    assert_rows_equal(read_current_state(), [(None, 2.0, 1), (10, 1.0, None)])
    for delivery_df in (second_delivery_df, first_delivery_df):
        trace.merge(delivery_df)
        assert_rows_equal(read_current_state(), [(None, None, 2), (10, 1.0, None)])
    assert trace.quarantine.read().count() == 1

    files_before_replay = trace.read().inputFiles()
    trace.merge(second_delivery_df)
    assert trace.read().inputFiles() == files_before_replay
    trace.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_refresh_clears_nan_and_rewrites_only_affected_days(spark, tmp_path):
    usage_df = to_spark(
        spark,
        [
            record(0, 2 * SECONDS_PER_DAY, cpu=math.nan),
            record(2 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
        ],
    )
    series = RefreshableSeries(spark, str(tmp_path))
    series.build(usage_df, SECONDS_PER_DAY)
    untouched_files = series.table.read([2]).inputFiles()
    for _ in range(2):
        series.refresh(
            usage_df, make_resends_df(spark, 1, record(0, SECONDS_PER_DAY, cpu=0.5))
        )
        assert_rows_equal(
            series.read().select("mean_cpu_usage", "touched"),
            [(0.5, True), (None, True), (1.0, False)],
        )
    assert series.table.read([2]).inputFiles() == untouched_files


def test_refresh_retracts_contribution_of_superseded_resend(spark, tmp_path):
    usage_df = to_spark(spark, [record(0, 300), record(600, 900)])
    series = RefreshableSeries(spark, str(tmp_path))
    long_resend_df = make_resends_df(spark, 1, record(0, 900, cpu=2.0))
    short_resend_df = make_resends_df(spark, 2, record(0, 300, cpu=4.0))
    series.build(usage_df, 300)
    series.refresh(usage_df, long_resend_df)
    series.refresh(usage_df, long_resend_df.union(short_resend_df))
    assert_rows_equal(
        series.read().select("mean_cpu_usage", "touched"),
        [(4.0, True), (None, False), (1.0, False)],
    )


def test_staged_series_skips_completed_stages_and_commits_each_atomically(
    spark, tmp_path
):
    usage_df = to_spark(spark, HANDWRITTEN_RECORDS)
    staged = StagedSeries(spark, str(tmp_path), step_s=300, files_per_stage=1)
    assert staged.run(usage_df, max_stages=1) == [0]
    with pytest.raises(Stopped), fail_before_commit(staged.table):
        staged.run(usage_df)
    with pytest.raises(RuntimeError, match="not finished"):
        staged.read()

    resumed = StagedSeries(spark, str(tmp_path), step_s=300, files_per_stage=1)
    assert (resumed.run(usage_df), resumed.run(usage_df)) == ([1, 2], [])
    assert_rows_equal(
        resumed.read().drop("n_records"),
        build_resource_series(usage_df, TickGrid.covering(usage_df, 300)),
    )
    for step_s, files_per_stage in [(600, 1), (300, 2)]:
        with pytest.raises(ValueError, match="was begun with"):
            StagedSeries(spark, str(tmp_path), step_s, files_per_stage).run(usage_df)


def test_catalog_merge_skips_already_processed_files(spark, tmp_path):
    usage_df = to_spark(spark, HANDWRITTEN_RECORDS)
    catalog = JobCatalog(spark, str(tmp_path))
    assert catalog.merge(usage_df.filter("file_no = 1")) == [1]
    assert (catalog.merge(usage_df), catalog.merge(usage_df)) == ([0, 2], [])
    assert_rows_equal(
        catalog.read(since=1).select("job_id", "n_records", "status"),
        [(1, 3, "inserted"), (2, 5, "updated")],
    )


def test_read_range_prunes_non_overlapping_files(spark, tmp_path):
    trace = IndexedTrace(spark, str(tmp_path))
    trace.store(to_spark(spark, [*HANDWRITTEN_RECORDS, record(0, 700, file_no=9)]))
    range_df = trace.read_range(600 * SECOND, 1200 * SECOND)
    assert len(range_df.inputFiles()) == 2
    assert_rows_equal(range_df.select("file_no").distinct(), [(0,), (9,)])
