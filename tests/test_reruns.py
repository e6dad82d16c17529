"""Tests that a job rerun on its existing state after new input arrives either matches a fresh run or raises an error."""

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.made_up import record, write_data_folder
from tests.metering import metered
from tracetide.plans import get_all_jobs

JOBS = get_all_jobs()
RECOMPUTE_JOBS = ["refresh_series_after_resends", "resume_cluster_series"]

INITIAL_RECORDS = [
    record(260_100, 261_300, file_no=1),
    record(260_700, 262_000, job=2, cpu=2.0, file_no=2),
]
# New input: one file inside the completed batch or stage (it also shifts the first tick), and one after it.
IN_RANGE_RECORDS = [record(259_950, 261_000, task=1, cpu=4.0, file_no=3)]
OUT_OF_RANGE_RECORDS = [
    record(261_400, 264_000, cpu=8.0, file_no=400),
    record(260_100, 261_300, file_no=400),
]
RESENDS = [record(260_100, 261_000, cpu=0.5) | {"resend_id": 1, "delivery_no": 1}]


def run(spark, job_name, base_dir, usage):
    data_dir = write_data_folder(
        base_dir / "data", task_usage=usage, usage_resends=RESENDS
    )
    assert_matches_sql(
        JOBS[job_name](spark, data_dir, state_dir=str(base_dir / "state")),
        data_dir,
        get_reference_sql(JOBS[job_name]),
    )


def test_time_range_series_does_not_rescan_unchanged_input(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        task_usage=INITIAL_RECORDS + [record(0, 1, file_no=9)] * 1_000,
    )
    JOBS["time_range_series"](spark, data_dir, state_dir=str(tmp_path / "state"))
    with metered(spark, tmp_path) as metrics:
        JOBS["time_range_series"](
            spark, data_dir, step_s=3_600, state_dir=str(tmp_path / "state")
        ).collect()
    assert metrics.n_scanned < 100
