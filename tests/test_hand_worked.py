"""Tests comparing reports with hand-calculated results, using records at each rule's boundary values."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import record, write_data_folder
from tracetide.functions.time import SECOND as S
from tracetide.plans import get_all_jobs
from tracetide.schema import SERIES_METRICS

NAN, INF, DAY_S = math.nan, math.inf, 86_400


@dataclass
class Case:
    """A job's input and the rows expected after filtering its result by ``where`` and selecting ``columns``."""

    usage: list[dict]
    expected: list[tuple]
    columns: tuple[str, ...] = ("*",)
    where: str = "true"
    tables: dict = field(default_factory=dict)


def make_load_records(values, step_s=300, **ids):
    """Build one usage record per tick, skipping ticks whose value is None."""
    intervals = (
        (step_s * tick, step_s * tick + step_s, value)
        for tick, value in enumerate(values)
    )
    return [
        record(start_s, end_s, cpu=value, **ids)
        for start_s, end_s, value in intervals
        if value is not None
    ]


def make_burst_records(job_id, *start_times_s):
    return [record(start_s, start_s + 10, job=job_id) for start_s in start_times_s]


def make_resend(delivery_no, resend_id, row):
    return row | {"delivery_no": delivery_no, "resend_id": resend_id}


CLUSTER_CASES = {
    "series_rollup": Case(
        [
            record(3_000, 3_600),
            record(3_300, 3_301, cpu=2.0),
            record(3_600, 3_900, cpu=NAN),
        ],
        [
            ("hour", 0, 2, 2, 2.0, 1.0, 3.0),
            ("hour", 3_600 * S, 1, 0, None, None, None),
            ("day", 0, 3, 2, 2.0, 1.0, 3.0),
            ("all", None, 3, 2, 2.0, 1.0, 3.0),
        ],
    ),
    "daily_cycle_profile": Case(
        [record(-300, 0, cpu=8.0), record(0, 300), record(DAY_S, DAY_S + 300, cpu=3.0)],
        [(23, 1, 8.0, None, 2.0), (0, 2, 2.0, math.sqrt(2), 0.5)],
    ),
    "peak_tick_contributors": Case(
        [
            *[record(300, 900, job=job) for job in range(6)],
            record(300, 900, job=None, cpu=4.0),
            record(0, 300),
        ],
        [(0, job + 1, 300 * S, 10.0, job, 1.0, 0.1) for job in range(5)],
    ),
    "series_gap_report": Case(
        make_load_records([INF, 0.0, None, NAN, 1.0], 600),
        [
            (metric, *gap)
            for metric in SERIES_METRICS
            for gap in [(0, 0, 1), (1_200 * S, 1_800 * S, 2)]
        ],
    ),
    "time_weighted_series": Case(
        [
            record(0, 600),
            record(450, 750, cpu=2.0),
            record(700, 700, cpu=9.0),
            record(1_200, 1_201, cpu=NAN),
        ],
        [(0, 1.5, 2), (600 * S, 0.5, 1), (1_200 * S, None, 1)],
        ("time_stamp", "mean_cpu_usage", "n_records"),
    ),
    "active_counts_series": Case(
        [record(0, 600)] * 2
        + [
            record(0, 1, job=2),
            record(0, 1, task=None, machine=None),
            record(601, 700, job=3),
        ],
        [(0, 4, 2, 2, 1), (600 * S, 0, 0, 0, 0)],
    ),
}

WORKLOAD_CASES = {
    "job_resource_hours": Case(
        [
            record(0, 7_200),
            record(0, 3_600, job=2),
            record(0, 1_800, job=3, cpu=2.0),
            record(0, 1_800, job=3, cpu=NAN),
        ],
        [
            (1, 2.0, 2.0, 2.0, 0.5, 0.5),
            (2, 1.0, 1.0, 1.0, 0.25, 1.0),
            (3, 1.0, 1.0, 1.0, 0.25, 1.0),
        ],
    ),
    "top_jobs_per_day": Case(
        [
            *[record(DAY_S - 5, DAY_S, job=job) for job in range(11)],
            record(DAY_S - 6, DAY_S + 2, job=20),
        ],
        [
            (0, 1, 20, 6.0, 1),
            *[(0, job + 2, job, 5.0, 1) for job in range(9)],
            (1, 1, 20, 2.0, 1),
        ],
    ),
    "job_size_distribution": Case(
        [
            record(0, 0.5, job=0),
            *[
                record(0, n_tasks, n_tasks, task)
                for n_tasks in (3, 4)
                for task in range(n_tasks)
            ],
        ],
        [(1, 1, 1, 1, 0.5 / 3_600), (2, 2, 1, 3, 9 / 3_600), (4, 4, 1, 4, 16 / 3_600)],
    ),
    "job_arrivals_departures": Case(
        [
            record(0, 3_600),
            record(7_200, 10_800.000001, job=2),
            record(3_600, 3_600, job=3),
        ],
        [(0, 1, 1, 1), (1, 0, 0, 0), (2, 1, 0, 1), (3, 0, 1, 1)],
    ),
    "job_memory_slack": Case(
        [
            record(0, 3_600, assignment_memory=3.0, max_mem_usage=3.0),
            record(0, 3_600, cpu=2.0, assignment_memory=1.0),
            record(0, 3_600, job=2, cpu=0.0, max_mem_usage=INF),
        ],
        [(1, 4.0, 3.0, 2.0, 0.75, 1), (2, 0.0, 0.0, 0.0, None, 0)],
    ),
    "job_memory_trend": Case(
        [
            *make_load_records([1.0, 3.0, 2.0], 10_800),
            *make_burst_records(2, 0, 21_600),
            *make_burst_records(3, 0, 21_599.999999),
        ],
        [(1, 3, 4.0, 1.5, 0.25), (2, 2, 0.0, 1.0, None)],
    ),
    "periodic_jobs": Case(
        [
            *make_burst_records(1, 0, 1_000, 2_100, 3_000, 4_000, 9_000),
            *make_burst_records(2, 0, 1_000, 2_000, 3_101, 4_202),
            *make_burst_records(3, 0, 610, 2_000, 3_000, 4_000),
            *make_burst_records(4, 0, 611, 1_222, 1_833, 2_444),
        ],
        [
            (1, 6, 1_000 * S, 4, True),
            (2, 5, 1_000 * S, 2, False),
            (4, 5, 611 * S, 4, True),
        ],
    ),
    "job_survival_curve": Case(
        [
            record(*interval_s, job=job)
            for job, interval_s in enumerate(
                [(0, 2_000), (299, 305), (300, 310.9), (1_691, 1_701), (1_680, 1_700)]
            )
        ],
        [(10, 3, 1, 1, 2 / 3), (20, 1, 1, 0, 0.0)],
    ),
}

TASK_CASES = {
    "task_runs": Case(
        [
            record(0, 3_600),
            record(3_600, 4_000),
            record(4_000.000001, 5_000),
            record(4_000.000001, 4_500, machine=11),
        ],
        [
            (1, 0, 1, 10, 0, 4_000 * S, 2, False),
            (1, 0, 2, 10, 4_000 * S + 1, 5_000 * S, 1, False),
            (1, 0, 3, 11, 4_000 * S + 1, 4_500 * S, 1, True),
        ],
    ),
    "task_double_counting": Case(
        [
            record(0, 10),
            record(10, 20),
            record(15, 30),
            record(15, 16, machine=11),
            *make_load_records([1.0, 1.0], task=1),
        ],
        [(1, 0, 36 * S, 30 * S, 5 * S, 3, 15 * S)],
    ),
    "straggler_tasks": Case(
        [
            record(0, duration_s, job=job, task=task)
            for job, durations_s in enumerate(
                [(1, 1, 10, 12, 15, 16), (1, 1, 1, 9), (2, 2, 2, 2, 4)]
            )
            for task, duration_s in enumerate(durations_s)
        ],
        [(0, 5, 16 * S, 10 * S, 6, 1.6), (2, 4, 4 * S, 2 * S, 5, 2.0)],
    ),
}

JOB_LOAD_CASES = {
    "job_series_interpolated": Case(
        make_load_records([0.0, *[None] * 6, 7.0, *[None] * 7, 1.0]),
        [
            *[(1, 300 * tick * S, float(tick), 0 < tick < 7) for tick in range(8)],
            *[(1, 300 * tick * S, None, False) for tick in range(8, 15)],
            (1, 4_500 * S, 1.0, False),
        ],
    ),
    "job_rolling_stats": Case(
        make_load_records([8.0, *[None] * 10, 2.0, 4.0]),
        [
            (1, 0, 8.0, None, 1, 8.0, 8.0),
            (1, 3_300 * S, 2.0, None, 2, 5.0, 8.0),
            (1, 3_600 * S, 4.0, 2.0, 2, 3.0, 4.0),
        ],
    ),
    "job_autocorrelation": Case(
        make_load_records([1.0, 2.0] * 6 + [1.0], 600)
        + make_load_records([1.0, 2.0] * 6, 600, job=2)
        + make_load_records([1.0] * 12 + [2.0], 600, job=3),
        [(1, 600, 12, -1.0), (3, 600, 12, None)],
    ),
    "job_peak_percentiles": Case(
        make_load_records([float(value) for value in range(20, 0, -1)])
        + make_load_records([None, 0.0, 0.0], job=2),
        [
            (1, 20, 10.5, 10.0, 19.0, 20.0, 0, 20 / 10.5),
            (2, 2, 0.0, 0.0, 0.0, 0.0, 300 * S, None),
        ],
    ),
}

MACHINE_CASES = {
    "machine_peak_concurrency": Case(
        [
            record(0, 5),
            record(5, 9),
            *make_burst_records(1, 7_000, 7_005, 9_000, 9_001),
            record(0, 1, machine=11),
        ],
        [(10, 2, 7_005 * S, 35 * S, 6_991 * S), (11, 1, 0, S, 0)],
    ),
    "machine_overload_episodes": Case(
        make_load_records([0.5, 0.5, 0.25, 0.5, 2.0, 0.5, None, 0.5, 0.5]),
        [(10, 900 * S, 1_500 * S, 3, 1.0, 2.0)],
    ),
    "cpi_by_machine_load": Case(
        [
            record(0, 300, cpu=0.125, cpi=1.0),
            record(0, 300, cpu=None, cpi=4.0),
            record(300, 600, cpu=0.0625, mai=NAN),
        ],
        [(1, 2, 2.5, 1.0, 0.125), (0, 1, 0.0625, 0.0625, None)],
    ),
    "machine_usage_series": Case(
        [
            record(0, 600),
            record(0, 1, cpu=NAN),
            record(None, 5, machine=11),
            record(0, 601, machine=None),
        ],
        [
            (10, 0, 2, NAN),
            (10, 600 * S, 0, None),
            (11, 0, 0, None),
            (11, 600 * S, 0, None),
        ],
        ("machine_id", "time_stamp", "n_records", "mean_cpu_usage"),
    ),
    "machine_overcommit_headroom": Case(
        [
            *make_load_records([3.0, 1.0]),
            *make_load_records([NAN, 1.5], task=1) * 2,
            record(DAY_S, DAY_S + 1, cpu=0.0, mean_cpu_usage=None),
        ],
        [
            (10, 0, "cpu", 2, 6.0, 4.0, 1.5),
            (10, 0, "memory", 2, 6.0, 4.0, 1.5),
            (10, 1, "memory", 1, 0.0, 0.0, None),
        ],
    ),
}

DATA_QUALITY_CASES = {
    "dedup_usage_records": Case(
        [
            *[record(0, 5, machine=None, cpu=value) for value in (None, NAN, NAN, INF)],
            *[record(1, 5, cpu=value) for value in (None, -INF)],
            *[
                record(2, 9, cpu=9.0),
                record(2, 5, file_no=1),
                record(2, 4, cpu=7.0, file_no=1),
            ],
        ],
        [(0, NAN, 4, 3), (S, -INF, 2, 2), (2 * S, 1.0, 3, 3)],
        ("start_time", "mean_cpu_usage", "n_copies", "n_versions"),
    ),
    "metric_completeness": Case(
        [
            *[record(DAY_S, 0, cpu=value) for value in (None, NAN, -INF, 0.0, 3.0)],
            record(None, 0, cpu=None),
        ],
        [
            (1, "cpi", 5, 1, 2, 1, 0.0, 1.5, 3.0),
            (None, "cpi", 1, 1, 0, 0, None, None, None),
        ],
        where="metric = 'cpi'",
    ),
    "sampling_loss_by_step": Case(
        [
            record(0, 301),
            record(1, 300, job=2, cpu=2.0),
            record(1, 2, job=None, cpu=NAN),
            record(0, 0, job=3),
        ],
        [(60, 3, 1, 0, 899.0, 840.0), (300, 3, 2, 1, 899.0, 600.0)],
        where="step_s <= 300",
    ),
    "lateness_loss_by_limit": Case(
        [
            record(1_000, 1_002),
            record(0, 4),
            record(700, 701, file_no=1),
            record(699, 700, file_no=1),
        ],
        [(0, 4, 2, 0.25), (300, 4, 1, 0.125), (3_600, 4, 0, 0.0)],
        where="lateness_s <= 3600",
    ),
    "repeat_inflation_series": Case(
        [record(0, 600)] * 2 + [record(0, 1_200, job=2, cpu=3.0)],
        [(0, 5.0, 4.0, 1.25), (600 * S, 3.0, 3.0, 1.0)],
    ),
    "resend_outcomes": Case(
        [record(0, 1), record(5, 6, machine=None)],
        [(1, 3, 1, 1, 0, 0, 1), (2, 2, 0, 0, 1, 1, 0)],
        tables={
            "usage_resends": [
                make_resend(1, 9, record(0, 1)),
                make_resend(1, 8, record(5, 6, machine=None, file_no=3)),
                make_resend(1, 7, record(0, 1, task=None)),
                make_resend(2, 1, record(0, 2)),
                make_resend(2, 2, record(5, 6)),
            ]
        },
    ),
    "series_damage_report": Case(
        [],
        [("resources/1/10_ms.csv", 5, 1, 3, 1, 2, 1)],
        tables={
            "series_lines": [
                {
                    "line_id": line_id,
                    "file_path": "resources/1/10_ms.csv",
                    "line": f"1,1,1,1,1,{tick}",
                }
                for line_id, tick in enumerate(["0", "0.0", "30", "35", "x"])
            ]
        },
    ),
}

CASES = (
    CLUSTER_CASES
    | WORKLOAD_CASES
    | TASK_CASES
    | JOB_LOAD_CASES
    | MACHINE_CASES
    | DATA_QUALITY_CASES
)


@pytest.fixture(scope="module")
def hand_results(spark, request, tmp_path_factory):
    """Run the selected jobs and return their futures by job name.

    The jobs run concurrently because each spends most of its time waiting on small Spark stages.
    """

    def run_case(job, case, folder):
        data_dir = write_data_folder(folder, task_usage=case.usage, **case.tables)
        return job(spark, data_dir).filter(case.where).select(*case.columns).collect()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "hand_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        jobs = get_all_jobs()
        return {
            name: pool.submit(
                run_case, jobs[name], CASES[name], tmp_path_factory.mktemp(name)
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_result(hand_results, name):
    assert_rows_equal(hand_results[name].result(), CASES[name].expected)
