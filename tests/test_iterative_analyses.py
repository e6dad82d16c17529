"""Tests comparing iterative algorithms with plain Python and dense linear algebra reference implementations."""

import math
import random
from collections import defaultdict
from statistics import fmean, stdev

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, run_duckdb_query
from tests.made_up import record, to_spark
from tracetide.operators import job_load, job_phases
from tracetide.operators.grid import TickGrid
from tracetide.operators.machine_effects import estimate_machine_effects
from tracetide.plans import sql
from tracetide.plans.job_load import job_level_shifts, job_load_spikes
from tracetide.plans.machines import CPI_READINGS_SQL, slow_machine_effects

LOAD_SCHEMA = "job_id bigint, time_stamp bigint, cpu_load double"


@pytest.fixture(params=["small_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_loads_by_job(data_dir, step_s, min_points):
    loads_by_job = defaultdict(list)
    for job_id, tick, load in sorted(
        run_duckdb_query(data_dir, sql.loads_query(step_s, "job_id"))
    ):
        loads_by_job[job_id].append((tick, load))
    return {
        job_id: points
        for job_id, points in loads_by_job.items()
        if len(points) >= min_points
    }


def sum_squared_errors(points):
    mean = fmean(load for _, load in points)
    return math.fsum((load - mean) ** 2 for _, load in points)


def split(points, min_gain):
    gains = {
        index: sum_squared_errors(points)
        - sum_squared_errors(points[:index])
        - sum_squared_errors(points[index:])
        for index in range(6, len(points) - 5)
    }
    best_index = max(gains, key=gains.get, default=None)
    if best_index is None or gains[best_index] <= min_gain:
        return [points]
    return split(points[:best_index], min_gain) + split(points[best_index:], min_gain)


def test_level_shifts_match_brute_force_binary_segmentation(spark, data_dir):
    expected = [
        (
            job_id,
            phase[0][0],
            phase[-1][0],
            len(phase),
            fmean(load for _, load in phase),
        )
        for job_id, points in get_loads_by_job(data_dir, 600, 12).items()
        for phase in split(points, max(1e-6, sum_squared_errors(points) / 10))
    ]
    assert len(expected) > len({phase[0] for phase in expected})
    assert_rows_equal(job_level_shifts(spark, data_dir), expected)


def test_level_shifts_break_ties_by_earliest_split(spark):
    levels = [0.1] * 6 + [0.4] + [0.7] * 6
    loads_df = spark.createDataFrame(
        [(1, tick, level) for tick, level in enumerate(levels)], LOAD_SCHEMA
    )
    assert_rows_equal(
        job_phases.detect_level_shifts(loads_df).select("first_tick", "last_tick"),
        [(0, 5), (6, 12)],
    )


def test_spikes_match_reference_sigma_clipping(spark, data_dir):
    expected = []
    for job_id, points in get_loads_by_job(data_dir, 300, 24).items():
        inliers, spikes = dict(points), []
        for pass_no in range(1, len(points)):
            mean, threshold = fmean(inliers.values()), max(
                1e-6, 3 * stdev(inliers.values())
            )
            spikes += [
                (tick, inliers.pop(tick), pass_no)
                for tick in list(inliers)
                if abs(inliers[tick] - mean) > threshold
            ]
        expected += [(job_id, *spike, mean) for spike in spikes]
    assert expected
    assert_rows_equal(job_load_spikes(spark, data_dir), expected)


@pytest.mark.parametrize("decay", [0.001, 0.9])
def test_exponential_smoothing_matches_recurrence_over_long_series(spark, decay):
    rng = random.Random(4)
    expected = [(1, 0, 5.0, 5.0)]
    for _ in range(3_000):
        _, tick, _, smoothed = expected[-1]
        n_steps = rng.choice([1] * 300 + [2, 7, 5_000])
        load = rng.choice([0.0, 1e30] + [rng.random()] * 500)
        expected.append(
            (
                1,
                tick + n_steps,
                load,
                decay**n_steps * smoothed + (1 - decay**n_steps) * load,
            )
        )
    loads_df = spark.createDataFrame([row[:3] for row in expected], LOAD_SCHEMA)
    assert_rows_equal(
        job_load.add_smoothed_load(loads_df, TickGrid(0, 10**9, 1), decay), expected
    )


def reference_slowdowns(readings):
    """Fit machine slowdowns by least squares on the dense design matrix, with one ridge penalty row per machine."""
    job_ids, job_indices = np.unique([row[0] for row in readings], return_inverse=True)
    machine_ids, machine_indices = np.unique(
        [row[1] for row in readings], return_inverse=True
    )
    design_matrix = np.block(
        [
            [
                np.eye(len(job_ids))[job_indices],
                np.eye(len(machine_ids))[machine_indices],
            ],
            [np.zeros((len(machine_ids), len(job_ids))), np.eye(len(machine_ids))],
        ]
    )
    target = np.append(np.log([row[2] for row in readings]), np.zeros(len(machine_ids)))
    effects = np.linalg.lstsq(design_matrix, target)[0][len(job_ids) :]
    return [
        (
            int(machine_id),
            int(sum(machine_indices == index)),
            len(set(job_indices[machine_indices == index])),
            math.exp(effects[index]),
        )
        for index, machine_id in enumerate(machine_ids)
    ]


def test_machine_effects_match_dense_least_squares(spark, data_dir):
    readings = run_duckdb_query(data_dir, CPI_READINGS_SQL)
    assert_rows_equal(
        slow_machine_effects(spark, data_dir),
        reference_slowdowns(readings),
        tolerance=1e-7,
    )


def test_machine_effects_handle_disconnected_pools_and_isolated_machine(spark):
    readings = [(1, 10, 1.0), (1, 11, 2.0)] * 20 + [
        (2, 12, 4.0),
        (2, 13, 0.5),
        (3, 14, 8.0),
    ]
    usage_df = to_spark(
        spark,
        [
            record(0, 1, job=job, machine=machine, cpi=cpi)
            for job, machine, cpi in readings
        ],
    )
    assert_rows_equal(
        estimate_machine_effects(usage_df),
        reference_slowdowns(readings),
        tolerance=1e-7,
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        estimate_machine_effects(usage_df, max_passes=1)
