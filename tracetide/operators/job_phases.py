"""Level shift and spike detection on each job's CPU load series.

Both algorithms iterate until convergence, with a different iteration count per job, which window functions cannot
express. Spark aggregates the records into loads and groups them by job; NumPy then processes one series at a time.
A series has at most one value per tick, regardless of the job's record count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

# Differences up to this size are treated as rounding noise, never as a shift or a spike.
_NOISE_TOLERANCE = 1e-6
_TIE_TOLERANCE = 1e-12


def detect_level_shifts(
    loads: DataFrame, min_length: int = 6, min_gain_ratio: float = 0.1
) -> DataFrame:
    """Split each job's series into phases of at least ``min_length`` loads using binary segmentation.

    A split must explain more than ``min_gain_ratio`` of the job's total sum of squares. Jobs that are
    too short for two phases are excluded.
    """

    def find_phases(ticks: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
        min_gain = max(_NOISE_TOLERANCE, min_gain_ratio * values.var() * len(values))
        starts = np.array(
            [0, *sorted(_find_change_points(values, min_length, min_gain))]
        )
        lengths = np.diff(starts, append=len(values))
        return {
            "first_tick": ticks[starts],
            "last_tick": ticks[starts + lengths - 1],
            "n_ticks": lengths,
            "mean_load": np.add.reduceat(values, starts) / lengths,
        }

    schema = "first_tick bigint, last_tick bigint, n_ticks bigint, mean_load double"
    return _apply_per_job(loads, 2 * min_length, find_phases, schema)


def detect_spikes(
    loads: DataFrame, min_loads: int = 24, n_sigmas: float = 3.0
) -> DataFrame:
    """Find loads more than ``n_sigmas`` standard deviations from their job's mean using sigma clipping.

    Outliers are removed and the statistics recomputed until no outliers remain. ``round_no`` is the iteration
    that removed a load, and ``baseline`` is the mean of the remaining loads.
    """

    def find_outliers(ticks: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
        round_no = _sigma_clip(values, n_sigmas)
        is_outlier = round_no > 0
        return {
            "time_stamp": ticks[is_outlier],
            "cpu_load": values[is_outlier],
            "round_no": round_no[is_outlier],
            "baseline": np.full(is_outlier.sum(), values[~is_outlier].mean()),
        }

    schema = "time_stamp bigint, cpu_load double, round_no int, baseline double"
    return _apply_per_job(loads, min_loads, find_outliers, schema)


def _apply_per_job(
    loads: DataFrame,
    min_loads: int,
    func: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    def process_group(key: tuple, series: pa.Table) -> pa.Table:
        ticks = series["time_stamp"].to_numpy()
        sort_indices = np.argsort(ticks)
        result = pa.table(
            func(ticks[sort_indices], series["cpu_load"].to_numpy()[sort_indices])
        )
        return result.add_column(0, "job_id", pa.repeat(key[0], len(result)))

    with_counts = loads.withColumn(
        "n_loads", count("*").over(Window.partitionBy("job_id"))
    )
    eligible_loads = with_counts.filter(col("n_loads") >= min_loads).drop("n_loads")
    return eligible_loads.groupBy("job_id").applyInArrow(
        process_group, f"job_id bigint, {schema}"
    )


def _find_change_points(
    values: np.ndarray, min_length: int, min_gain: float
) -> Iterator[int]:
    """Yield the indices at which a new phase begins."""
    pending_segments = [(0, len(values))]
    while pending_segments:
        start, stop = pending_segments.pop()
        length = stop - start
        if length < 2 * min_length:
            continue
        n_left = np.arange(min_length, length - min_length + 1)
        left_cusum = np.cumsum(values[start:stop] - values[start:stop].mean())[
            n_left - 1
        ]
        gains = left_cusum**2 * length / (n_left * (length - n_left))
        if gains.max() > min_gain:
            change_point = (
                start + n_left[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))]
            )
            pending_segments += [(start, change_point), (change_point, stop)]
            yield change_point


def _sigma_clip(values: np.ndarray, n_sigmas: float) -> np.ndarray:
    """Return the iteration in which each value is clipped, or 0 if it is never clipped."""
    clip_round = np.zeros(len(values), dtype=np.int32)
    while (is_inlier := clip_round == 0).sum() > 1:
        threshold = max(_NOISE_TOLERANCE, n_sigmas * values[is_inlier].std(ddof=1))
        is_outlier = is_inlier & (np.abs(values - values[is_inlier].mean()) > threshold)
        if not is_outlier.any():
            break
        clip_round[is_outlier] = clip_round.max() + 1
    return clip_round
