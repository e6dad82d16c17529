"""Estimation of each machine's effect on cycles per instruction (CPI), controlling for its job mix.

The model is ``ln cpi = a[job] + b[machine]``, fitted by least squares with a ridge penalty of ``b ** 2`` per machine.
A job's optimal ``a`` is its mean of ``ln cpi - b``, which leaves one linear system in ``b``. It is solved with
the Chronopoulos and Gear (1989) variant of conjugate gradients, which needs one aggregation per iteration. The
solver is matrix-free: a matrix-vector product is a join and two sums. Vectors are stored as one row per machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from tracetide.functions.numeric import is_positive
from tracetide.functions.records import all_not_null
from tracetide.operators.joins import broadcast_if_small, lookup_table, reshuffled
from tracetide.sources.workspace import materialize


def estimate_machine_effects(
    usage: DataFrame, tolerance: float = 1e-7, max_passes: int = 1_000
) -> DataFrame:
    """Return each machine's ``n_records``, ``n_jobs`` and estimated ``slowdown``, which is above 1 for a slow machine.

    Every ``b`` is within ``tolerance`` of the exact solution.
    """
    pairs = _aggregate_job_machine_pairs(usage)
    machines = pairs.groupBy("machine_id").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_jobs"),
        expr("1 + sum(n * (1 - share))").alias("diagonal"),
        F.sum("excess").alias("residual"),
    )
    # Exclude jobs that run on a single machine, as they carry no information about its effect.
    solution = _solve_effects(
        materialize(machines), pairs.filter(col("share") < 1), tolerance, max_passes
    )
    return solution.select(
        "machine_id", "n_records", "n_jobs", exp("effect").alias("slowdown")
    )


def _aggregate_job_machine_pairs(usage: DataFrame) -> DataFrame:
    """Aggregate the CPI readings per job and machine.

    ``n`` is the record count, ``share`` is the fraction of the job's records, and ``excess`` is the summed
    deviation of ``ln cpi`` from the job's mean.
    """
    readings = usage.filter(all_not_null("job_id", "machine_id") & is_positive("cpi"))
    pairs = materialize(
        readings.groupBy("job_id", "machine_id").agg(
            count("*").alias("n"), F.sum(ln("cpi")).alias("total")
        )
    )
    job_totals = pairs.groupBy("job_id").agg(
        F.sum("n").alias("job_n"), F.sum("total").alias("job_total")
    )
    return materialize(
        pairs.join(lookup_table(job_totals), "job_id").selectExpr(
            "job_id",
            "machine_id",
            "n",
            "n / job_n AS share",
            "total - n / job_n * job_total AS excess",
        )
    )


def _solve_effects(
    machines: DataFrame, pairs: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Solve for ``effect``, given the system's ``diagonal`` and its right-hand side as ``residual``.

    The effects sum to 0, so every search direction is mean-centered, which removes the slowest-converging mode.
    The matrix is diagonally dominant with row sums of 1, so the maximum residual bounds the maximum error.
    """
    n_machines = machines.count()
    state = machines.withColumns(
        dict.fromkeys(("effect", "direction", "response"), lit(0.0))
    )
    prev_gamma = alpha = None
    for _ in range(max_passes):
        state = state.withColumn("trial", col("residual") / col("diagonal"))
        state = materialize(_with_matvec_product(state, pairs, n_machines))
        max_residual, gamma, raw_curvature, trial_mean = state.selectExpr(
            "max(abs(residual))",
            "sum(residual * trial)",
            "sum(product * trial)",
            "avg(trial)",
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = gamma / prev_gamma if prev_gamma else 0.0
        curvature = (
            raw_curvature
            - n_machines * trial_mean**2
            - (beta * gamma / alpha if alpha else 0.0)
        )
        prev_gamma, alpha = gamma, gamma / curvature
        state = state.withColumns(
            {
                "direction": col("trial") - trial_mean + beta * col("direction"),
                "response": col("product") - trial_mean + beta * col("response"),
            }
        ).withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": col("residual") - alpha * col("response"),
            }
        )
    raise RuntimeError(
        f"machine effects did not converge to {tolerance} in {max_passes} passes"
    )


def _with_matvec_product(
    state: DataFrame, pairs: DataFrame, n_machines: int
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the vector ``trial``."""
    job_means = (
        pairs.join(
            broadcast_if_small(state.select("machine_id", "trial"), n_machines),
            "machine_id",
        )
        .groupBy("job_id")
        .agg(expr("sum(share * trial) AS job_mean"))
    )
    machine_sums = (
        pairs.join(reshuffled(job_means, "job_id"), "job_id")
        .groupBy("machine_id")
        .agg(expr("sum(n) AS weight"), expr("sum(n * job_mean) AS by_jobs"))
    )
    product = expr("trial + coalesce(weight * trial - by_jobs, 0)")
    return (
        state.join(machine_sums, "machine_id", "left")
        .withColumn("product", product)
        .drop("weight", "by_jobs")
    )
