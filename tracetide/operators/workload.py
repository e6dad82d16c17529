"""Job workload characteristics and resource consumption, measured in continuous time rather than at ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    cume_dist,
    desc,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    try_divide,
    var_pop,
    when,
)

from tracetide.functions.numeric import (
    finite,
    is_finite,
    magnitude_bucket,
    power_of_two_floor,
    has_multiple_values,
)
from tracetide.functions.records import (
    count_records,
    duration,
    interval_bounds_aggs,
    has_duration,
    all_not_null,
    sums,
    time_weighted_sum,
)
from tracetide.functions.time import DAY, HOUR, SECOND, day_no, floor_period_index
from tracetide.operators.intervals import explode_to_periods, merge_intervals
from tracetide.operators.joins import lookup_table
from tracetide.operators.scans import lead_value, group_sum, running_sum, prefix_scan
from tracetide.schema import TASK_KEY
from tracetide.sources.workspace import materialize


def compute_resource_hours(usage: DataFrame) -> DataFrame:
    """Compute each job's record, CPU and memory hours, its CPU share, and the share of all jobs at least as large."""
    jobs = materialize(
        _filter_valid_job_records(usage)
        .groupBy("job_id")
        .agg(
            (F.sum(duration().cast("double")) / HOUR).alias("record_hours"),
            _usage_hours("mean_cpu_usage").alias("cpu_hours"),
            _usage_hours("canonical_memory_usage").alias("memory_hours"),
        )
    )
    # Collapse tied jobs into one row so that they share the same running total.
    totals_by_cpu_hours = jobs.groupBy("cpu_hours").agg(
        (count("*") * col("cpu_hours")).alias("hours")
    )
    cpu_hours_desc = -col("cpu_hours")
    cumulative_totals = prefix_scan(
        totals_by_cpu_hours,
        keys=[],
        order=[cpu_hours_desc],
        block=magnitude_bucket(cpu_hours_desc),
        so_far=running_sum("hours"),
        total=group_sum("hours"),
    )
    return jobs.join(lookup_table(cumulative_totals), "cpu_hours").select(
        *jobs.columns,
        try_divide("cpu_hours", "total").alias("cpu_share"),
        try_divide("so_far", "total").alias("cumulative_share"),
    )


def top_jobs_per_day(usage: DataFrame, n_jobs: int) -> DataFrame:
    """Return each day's top ``n_jobs`` jobs by CPU seconds. Records are prorated across the days they overlap."""
    daily_segments = explode_to_periods(
        _filter_valid_job_records(usage).filter(is_finite("mean_cpu_usage")), DAY
    )
    daily_totals = daily_segments.groupBy(
        day_no("period").alias("day_no"), "job_id"
    ).agg(
        (F.sum(finite("mean_cpu_usage") * col("overlap")) / SECOND).alias(
            "cpu_seconds"
        ),
        count_records(),
    )
    # The rank filter lets Spark keep only each partition's top rows before shuffling by day.
    rank_window = Window.partitionBy("day_no").orderBy(desc("cpu_seconds"), "job_id")
    ranked = daily_totals.withColumn("job_rank", row_number().over(rank_window)).filter(
        col("job_rank") <= n_jobs
    )
    return ranked.select("day_no", "job_rank", "job_id", "cpu_seconds", "n_records")


def compute_size_distribution(usage: DataFrame) -> DataFrame:
    """Aggregate jobs, records and CPU hours into power-of-two buckets of task count and duration in seconds."""
    tasks = (
        _filter_valid_job_records(usage)
        .filter(all_not_null("task_index"))
        .groupBy(*TASK_KEY)
        .agg(
            *interval_bounds_aggs(),
            count_records(),
            _usage_hours("mean_cpu_usage").alias("cpu_hours"),
        )
    )
    sum_aggs = sums(["n_records", "cpu_hours"])
    jobs = tasks.groupBy("job_id").agg(
        count("*").alias("width"), *interval_bounds_aggs(), *sum_aggs
    )
    return jobs.groupBy(
        power_of_two_floor("width").alias("tasks_class"),
        power_of_two_floor(
            greatest(floor_period_index(duration(), SECOND), lit(1))
        ).alias("seconds_class"),
    ).agg(count("*").alias("n_jobs"), *sum_aggs)


def count_arrivals_departures(usage: DataFrame) -> DataFrame:
    """Count the jobs that start, end and are active in each hour of the trace."""
    job_bounds = (
        _filter_valid_job_records(usage)
        .groupBy("job_id")
        .agg(
            floor_period_index(F.min("start_time"), HOUR).alias("first_hour"),
            floor_period_index(F.max("end_time") - 1, HOUR).alias("last_hour"),
        )
    )
    events = job_bounds.selectExpr(
        "stack(2, first_hour, 1, 0, last_hour, 0, 1) AS (hour, started, ended)"
    )
    hour = col("hour")
    started = col("started")
    ended = col("ended")
    event_hours = prefix_scan(
        events.groupBy(hour).agg(*sums(["started", "ended"])),
        keys=[],
        order=["hour"],
        block=floor_period_index(hour, 24),
        surviving=running_sum(started - ended),
        next_hour=lead_value("hour"),
    )
    hours_until_next_event = sequence(hour, coalesce(col("next_hour") - 1, hour))
    is_event_hour = (col("hour_no") == hour).cast("long")
    return event_hours.withColumn("hour_no", explode(hours_until_next_event)).select(
        "hour_no",
        (started * is_event_hour).alias("n_started"),
        (ended * is_event_hour).alias("n_ended"),
        (col("surviving") + ended * is_event_hour).alias("n_alive"),
    )


def compute_memory_slack(usage: DataFrame) -> DataFrame:
    """Compute each job's assigned, used and unused memory hours, and how often peak usage exceeded the assignment."""
    assigned = finite("assignment_memory")
    used = finite("canonical_memory_usage")
    return (
        _filter_valid_job_records(usage)
        .filter(assigned.isNotNull() & used.isNotNull())
        .groupBy("job_id")
        .agg(
            _usage_hours(assigned).alias("assigned_hours"),
            _usage_hours(used).alias("used_hours"),
            _usage_hours(greatest(assigned - used, lit(0.0))).alias("slack_hours"),
            try_divide(_usage_hours(used), _usage_hours(assigned)).alias("use_ratio"),
            count_if(finite("max_mem_usage") > assigned).alias("n_overruns"),
        )
    )


def fit_memory_trend(usage: DataFrame, min_span_s: int) -> DataFrame:
    """Fit a linear regression of memory usage on days since first start, per job spanning at least ``min_span_s``.

    The least-squares fit aggregates centred moments, which is numerically stable and needs only one pass.
    """
    memory = col("memory")
    start = col("start_time")
    readings = usage.withColumn("memory", finite("canonical_memory_usage"))
    has_variance = has_multiple_values(memory)
    covariance = covar_pop(memory, start)
    slope = when(has_variance, try_divide(covariance, var_pop(start))).otherwise(0.0)
    r_squared = least(try_divide(slope * covariance, var_pop(memory)), lit(1.0))
    fits = (
        readings.filter(all_not_null("job_id", "start_time", "memory"))
        .groupBy("job_id")
        .agg(
            count_records(),
            (slope * DAY).alias("slope_per_day"),
            (avg(memory) - slope * (avg(start) - F.min(start))).alias("start_level"),
            when(has_variance, r_squared).alias("r_squared"),
            (F.max(start) - F.min(start)).alias("span"),
        )
    )
    return fits.filter(col("span") >= min_span_s * SECOND).drop("span")


def periodic_jobs(usage: DataFrame, pause_s: int, min_bursts: int) -> DataFrame:
    """Find jobs that run in bursts, with the median gap between burst starts and whether the job is periodic.

    A gap is regular if it is within 10% of the median, and a job is periodic if at least 80% of its gaps are regular.
    Bursts are more than ``pause_s`` apart, so their number per job is bounded by the length of the trace.
    """
    bursts = merge_intervals(
        _filter_valid_job_records(usage), ["job_id"], gap=pause_s * SECOND
    )
    job_window = Window.partitionBy("job_id")
    gap = col("gap")
    period = col("period_us")
    time_to_next_burst = lead("start_time").over(
        job_window.orderBy("start_time")
    ) - col("start_time")
    gaps = (
        bursts.select("job_id", time_to_next_burst.alias("gap"))
        .filter(all_not_null("gap"))
        .withColumn("in_upper_half", cume_dist().over(job_window.orderBy(gap)) >= 0.5)
        .withColumn(
            "period_us", F.min(when(col("in_upper_half"), gap)).over(job_window)
        )
    )
    n_gaps = count("*")
    n_regular = count_if(10 * F.abs(gap - period) <= period)
    periodicity_stats = gaps.groupBy("job_id").agg(
        (n_gaps + 1).alias("n_bursts"),
        F.min(period).alias("period_us"),
        n_regular.alias("n_regular"),
        (5 * n_regular >= 4 * n_gaps).alias("is_periodic"),
    )
    return periodicity_stats.filter(col("n_bursts") >= min_bursts)


def _filter_valid_job_records(usage: DataFrame) -> DataFrame:
    return usage.filter(all_not_null("job_id") & has_duration())


def _usage_hours(rate: Column | str) -> Column:
    return coalesce(time_weighted_sum(rate, HOUR), lit(0.0))


def estimate_survival_curve(usage: DataFrame, margin: int) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of jobs that run longer than each observed ``duration_s``.

    Jobs that start less than ``margin`` after the trace starts are excluded, since their age is unknown. Jobs that
    end less than ``margin`` before the trace ends are right-censored: they count as at risk, but not as finished.
    """
    jobs = materialize(
        usage.filter(all_not_null("job_id") & has_duration())
        .groupBy("job_id")
        .agg(*interval_bounds_aggs())
    )
    trace_start, trace_end = (
        lit(timestamp).cast("long")
        for timestamp in jobs.agg(*interval_bounds_aggs()).first()
    )
    is_censored = trace_end - col("end_time") < margin
    by_duration = jobs.filter(col("start_time") - trace_start >= margin).groupBy(
        floor_period_index(duration(), SECOND).alias("duration_s")
    )
    counts = by_duration.agg(
        count_if(~is_censored).alias("n_finished"),
        count_if(is_censored).alias("n_censored"),
    )
    duration_s = col("duration_s")
    n_finished = col("n_finished")
    n_at_risk = col("n_at_risk")
    n_jobs = n_finished + col("n_censored")
    risk_table = prefix_scan(
        counts,
        [],
        [-duration_s],
        magnitude_bucket(-duration_s),
        n_at_risk=running_sum(n_jobs),
    )
    # Decimal sums are exact, so the curve stays non-increasing across the scan's block boundaries.
    log_factor = (
        when(n_finished < n_at_risk, log1p(-n_finished / n_at_risk))
        .otherwise(0)
        .cast("decimal(24, 20)")
    )
    curve = prefix_scan(
        risk_table,
        [],
        [duration_s],
        magnitude_bucket(duration_s),
        log_survival=running_sum(log_factor),
    )
    survival = when(n_finished < n_at_risk, exp("log_survival")).otherwise(0.0)
    return curve.select(
        "duration_s",
        "n_at_risk",
        "n_finished",
        "n_censored",
        survival.alias("survival"),
    )
