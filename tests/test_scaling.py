"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import random
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.made_up import record, write_data_folder
from tests.metering import metered
from tracetide.models.long_jobs import select_early_records
from tracetide.operators import colocation, joins, machines, records, requests, series
from tracetide.operators.grid import TickGrid
from tracetide.plans import get_all_jobs
from tracetide.schema import SERIES_METRICS
from tracetide.session import create_child_session
from tracetide.sources import workspace
from tracetide.sources.tables import read_usage

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Return a session with broadcast joins disabled and skew thresholds low enough for the test data's hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_SALT", 2)
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    return create_child_session(spark, conf)


@pytest.fixture
def unaided(spark, monkeypatch):
    """Return a session without AQE skew handling, in which a few hundred rows per key trigger salting."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 100)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_SALT", 200)
    return create_child_session(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    )


def test_series_plan_has_one_scan_no_joins_and_shuffles_only_partial_sums(
    spark, small_dir, plan_of
):
    usage = read_usage(spark, small_dir)
    plan = plan_of(series.build_resource_series(usage, TickGrid.covering(usage, 600)))
    shuffle_inputs = [
        child for line, child in pairwise(plan.splitlines()) if "Exchange" in line
    ]
    assert (plan.count("FileScan"), len(shuffle_inputs)) == (1, 2)
    assert all("partial_sum" in node for node in shuffle_inputs)
    assert "Join" not in plan
    assert "Python" not in plan


def test_series_does_not_explode_long_records_per_tick(spark):
    metric_exprs = [f"1.0F AS {name}" for name in SERIES_METRICS]
    usage = spark.range(1_000_000).selectExpr(
        "id % 10 AS start_time", "1000000L AS end_time", *metric_exprs
    )
    load_counts = (
        series.build_resource_series(usage, TickGrid(0, 1_000_000, 10))
        .groupBy("mean_cpu_usage")
        .count()
    )
    assert dict(load_counts.collect()) == {100_000.0: 1, 1_000_000.0: 99_999}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    job_usage = records.filter_by_job(read_usage(spark, small_dir), 7)
    plan = plan_of(
        series.build_resource_series(job_usage, TickGrid.between(1, 2, 1)), "formatted"
    )
    for pushed_filter in (
        "EqualTo(job_id,7)",
        "LessThan(start_time,2000000)",
        "GreaterThan(end_time,1000000)",
    ):
        assert pushed_filter in plan
    assert "cpi" not in plan


@pytest.mark.parametrize("name", ["top_jobs_per_day", "peak_tick_contributors"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, name
):
    lines = plan_of(JOBS[name](spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_small_lookup_table_is_broadcast(spark, plan_of):
    df = spark.range(1_000).selectExpr("id % 10 AS key")
    assert "BroadcastHashJoin" in plan_of(
        df.join(joins.lookup_table(df.groupBy("key").count()), "key")
    )


@pytest.mark.parametrize(
    "prepare", [joins.lookup_table, partial(joins.reshuffled, key="key")]
)
def test_join_with_large_aggregate_uses_aqe_skew_join(nothing_fits, plan_of, prepare):
    df = nothing_fits.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = df.join(prepare(df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 30_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined)


@pytest.mark.parametrize(
    "name",
    [
        "sort_records",
        "dedup_usage_records",
        "cpi_by_machine_load",
        "job_colocation_pairs",
        "refresh_series_after_resends",
        "requested_series_batch",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(nothing_fits, hostile_dir, name):
    assert_matches_sql(
        JOBS[name](nothing_fits, hostile_dir),
        hostile_dir,
        get_reference_sql(JOBS[name]),
    )


@pytest.mark.parametrize("name", ["task_runs", "job_resource_hours"])
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, hostile_dir, name
):
    result = JOBS[name](spark, hostile_dir)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_matches_sql(result, hostile_dir, get_reference_sql(JOBS[name]))


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_jobs_with_identical_placements_need_one_edge_each(spark):
    usage = spark.range(50_000).selectExpr(
        "id AS job_id", "1L AS machine_id", "0L AS start_time", "30L AS end_time"
    )
    edges = colocation.find_colocation_edges(
        usage, TickGrid(0, 30, 10), min_ticks=2, min_share=0.25
    )
    assert edges.groupBy("job_a").count().collect() == [(0, 49_999)]


def test_nearly_identical_jobs_have_bounded_edge_count_and_shuffle_size(
    spark, tmp_path
):
    time_exprs = [
        "id % 40 + 900 * (id div 2000) AS start_time",
        "1000 + id div 40 % 50 + 900 * (id div 2000) AS end_time",
    ]
    two_cliques = spark.range(4_000).selectExpr(
        "id AS job_id", "1L AS machine_id", *time_exprs
    )
    with metered(spark, tmp_path) as metrics:
        edges = colocation.find_colocation_edges(
            two_cliques, TickGrid(0, 2_000, 1), min_ticks=2, min_share=0.25
        )
        assert edges.count() < 5 * 4_000
        components = (
            colocation.find_job_groups(edges)
            .select("component_id", "component_size")
            .distinct()
        )
        assert sorted(components.collect()) == [(0, 2_000), (2_000, 2_000)]
    assert metrics.n_shuffled < 250 * 4_000


def test_clique_optimization_preserves_connected_components(spark, tmp_path):
    rng, rows = random.Random(3), []
    for group in range(30):
        placements = [
            (rng.randrange(9), rng.randrange(150), rng.choice([2, 5, 9, 20, 45]))
            for _ in range(2)
        ]
        for job in range(100 * group, 100 * group + rng.choice([1, 1, 3, 25])):
            for machine, start, length in placements:
                start_tick = start + rng.randrange(3)
                end_tick = start + length + rng.randrange(6)
                rows.append(
                    record(600 * start_tick, 600 * end_tick, job=job, machine=machine)
                )
    data_dir = write_data_folder(tmp_path, task_usage=rows)
    job = JOBS["colocation_components"]
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))


def test_select_early_records_spreads_skewed_job_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    session = create_child_session(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    )
    time_exprs = ["id * 10000000 AS start_time", "id * 10000000 + 5 AS end_time"]
    usage = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id div 30) AS job_id", *time_exprs
    )
    with metered(spark, tmp_path) as metrics:
        select_early_records(usage, 300, 3_600).collect()
    assert metrics.most_in_a_task < 30_000 / 8


def test_cpi_by_load_spreads_skewed_machine_across_tasks(unaided, tmp_path):
    id_exprs = [
        "if(id % 3 = 0, -1, id div 30) AS machine_id",
        "1L AS job_id",
        "id AS task_index",
    ]
    metric_exprs = ["0.0F AS mean_cpu_usage", "2.0F AS cpi", "1.0F AS mai"]
    usage = unaided.range(30_000).selectExpr(
        "0L AS start_time", "5L AS end_time", *id_exprs, *metric_exprs
    )
    with metered(unaided, tmp_path) as metrics:
        assert machines.aggregate_cpi_by_load(
            usage, TickGrid(0, 10, 10), 10
        ).collect() == [(0, 30_000, 2.0, 2.0, 1.0)]
    assert metrics.most_in_a_task < 30_000 / 6


def test_requests_for_same_timestamp_are_spread_across_tasks(unaided, tmp_path):
    metric_exprs = [f"2.0F AS {name}" for name in SERIES_METRICS]
    usage = unaided.range(1).selectExpr(
        "id AS job_id", "0L AS start_time", "5L AS end_time", *metric_exprs
    )
    request_exprs = [
        "bigint(NULL) AS job_id",
        "1 AS step_s",
        "0L AS from_time",
        "1L AS to_time",
    ]
    validated = requests.validate_requests(
        unaided.range(30_000).selectExpr("id AS request_id", *request_exprs), usage
    )
    with metered(unaided, tmp_path) as metrics:
        assert requests.build_requested_series(validated, usage).groupBy(
            "mean_cpu_usage"
        ).count().collect() == [(2.0, 30_000)]
    assert metrics.most_in_a_task < 30_000 / 6


@pytest.mark.parametrize("n_crowded", [30, 9_990])
def test_headroom_parallelism_scales_with_input_despite_machine_skew(
    unaided, tmp_path, monkeypatch, n_crowded
):
    for module in ("session", "operators.machines"):
        monkeypatch.setattr(f"tracetide.{module}.ROWS_PER_TASK", 1_000, raising=False)
    id_exprs = [
        f"if(id < {n_crowded}, -1, id div 30) AS machine_id",
        "1L AS job_id",
        "id AS task_index",
    ]
    time_exprs = ["id % 2 * 10 AS start_time", "id % 2 * 10 + 5 AS end_time"]
    metric_exprs = ["1.0F AS mean_cpu_usage", "float('NaN') AS canonical_memory_usage"]
    usage = unaided.range(60_000).selectExpr(*time_exprs, *id_exprs, *metric_exprs)
    with metered(unaided, tmp_path) as metrics:
        rows = machines.compute_overcommit_headroom(
            usage, TickGrid(0, 20, 10)
        ).collect()
    tasks_per_machine = {-1: n_crowded} | dict.fromkeys(
        range(n_crowded // 30, 2_000), 30
    )
    assert sorted(rows) == [
        (machine, 0, "cpu", n, n, n / 2, 2.0)
        for machine, n in tasks_per_machine.items()
    ]
    assert metrics.most_in_a_task < 2_000
