"""SparkSession helpers with recommended defaults. The library also works with any other session."""

import math
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# A hash table of this many full records takes about 100 MB.
ROWS_PER_TASK = 500_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few jobs generate more than the default of 100 cached classes, so repeated jobs would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, running locally on ``local_cores`` threads if given, else on the spark-submit master."""
    builder = SparkSession.builder.appName("tracetide").config(map=_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings or {}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to average at most :data:`ROWS_PER_TASK` rows per task."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session that inherits the SQL config and overrides ``settings``, without affecting the parent."""
    child_session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_conf, **settings}.items():
        child_session.conf.set(key, value)
    return child_session


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Rebind ``df`` to a session from :func:`create_child_session`, so downstream operations use ``settings``."""
    child_session = create_child_session(df.sparkSession, settings)
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return child_session.table(
            f"{child_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        child_session.catalog.dropGlobalTempView(view_name)
