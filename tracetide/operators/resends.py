"""Operators for upserting records resent after the initial load: corrections, duplicates and missing records.

The record key is the job, task, machine and start time. Machines are matched null-safely; a resend with a
null in any other key column cannot be matched and is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tracetide.functions.records import all_not_null
from tracetide.operators.joins import broadcast_if_small
from tracetide.operators.records import lookup_by_keys, filter_by_keys, union_all
from tracetide.schema import RECORD_COLUMNS, RECORD_KEY
from tracetide.sources.workspace import materialize

_VERSION_ORDER_COLUMNS = ("delivery_no", "resend_id")


def has_record_key() -> Column:
    """Return a predicate that is true when all required key columns are non-null."""
    return all_not_null("job_id", "task_index", "start_time")


def get_latest_versions(resends: DataFrame) -> DataFrame:
    """Return the latest resend for each valid record key, ordered by ``delivery_no``, then ``resend_id``."""
    value_columns = [
        name
        for name in resends.columns
        if name not in RECORD_KEY + _VERSION_ORDER_COLUMNS
    ]
    latest_resends = (
        resends.filter(has_record_key())
        .groupBy(*RECORD_KEY)
        .agg(F.max(struct(*_VERSION_ORDER_COLUMNS, *value_columns)).alias("latest"))
    )
    return latest_resends.select("*", "latest.*").select(*resends.columns)


def get_superseded_records(usage: DataFrame, latest_resends: DataFrame) -> DataFrame:
    """Return the records replaced by ``latest_resends``, which should be stored or checkpointed."""
    return lookup_by_keys(usage, latest_resends.select(*RECORD_KEY))


def drop_superseded_records(usage: DataFrame, latest_resends: DataFrame) -> DataFrame:
    """Return the records whose key has no match in ``latest_resends``."""
    return filter_by_keys(
        usage,
        broadcast_if_small(latest_resends.select(*RECORD_KEY), latest_resends.count()),
        "anti",
    )


def count_merge_outcomes(usage: DataFrame, resends: DataFrame) -> DataFrame:
    """Count the resends per ``delivery_no`` that a merge would reject, skip as outdated, insert, or apply as updates.

    An update is ``unchanged`` if it equals a record it replaces in all 20 fields, and ``corrected`` otherwise.
    """
    latest_resends = materialize(get_latest_versions(resends))
    superseded_records = materialize(
        get_superseded_records(usage, latest_resends).select(*RECORD_COLUMNS).distinct()
    )
    stages = {
        "delivered": resends,
        "matchable": resends.filter(has_record_key()),
        "latest": latest_resends,
        "replacing": filter_by_keys(
            latest_resends, superseded_records.select(*RECORD_KEY).distinct(), "semi"
        ),
        "equal": filter_by_keys(latest_resends, superseded_records, "semi"),
    }
    funnel = union_all(
        *[
            df.select("delivery_no", lit(stage).alias("stage"))
            for stage, df in stages.items()
        ]
    )
    counts = funnel.groupBy("delivery_no").agg(
        *[count_if(col("stage") == stage).alias(stage) for stage in stages]
    )
    return counts.selectExpr(
        "delivery_no",
        "delivered AS n_resends",
        "delivered - matchable AS n_rejected",
        "matchable - latest AS n_outdated",
        "latest - replacing AS n_added",
        "replacing - equal AS n_corrected",
        "equal AS n_unchanged",
    )
