"""Join helpers that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tracetide.functions.numeric import hash_bucket
from tracetide.sources.workspace import materialize

# About 100 MB as a hash table of fixed-width values.
MAX_BROADCAST_VALUES = 4_000_000
# A key with more rows than this is salted across several tasks.
MAX_ROWS_PER_SALT = 1_000_000
# Bloom filter size in 64-bit words. With 20 million keys, the false positive rate is about 1 in 15.
_FILTER_WORDS = 2_000_000


def lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint and count the smaller side of a join to choose a join hint. Its columns must be fixed-width.

    A small table is broadcast, so the other side is not shuffled. Otherwise both sides feed the join directly
    from a shuffle, which is the only plan shape where Spark's skew join optimization splits a hot key across tasks.
    """
    rows = materialize(rows)
    return broadcast_if_small(rows, rows.count())


def lookup_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column] = (),
) -> DataFrame:
    """Join a table of fixed-width columns, using a broadcast if it is small enough, else :func:`salted_join`."""
    per_key = materialize(per_key)
    if _is_broadcastable(per_key, per_key.count()):
        return rows.join(broadcast(per_key), list(keys), how)
    return salted_join(rows, per_key, keys, how, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column] = (),
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of ``rows``, regardless of the session configuration.

    Counting the keys takes an extra pass over ``rows``. Each hot key gets a number of salts proportional to its
    row count. Its rows are assigned a salt by hashing ``spread_by`` (all columns by default), and its ``per_key``
    row is replicated for every salt. All other keys have a single salt.
    """
    n_salts_col = f"n_salts_{uuid4().hex}"
    salt_col = f"salt_{uuid4().hex}"
    keys = list(keys)
    n_salts = coalesce(n_salts_col, lit(1))
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / MAX_ROWS_PER_SALT).alias(n_salts_col)
    )
    hot_keys = lookup_table(salt_counts.filter(n_salts > 1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        salt_col, hash_bucket(n_salts, *(spread_by or rows.columns))
    )
    replicated = per_key.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(
        n_salts_col, salt_col
    )


def reshuffled(per_key: DataFrame, key: str) -> DataFrame:
    """Repartition an aggregate for a join on its grouping key, as a cheaper alternative to :func:`lookup_table`.

    Spark would otherwise reuse the aggregate's partitioning and could not split a hot key on the other side. Hash
    partitioning is used instead of round-robin so that task retries are deterministic.
    """
    return per_key.repartition(xxhash64(key))


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the guaranteed upper bound ``max_rows`` makes it safe, else a sort-merge join."""
    return rows.hint("broadcast" if _is_broadcastable(rows, max_rows) else "merge")


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows that have no match in ``keys``, without shuffling ``rows``. Key column types must match.

    Only a Bloom filter of bounded size is broadcast, so there may be any number of keys. Matching is null-safe.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word = expr(f"pmod({hash_sql} >> 18, {_FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def _is_broadcastable(rows: DataFrame, max_rows: int) -> bool:
    return max_rows * _count_leaf_fields(rows.schema) <= MAX_BROADCAST_VALUES


def _count_leaf_fields(kind: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 1
    )
