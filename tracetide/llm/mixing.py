"""Mix data sources to target weights using full epochs followed by Efraimidis-Spirakis sampling.

Each source is assigned a target size, which is first filled with as many full epochs as fit. For the remainder, each
document gets the sampling key ``-ln(u) / quality``; the source is sorted by key, and documents are selected once more
until their cumulative size is closest to the remainder. This is weighted sampling without replacement (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006). ``u`` is derived from a hash, so results are
deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from tracetide.functions.numeric import is_positive
from tracetide.llm.arrays import lengths_to_offsets, flatten_string_array
from tracetide.llm.batches import (
    apply_text_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from tracetide.llm.words import ALPHABETIC, Words
from tracetide.operators.joins import lookup_join
from tracetide.operators.scans import running_sum, range_partitioned_scan
from tracetide.sources.workspace import materialize_as_parquet

_MIN_QUALITY = 1e-12
_IS_LETTER = np.frombuffer(ALPHABETIC, np.uint8) != ord(" ")


def word_count_and_quality() -> Column:
    """Return a struct with the word count of ``text`` as ``size`` and a heuristic ``quality`` score from 0 to 1.

    Quality is the fraction of word bytes that are letters, times the fraction of word bigrams that are not repeats.
    """

    def score_batch(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        data, word_offsets = flatten_string_array(words.values)
        text_offsets = word_offsets[words.bounds]
        letter_ratio = np.diff(
            lengths_to_offsets(_IS_LETTER[data])[text_offsets]
        ) / np.maximum(np.diff(text_offsets), 1)
        return words.counts, letter_ratio * (
            1 - words.n_repeated(2) / np.maximum(words.counts, 1)
        )

    return apply_text_udf(score_batch, "size long, quality double")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with null last."""
    sources_df = materialize_as_parquet(
        documents.select("source").distinct(), "sources"
    )
    numbered_df = range_partitioned_scan(
        sources_df, [], [isnull("source"), "source"], number=running_sum(lit(1))
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    return numbered_df.select(
        "source", get(weights, (col("number") - 1) % len(pattern)).alias("weight")
    )


@dataclass(frozen=True)
class DataMixture:
    """A mixture that allocates ``budget`` times the corpus size across sources in proportion to their ``weights``.

    ``weights`` has a nullable ``source`` column and a ``weight`` column. Sources without a positive weight are
    excluded. Each target is capped at ``max_epochs`` times the source size and the excess is redistributed by weight;
    if every source reaches its cap, the mixture is smaller than the budget.

    Both methods accept ``measure``, a struct of each document's ``size`` and ``quality`` that defaults to
    :func:`word_count_and_quality`. A null size counts as 0, and documents without a positive quality are sampled last.
    Rows with the same id and text get the same sampling key, so they are selected or skipped together.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def plan(
        self,
        documents: DataFrame,
        measure: Column | None = None,
        *,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Add each row's ``size``, its ``source_size`` and ``target``, and its ``n_copies`` in the mixture.

        If ``keep`` is given, only those input columns are retained. They are materialized with the sampling keys, so
        the texts are read only once.
        """
        planned_df, allocation, temp_cols = self._decide(documents, measure, keep)
        return with_struct_fields(planned_df, allocation).drop(*temp_cols)

    def apply(self, documents: DataFrame, measure: Column | None = None) -> DataFrame:
        """Return the mixed dataset, with each row repeated ``n_copies`` times."""
        planned_df, allocation, temp_cols = self._decide(documents, measure)
        copy_col = temp_column_name()
        return planned_df.withColumn(
            copy_col, explode(array_repeat(lit(0), allocation.n_copies))
        ).drop(copy_col, *temp_cols)

    def _decide(
        self, documents: DataFrame, measure: Column | None, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, Column, list[str]]:
        """Return the documents with temporary columns, the allocation struct derived from them, and their names.

        Only sizes and keys are sorted. One row per source, holding its cutoff key, is joined back to the documents,
        so the texts are read at most twice. They are shuffled only if there are too many sources to broadcast, in
        which case large sources are spread across many tasks to avoid skew.
        """
        if not (self.budget >= 0 and self.max_epochs > 0):
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )
        sampling_col = temp_column_name()
        group_col = temp_column_name()
        quota_col = temp_column_name()
        measured_df = documents.withColumn(
            sampling_col, word_count_and_quality() if measure is None else measure
        )
        keyed_df = measured_df.withColumn(sampling_col, self._draw(col(sampling_col)))
        materialized_df = materialize_as_parquet(
            keyed_df.select(*keep, sampling_col), "mix-keys"
        )
        base_df = materialized_df if keep else keyed_df
        keys_df = materialized_df.select(f"{sampling_col}.*")
        targets_df = self._targets(keys_df)
        quotas_df = targets_df.join(
            _compute_cutoff_keys(keys_df, targets_df), "group", "left"
        ).select("group", struct("*"))
        sampling = col(sampling_col)
        quota = col(quota_col)
        with_group_df = base_df.withColumn(group_col, sampling.group)
        planned_df = lookup_join(
            with_group_df,
            quotas_df.toDF(group_col, quota_col),
            [group_col],
            "left",
            spread_by=[sampling.key],
        )
        is_sampled = coalesce(sampling.key <= quota.last_key, lit(False))
        allocation = struct(
            sampling.size.alias("size"),
            quota.source_size.alias("source_size"),
            quota.target.alias("target"),
            (quota.n_epochs + is_sampled.cast("int")).cast("int").alias("n_copies"),
        )
        return planned_df, allocation, [sampling_col, group_col, quota_col]

    def _draw(self, measure: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", sanitized_text()), 12
        )
        quality = greatest(
            when(is_positive(measure.quality), measure.quality), lit(_MIN_QUALITY)
        )
        size = greatest(measure.size.cast("long"), lit(0))
        return struct(
            _source_key(),
            size.alias("size"),
            (-ln((hash_bits + 0.5) / 2**52) / quality).alias("key"),
        )

    def _targets(self, keys_df: DataFrame) -> DataFrame:
        """Compute each source's target as full epochs plus a remainder, by water-filling the budget across sources."""
        positive_weights_df = self.weights.filter(is_positive("weight"))
        weights_df = positive_weights_df.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sizes_df = keys_df.groupBy("group").agg(F.sum("size").alias("source_size"))
        sources_df = materialize_as_parquet(
            sizes_df.join(weights_df, "group", "left").fillna({"weight": 0.0}),
            "mix-sources",
        )
        size = col("source_size")
        weight = col("weight")
        target = col("target")
        cap = size * float(self.max_epochs)
        size_per_weight = 0.0
        prev_n_capped = -1
        while True:
            is_capped = (cap <= size_per_weight * weight).cast("int")
            remaining_budget, uncapped_weight, n_capped = sources_df.agg(
                F.sum(size) * self.budget - F.sum(cap * is_capped),
                F.sum(weight * (1 - is_capped)),
                F.sum(is_capped),
            ).first()
            if not uncapped_weight or n_capped <= prev_n_capped:
                break
            size_per_weight = remaining_budget / uncapped_weight
            prev_n_capped = n_capped
        return (
            sources_df.select(
                "group", size, least(cap, size_per_weight * weight).alias("target")
            )
            .withColumn("n_epochs", floor(target / greatest(size, lit(1))))
            .withColumn("remainder", target - col("n_epochs") * size)
        )


def _source_key() -> Column:
    """Return a digest of ``source`` for use as a fixed-width, non-null join key."""
    return unhex(
        md5(concat_ws(":", lit("source"), col("source").cast("string")))
    ).alias("group")


def _compute_cutoff_keys(keys_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the largest sampled key per source. A document is sampled if at least half of it fits the remainder."""
    candidates_df = lookup_join(
        keys_df,
        targets_df.filter("remainder > 0").select("group", "remainder"),
        ["group"],
    )
    size_by_key_df = candidates_df.groupBy("group", "remainder", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = range_partitioned_scan(
        size_by_key_df, ["group"], ["key"], so_far=running_sum("size")
    )
    return (
        cumulative_df.filter("so_far - size / 2 <= remainder")
        .groupBy("group")
        .agg(F.max("key").alias("last_key"))
    )
