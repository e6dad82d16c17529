"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

The objective follows Brown et al., "Class-based n-gram models of natural language" (1992), and the moves follow
Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998). The clustered items, called
units, have integer ids. Unit 0 is the text boundary and is the only member of class 0.

Class assignments for the lowest unit ids (the head) are an array sent to every task. Assignments for the remaining
units (the tail) stay in a DataFrame and are joined to their bigrams. The head size does not affect a unit's moves.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tracetide.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    flatten_list_array,
    flatten_string_array,
    offsets_to_parent_indices,
    split_by_budget,
    find_run_offsets,
)
from tracetide.sources.workspace import materialize_as_parquet

# Partners and counts are packed int32 and int64 arrays, so Spark can shuffle them without per-element overhead.
PAIR_SCHEMA = "unit int, partners binary, counts binary"
# Every pass reads these rows twice, so entries are compact. A count that overflows 16 bits spans several entries.
_NEIGHBOUR_SCHEMA = "unit int, after binary, before binary"
_ENTRY = np.dtype([("partner", "<i4"), ("n", "<u2")])
_PAIRS_IN_MEMORY = 1 << 19
_TASKS_PER_MERGE = 256
# Up to 64 units share a bucket, provided that leaves at least 4,096 buckets to distribute across tasks.
_MOST_PLACE_BITS, _LEAST_BUNDLE_BITS = 6, 12
_GAIN_TERMS_IN_MEMORY = 1 << 16
_SHARES_OF_MOVES = (1, 1 / 2, 1 / 4, 1 / 16, 1 / 64, 0)


class BigramCounts(NamedTuple):
    """All bigram counts. ``head`` has the head-to-head bigrams, one row per unit with what comes ``after`` and ``before`` it.

    ``links`` has the remaining bigrams, or is None if there is no tail: the number of times (``n``) a ``partner``
    follows (``side`` 0) or precedes (``side`` 1) a tail ``unit``.
    """

    head: DataFrame
    links: DataFrame | None


class UnitPacker:
    """Packs several units into one :data:`PAIR_SCHEMA` row for a shuffle.

    Most units have so few partners per task that the overhead of a row each would exceed the payload. A unit's low
    bits select its bucket, which spreads frequent units across buckets. Its high bits are prepended to the partner
    id, which can be any value below ``2 * n_units``.
    """

    def __init__(self, n_units: int):
        if 2 * n_units > 1 << 31:
            raise ValueError(
                f"{n_units} units cannot be numbered on both sides in 32 bits"
            )
        unit_bits = (n_units - 1).bit_length()
        self._partner_bits = unit_bits + 1
        self._bundle_bits = max(
            unit_bits - min(_MOST_PLACE_BITS, 31 - self._partner_bits),
            _LEAST_BUNDLE_BITS,
        )

    def pack(
        self, units: np.ndarray, partners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's bucket and its code within that bucket."""
        return (
            units & (1 << self._bundle_bits) - 1,
            units >> self._bundle_bits << self._partner_bits | partners,
        )

    def unpack(
        self, buckets: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Recover the units and partners. Inverse of :meth:`pack`."""
        return (
            codes >> self._partner_bits << self._bundle_bits | buckets,
            codes & (1 << self._partner_bits) - 1,
        )


def aggregate_pair_counts(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum counts by unit and partner in bounded memory, yielding :data:`PAIR_SCHEMA` rows.

    Partial sums are flushed whenever the buffer exceeds its limit, so a unit can appear in several rows.
    """
    codes = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for units, partners, new_counts in chunks:
        codes = np.concatenate([codes, units.astype(np.int64) << 32 | partners])
        counts = np.concatenate([counts, new_counts])
        order = np.argsort(codes, kind="stable")
        run_starts = find_run_offsets(codes[order])[:-1]
        codes = codes[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        if len(codes) > _PAIRS_IN_MEMORY:
            # Keep the highest unit buffered so that input sorted by unit yields one row per unit.
            n_to_flush = np.searchsorted(codes, codes[-1] >> 32 << 32)
            yield _build_pair_batch(codes[:n_to_flush], counts[:n_to_flush])
            codes = codes[n_to_flush:]
            counts = counts[n_to_flush:]
    if len(codes):
        yield _build_pair_batch(codes, counts)


def with_global_rank(df: DataFrame, *order: Column | str) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank`` without a single-partition sort, and return the row count. ``order`` must have no ties."""
    sorted_df = materialize_as_parquet(
        df.orderBy(*order).withColumn("rank", monotonically_increasing_id()), "ranks"
    )
    partition_id = shiftright("rank", 33).cast("int")
    local_rank = col("rank") % (1 << 33)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)]
    ).tolist()
    return (
        sorted_df.withColumn("rank", lit(offsets)[partition_id] + local_rank),
        offsets[-1],
    )


def build_bigram_counts(
    successors: DataFrame, n_head: int, n_tail: int
) -> BigramCounts:
    """Aggregate the total successor and predecessor counts for each unit.

    ``successors`` holds per-task partial sums packed by :class:`UnitPacker`. A salted two-stage aggregation keeps any
    one task from receiving all rows of a frequent unit. A head row has at most ``2 * n_head`` partners, regardless
    of corpus size.
    """
    n_units = n_head + n_tail
    packer = UnitPacker(n_units)

    def iter_merged_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for buckets, codes, counts in _flatten_pairs(
            aggregate_pair_counts(_flatten_pairs(batches))
        ):
            yield *packer.unpack(buckets, codes), counts

    def pack_side(
        side: int, units: np.ndarray, partners: np.ndarray, counts: np.ndarray
    ) -> tuple:
        mask = (units >= n_head) | (partners < n_head)
        return *packer.pack(units[mask], partners[mask] + side * n_units), counts[mask]

    def merge_and_emit_both_sides(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right, counts in iter_merged_pairs(batches):
            yield from aggregate_pair_counts([pack_side(0, left, right, counts)])
            yield from aggregate_pair_counts([pack_side(1, right, left, counts)])

    def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, partners, counts in iter_merged_pairs(batches):
            yield _build_neighbour_batch(units, *np.divmod(partners, n_units), counts)

    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, sides in _flatten_neighbours(batches):
            for side, (sizes, partners, counts) in enumerate(sides):
                keys = np.array(
                    [np.repeat(units, sizes), np.full(len(counts), side), partners],
                    np.int32,
                )
                yield pa.record_batch(
                    [*keys, counts.astype(np.int64)], ["unit", "side", "partner", "n"]
                )

    salted = successors.withColumn(
        "salt", (spark_partition_id() / _TASKS_PER_MERGE).cast("int")
    )
    partial_sums = (
        salted.repartition("unit", "salt")
        .sortWithinPartitions("unit")
        .mapInArrow(merge_and_emit_both_sides, PAIR_SCHEMA)
    )
    totals = (
        partial_sums.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(merge_totals, _NEIGHBOUR_SCHEMA)
    )
    totals = materialize_as_parquet(totals, "word-neighbours")
    in_head = col("unit") < n_head
    if not n_tail:
        return BigramCounts(totals, None)
    links = totals.filter(~in_head).mapInArrow(
        explode_links, "unit int, side int, partner int, n long"
    )
    return BigramCounts(
        totals.filter(in_head), materialize_as_parquet(links, "word-links")
    )


def exchange_clustering(
    bigram_counts: BigramCounts,
    classes: np.ndarray,
    tail: DataFrame | None,
    n_classes: int,
    max_passes: int,
) -> tuple[np.ndarray, DataFrame | None]:
    """Run up to ``max_passes`` passes and return the head ``classes`` and the ``tail`` (``unit``, class as ``value``).

    Each pass finds, for every unit, the class change that increases the likelihood most. Simultaneous moves can
    conflict, so several fractions of them are evaluated, from all moves down to the single best, and the one with
    the highest likelihood is applied. The likelihood therefore increases every pass. Ties go to the lower class id.
    """
    classes = classes.astype(np.int16)
    tail = tail and tail.select("unit", array("value").alias("own"))
    (class_bigrams,) = count_class_bigrams(bigram_counts, [classes], tail, n_classes)
    for _ in range(max_passes):
        moves = _find_best_moves(bigram_counts, classes, tail, class_bigrams)
        head_candidates, tail_candidates = _build_candidate_assignments(
            moves, classes, tail
        )
        if not head_candidates:
            break
        candidate_bigrams = count_class_bigrams(
            bigram_counts, head_candidates, tail_candidates, n_classes
        )
        best_index = int(
            np.argmax([log_likelihood(matrix) for matrix in candidate_bigrams])
        )
        classes = head_candidates[best_index]
        class_bigrams = candidate_bigrams[best_index]
        tail = tail and tail_candidates.select(
            "unit", array(col("own")[best_index]).alias("own")
        )
    return classes.astype(np.int64), tail and tail.select(
        "unit", col("own")[0].alias("value")
    )


def count_class_bigrams(
    bigram_counts: BigramCounts,
    assignments: Sequence[np.ndarray],
    tail: DataFrame | None,
    n_classes: int,
) -> np.ndarray:
    """Return a matrix of class bigram counts for each of the given class assignments.

    ``tail`` has one row per tail ``unit``, with an ``own`` array holding its class under each assignment.
    """
    shape = (len(assignments), n_classes**2)

    def to_sparse_batch(totals: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"code": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    def count_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for units, ((sizes, successors, counts),) in _flatten_neighbours(batches):
            for total, classes in zip(totals, assignments):
                codes = np.repeat(classes[units].astype(np.intp) * n_classes, sizes)
                codes += classes.take(successors)
                total += np.bincount(codes, counts, len(total))
        yield to_sparse_batch(totals)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for _, sides, partners, counts, unit_classes, partner_classes in _flatten_links(
            batches, assignments
        ):
            # A tail-to-tail bigram has a link for each of its units. Count only the first to avoid double counting.
            counts = counts * ((sides == 0) | (partners < len(assignments[0])))
            for total, unit_class, partner_class in zip(
                totals, unit_classes, partner_classes
            ):
                codes = np.where(
                    sides,
                    partner_class * n_classes + unit_class,
                    unit_class * n_classes + partner_class,
                )
                total += np.bincount(codes, counts, len(total))
        yield to_sparse_batch(totals)

    partial_sums = bigram_counts.head.select("unit", "after").mapInArrow(
        count_head, "code long, n double"
    )
    if tail:
        partial_sums = partial_sums.union(
            _join_link_classes(bigram_counts, tail, assignments).mapInArrow(
                count_links, partial_sums.schema
            )
        )
    summed = partial_sums.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    class_bigrams = np.zeros(shape[0] * shape[1])
    class_bigrams[summed["code"].to_numpy()] = summed["n"].to_numpy()
    return class_bigrams.reshape(-1, n_classes, n_classes)


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def compute_exchange_gains(
    class_bigrams: np.ndarray,
    current_class: np.ndarray | int,
    after: np.ndarray,
    before: np.ndarray,
    n_self_loops: np.ndarray | float,
) -> np.ndarray:
    """Return the exact change in :func:`log_likelihood` from moving a unit from ``current_class`` to each class.

    Accepts a batch of units, one per row. Each unit is evaluated as if it were the only one to move.
    """
    shape, (current_class, n_self_loops), (after, before) = (
        after.shape,
        np.atleast_1d(current_class, n_self_loops),
        np.atleast_2d(after, before),
    )
    is_current = current_class[:, None] == np.arange(len(class_bigrams))
    n_self_loops = n_self_loops[:, None]

    def x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + increment) - _x_log_x(counts)

    diag_increment = after + before + n_self_loops
    n_tokens = after.sum(axis=1, keepdims=True) + n_self_loops
    diag_counts = np.diag(class_bigrams) - is_current * diag_increment
    insertion_gains = (
        x_log_x_delta(diag_counts, diag_increment)
        - x_log_x_delta(diag_counts, after)
        - x_log_x_delta(diag_counts, before)
    )
    insertion_gains -= 2 * x_log_x_delta(
        class_bigrams.sum(axis=1) - is_current * n_tokens, n_tokens
    )
    for matrix, side_counts, opposite_counts in (
        (class_bigrams.T, after, before),
        (class_bigrams, before, after),
    ):
        units, partner_classes = np.nonzero(side_counts)
        increments = side_counts[units, partner_classes]
        unit_classes = current_class[units]
        # Outside a unit's current class, a term depends only on the partner class and count, so deduplicate on those.
        _, unique_indices, inverse = np.unique(
            increments * len(matrix) + partner_classes,
            return_index=True,
            return_inverse=True,
        )
        terms = x_log_x_delta(
            matrix[partner_classes[unique_indices]], increments[unique_indices, None]
        ).take(inverse, axis=0)
        terms[np.arange(len(units)), unit_classes] = x_log_x_delta(
            matrix[partner_classes, unit_classes] - increments, increments
        )
        same_class = np.flatnonzero(partner_classes == unit_classes)
        remaining_counts = (
            matrix[partner_classes[same_class]]
            - (opposite_counts + is_current * (side_counts + n_self_loops))[
                units[same_class]
            ]
        )
        terms[same_class] = x_log_x_delta(
            remaining_counts, increments[same_class, None]
        )
        run_starts = find_run_offsets(units)[:-1]
        insertion_gains[units[run_starts]] += np.add.reduceat(terms, run_starts)
    return (insertion_gains - insertion_gains[is_current][:, None]).reshape(shape)


def _find_best_moves(
    bigram_counts: BigramCounts,
    classes: np.ndarray,
    tail: DataFrame | None,
    class_bigrams: np.ndarray,
) -> DataFrame:
    """Return each ``unit`` that gains from moving, with its best ``target`` class and the negated gain as ``loss``.

    Gains are computed from a feature vector per unit, with three columns per class: successor count, predecessor
    count, and an indicator that is nonzero for the unit's current class. The last column is the self-loop count.
    """
    n_classes = len(class_bigrams)
    min_gain = 1e-12 * _x_log_x(class_bigrams.sum())
    n_features = 3 * n_classes + 1

    def to_dense_features(
        units: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = find_run_offsets(units)
        flat_features = np.bincount(
            offsets_to_parent_indices(offsets) * n_features + columns,
            counts,
            (len(offsets) - 1) * n_features,
        )
        return units[offsets[:-1]], flat_features.reshape(-1, n_features)

    def iter_head_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for units, sides in _flatten_neighbours(batches, n_features):
            row_starts = np.arange(len(units)) * n_features
            flat_features = np.zeros(len(units) * n_features)
            for side, (sizes, partners, counts) in enumerate(sides):
                flat_indices = np.repeat(row_starts + side * n_classes, sizes)
                if side == 0:
                    self_loops = np.flatnonzero(partners == np.repeat(units, sizes))
                    np.add.at(
                        flat_features,
                        flat_indices[self_loops] + n_features - 1,
                        counts[self_loops],
                    )
                flat_indices += classes.take(partners)
                flat_features += np.bincount(flat_indices, counts, len(flat_features))
            flat_features[row_starts + 2 * n_classes + classes[units]] = 1
            yield units, flat_features.reshape(-1, n_features)

    def iter_sparse_head_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for units, features in iter_head_features(batches):
            rows, columns = np.nonzero(features)
            yield units[rows], columns, features[rows, columns].astype(np.int64)

    def iter_sparse_link_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (
            units,
            sides,
            partners,
            counts,
            (unit_class,),
            (partner_class,),
        ) in _flatten_links(batches, [classes]):
            in_head = partners < len(classes)
            is_self_loop = (partners == units) & (sides == 0)
            entries = [
                np.stack([units, sides * n_classes + partner_class, counts]),
                np.stack([units, 2 * n_classes + unit_class, counts]),
                np.stack([units, np.full(len(units), n_features - 1), counts])[
                    :, is_self_loop
                ],
                np.stack([partners, (1 - sides) * n_classes + unit_class, counts])[
                    :, in_head
                ],
                np.stack([partners, 2 * n_classes + partner_class, counts])[:, in_head],
            ]
            yield tuple(np.hstack(entries))

    def propose_moves(
        chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for units, features in chunks:
            after, before, class_indicators = np.split(features[:, :-1], 3, axis=1)
            self_loops = (class_indicators > 0) * features[:, -1:]
            gain_args = (
                class_indicators.argmax(axis=1),
                after - self_loops,
                before - self_loops,
                features[:, -1],
            )
            row_ranges = split_by_budget(
                np.full(len(units), n_classes**2), _GAIN_TERMS_IN_MEMORY
            )
            gains = np.vstack(
                [
                    compute_exchange_gains(
                        class_bigrams, *(arg[start:stop] for arg in gain_args)
                    )
                    for start, stop in row_ranges
                ]
            )
            best_gains = gains[:, 1:].max(axis=1)
            targets = 1 + gains[:, 1:].argmax(axis=1).astype(np.int32)
            yield pa.record_batch(
                {"loss": -best_gains, "unit": units, "target": targets}
            ).filter(best_gains > min_gain)

    def iter_merged_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            to_dense_features(*entries)
            for entries in _flatten_pairs(
                aggregate_pair_counts(_flatten_pairs(batches)), n_features
            )
        )

    schema = "loss double, unit int, target int"
    if not tail:
        return bigram_counts.head.mapInArrow(
            lambda batches: propose_moves(iter_head_features(batches)), schema
        )
    links = _join_link_classes(bigram_counts, tail, [classes])
    link_features = links.mapInArrow(
        lambda batches: aggregate_pair_counts(iter_sparse_link_features(batches)),
        PAIR_SCHEMA,
    )
    head_features = bigram_counts.head.mapInArrow(
        lambda batches: aggregate_pair_counts(iter_sparse_head_features(batches)),
        PAIR_SCHEMA,
    )
    features_by_unit = (
        head_features.union(link_features)
        .repartition("unit")
        .sortWithinPartitions("unit")
    )
    return features_by_unit.mapInArrow(
        lambda batches: propose_moves(iter_merged_features(batches)), schema
    )


def _build_candidate_assignments(
    moves: DataFrame, classes: np.ndarray, tail: DataFrame | None
) -> tuple[list, DataFrame | None]:
    """Build head and tail assignments for each top fraction of moves by gain. Return ``([], None)`` if there are no moves."""
    if tail:
        moves, n_moves = with_global_rank(
            materialize_as_parquet(moves, "word-moves"), "loss", "unit"
        )
        head_moves = moves.filter(col("unit") < len(classes)).toArrow()
        ranks = head_moves["rank"].to_numpy()
    else:
        head_moves = moves.toArrow().sort_by(
            [("loss", "ascending"), ("unit", "ascending")]
        )
        ranks, n_moves = np.arange(len(head_moves)), len(head_moves)
    if not n_moves:
        return [], None
    cutoffs = [max(int(fraction * n_moves), 1) for fraction in _SHARES_OF_MOVES]
    candidates = [classes.copy() for _ in cutoffs]
    units = head_moves["unit"].to_numpy()
    targets = head_moves["target"].to_numpy()
    for candidate, cutoff in zip(candidates, cutoffs):
        candidate[units[ranks < cutoff]] = targets[ranks < cutoff]
    tail_classes = array(
        *[
            when(col("rank") < cutoff, col("target")).otherwise(col("own")[0])
            for cutoff in cutoffs
        ]
    )
    return candidates, tail and materialize_as_parquet(
        tail.join(moves, "unit", "left").select("unit", tail_classes.alias("own")),
        "word-trials",
    )


def _join_link_classes(
    bigram_counts: BigramCounts, tail: DataFrame, assignments: Sequence[np.ndarray]
) -> DataFrame:
    """Join each link to its unit's classes (``own``) and, for tail partners, the partner's classes (``other``).

    Head partners skip the second join, since some are very frequent and would skew it.
    """
    links = bigram_counts.links.join(tail, "unit")
    in_head = col("partner") < len(assignments[0])
    tail_links = links.filter(~in_head).join(tail.toDF("partner", "other"), "partner")
    return (
        links.filter(in_head)
        .withColumn("other", array().cast("array<int>"))
        .unionByName(tail_links)
    )


def _flatten_links(
    batches: Iterable[pa.RecordBatch], assignments: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield units, sides, partners and counts, followed by unit and partner classes with one row per assignment."""
    for batch in filter(len, batches):
        units, sides, partners, counts = (
            batch[name].to_numpy() for name in ("unit", "side", "partner", "n")
        )
        unit_classes, tail_partner_classes = (
            flatten_list_array(batch[name])[0].reshape(-1, len(assignments)).T
            for name in ("own", "other")
        )
        partner_classes, in_head = np.empty_like(unit_classes), partners < len(
            assignments[0]
        )
        partner_classes[:, in_head], partner_classes[:, ~in_head] = [
            classes[partners[in_head]] for classes in assignments
        ], tail_partner_classes
        yield units, sides, partners, counts, unit_classes, partner_classes


def _build_neighbour_batch(
    units: np.ndarray, sides: np.ndarray, partners: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    max_count = np.iinfo(_ENTRY["n"]).max
    n_entries = (counts - 1) // max_count + 1
    units, sides, partners = (
        np.repeat(column, n_entries) for column in (units, sides, partners)
    )
    entries = np.empty(len(units), _ENTRY)
    offsets = find_run_offsets(units)
    entries["partner"], entries["n"] = partners, max_count
    entries["n"][np.cumsum(n_entries) - 1] = counts - (n_entries - 1) * max_count

    def pack_entries(mask: np.ndarray) -> pa.BinaryArray:
        return to_string_array(
            entries.compress(mask).tobytes(),
            lengths_to_offsets(mask)[offsets] * _ENTRY.itemsize,
        ).view(pa.binary())

    return pa.record_batch(
        {
            "unit": units[offsets[:-1]],
            "after": pack_entries(sides == 0),
            "before": pack_entries(sides == 1),
        }
    )


def _flatten_neighbours(
    batches: Iterable[pa.RecordBatch], row_cost: int = 0
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield slices of units with the row sizes and flattened partners and counts of each side column in the input."""

    def flatten_side(side: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_string_array(side)
        entries = data.view(_ENTRY)
        return (
            np.diff(offsets) // _ENTRY.itemsize,
            entries["partner"].astype(np.intp),
            entries["n"].astype(float),
        )

    for batch in filter(len, batches):
        sizes = (
            sum(np.diff(flatten_string_array(side)[1]) for side in batch.columns[1:])
            // _ENTRY.itemsize
        )
        for start, stop in split_by_budget(sizes + row_cost, _PAIRS_IN_MEMORY):
            units, *sides = batch.slice(start, stop - start).columns
            yield units.to_numpy(), [flatten_side(side) for side in sides]


def _flatten_pairs(
    batches: Iterable[pa.RecordBatch], row_cost: int = 0
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in filter(len, batches):
        for start, stop in split_by_budget(
            np.diff(_unpack_pair_rows(batch)[0]) + row_cost, _PAIRS_IN_MEMORY
        ):
            rows = batch.slice(start, stop - start)
            offsets, partners, counts = _unpack_pair_rows(rows)
            yield np.repeat(rows["unit"].to_numpy(), np.diff(offsets)), partners, counts


def _unpack_pair_rows(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row offsets and the flattened partners and counts."""
    (partners, offsets), (counts, _) = flatten_string_array(
        rows["partners"]
    ), flatten_string_array(rows["counts"])
    return offsets // 4, partners.view(np.int32), counts.view(np.int64)


def _build_pair_batch(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    units = (codes >> 32).astype(np.int32)
    offsets = find_run_offsets(units)
    columns = {"partners": codes.astype(np.int32), "counts": counts}
    packed = {
        name: to_string_array(values, offsets * values.itemsize).view(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"unit": units[offsets[:-1]], **packed})


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
