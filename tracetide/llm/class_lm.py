"""A class-based n-gram language model for scoring documents by perplexity.

A token's probability is P(class | preceding classes) * P(token | class). Texts are split on ASCII whitespace, A-Z
is lower-cased, and one end token is appended to each text.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Its head (the most frequent words) is broadcast,
and exact counts for all other words are looked up with a join. This keeps the training set's hot keys out of the
join, which is structured so that Spark's skew handling can split a word that is frequent only in the scored texts.

Every sufficiently frequent word is clustered by its own contexts. Those that do not fit in the head form the tail,
a table that is joined to the texts containing them. Rarer words are assigned a class by suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from tracetide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_string_array,
    offsets_to_parent_indices,
    count_distinct_pairs,
)
from tracetide.llm.batches import (
    apply_text_udf,
    shared,
    iter_text_slices,
    sanitized_text,
)
from tracetide.llm.model_files import read_model, write_model
from tracetide.llm.word_classes import (
    PAIR_SCHEMA,
    UnitPacker,
    exchange_clustering,
    build_bigram_counts,
    with_global_rank,
    aggregate_pair_counts,
)
from tracetide.llm.words import WordIndex, Words, count_words
from tracetide.operators.joins import broadcast_if_small
from tracetide.sources.workspace import materialize_as_parquet

_MAX_HEAD_WORD_BYTES = 64
# Spark's per-word overhead in an array of structs: offsets, null flags and the word's value.
_BYTES_AROUND_WORD = 32
# A class ID takes two bytes, so this many fit in the memory used by one broadcast word and its count.
_CLASSES_PER_WORD = 8
_ENDING_BYTES = 3
_MAX_TRANSITIONS = 1 << 24
# Below this count a word's class assignment would be mostly noise, and its suffix is a better predictor.
_LEAST_COUNT_TO_CLUSTER = 20
# Pseudo-count that each distinct successor of a history adds to the weight of the lower-order model.
_BACKOFF_STRENGTH = 8
_MODEL_ARRAYS = ("classes", "transitions", "class_tokens", "class_types")


@dataclass(frozen=True)
class UnitMapper:
    """Maps tokens to clustering units: 0 for the end token, then the top ``n_single`` words, then suffix hash pools.

    ``words`` and ``counts`` are the vocabulary head, in descending order of frequency. Tail units are numbered after
    the pools, and :func:`_coalesce_tail_values` substitutes them for the pool units of tail words.
    """

    words: pa.StringArray
    counts: np.ndarray
    n_single: int
    n_pools: int

    def __len__(self) -> int:
        return 1 + self.n_single + self.n_pools

    @cached_property
    def index(self) -> WordIndex:
        """Lookup index from word to rank in the head, built once per worker."""
        return WordIndex(self.words)

    def of(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Return the unit ID of each word. ``ranks`` are the words' positions in the head, negative if absent."""
        data, offsets = flatten_string_array(words.values)
        unit_ids = 1 + ranks
        pooled_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_single))
        starts = offsets[pooled_indices]
        ends = offsets[pooled_indices + 1]
        suffixes = np.zeros(len(pooled_indices), np.int64)
        for offset_from_end in range(1, _ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(ends - offset_from_end, starts)]
        unit_ids[pooled_indices] = (
            1 + self.n_single + (suffixes * 0x9E3779B1 >> 20) % self.n_pools
        )
        return unit_ids


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model. ``vocabulary`` contains every training ``word`` with its count ``n``.

    ``tail``, if present, contains each clustered ``word`` outside the head with its class as ``value``. All other
    fields are bounded in size.

    Transitions use Witten-Bell interpolation with lower-order models. Emissions use add-one smoothing, and every
    class reserves one slot for out-of-vocabulary words, so no text has zero probability.
    """

    vocabulary: DataFrame
    units: UnitMapper
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    tail: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        order: int = 3,
        n_classes: int = 32,
        n_pools: int = 1024,
        max_passes: int = 8,
        max_broadcast_words: int = 1 << 18,
    ) -> "ClassModel":
        """Fit the model on all texts, including duplicates. With empty input, all classes are equally likely.

        Frequent words are clustered individually; the rest are hashed by suffix into ``n_pools`` pools.
        ``max_broadcast_words`` limits the vocabulary head, but not the number of individually clustered words.
        """
        if (
            order < 1
            or n_classes < 2
            or n_pools < 1
            or n_classes ** max(order, 2) > _MAX_TRANSITIONS
        ):
            raise ValueError(
                f"need an order, two classes, a pool, and at most {_MAX_TRANSITIONS} class n-grams"
            )
        texts_df = documents.select(sanitized_text())
        vocabulary = materialize_as_parquet(
            count_words(texts_df, lit(0)).drop("label"), "vocabulary"
        )
        words, counts = _collect_head_vocabulary(vocabulary, max_broadcast_words)
        mapper = UnitMapper(
            words, counts, int((counts >= _LEAST_COUNT_TO_CLUSTER).sum()), n_pools
        )
        tail, n_tail = _build_tail_vocabulary(vocabulary, mapper, n_classes)
        occurrences_df = _find_tail_occurrences(texts_df, mapper, tail)
        texts_with_units_df = _with_tail_values(
            texts_df, occurrences_df, tail and tail.withColumn("value", col("unit"))
        )
        # Clustering does not need the word strings, so the class array also has room for the most frequent tail words.
        n_tail_in_memory = min(n_tail, _CLASSES_PER_WORD * max_broadcast_words)
        # Assign initial classes round-robin: head words first, then tail words, then pools.
        pool_and_tail_positions = mapper.n_single + np.concatenate(
            [n_tail + np.arange(n_pools), np.arange(n_tail_in_memory)]
        )
        classes = np.concatenate(
            [
                [0],
                np.concatenate([np.arange(mapper.n_single), pool_and_tail_positions])
                % (n_classes - 1)
                + 1,
            ]
        )
        bigram_counts = build_bigram_counts(
            _count_successors(texts_with_units_df, mapper, n_tail),
            len(classes),
            n_tail - n_tail_in_memory,
        )
        overflow_df = (
            tail.filter(col("unit") >= len(classes))
            if n_tail > n_tail_in_memory
            else None
        )
        classes, overflow_classes_df = exchange_clustering(
            bigram_counts, classes, overflow_df, n_classes, max_passes
        )
        tail = tail and _assign_tail_classes(tail, classes, overflow_classes_df)
        classes = classes[: len(mapper)]
        ngram_counts = _count_ngrams(
            _with_tail_values(texts_df, occurrences_df, tail),
            mapper,
            classes,
            (n_classes,) * order,
        )
        class_tokens = ngram_counts.reshape(-1, n_classes).sum(axis=0)
        word_types_df = vocabulary.select(col("word").alias("text"))
        word_types_df = _with_tail_values(
            word_types_df,
            tail and tail.select(xxhash64("word").alias("key"), "word"),
            tail,
        )
        class_types = _count_ngrams(word_types_df, mapper, classes, (n_classes,))
        class_types[0] = min(class_tokens[0], 1)
        return cls(
            vocabulary,
            mapper,
            classes,
            _interpolate_probabilities(ngram_counts),
            class_tokens,
            class_types,
            tail,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load a model written by :meth:`save`. The vocabulary is read lazily from ``path``."""
        model_data = read_model(spark, path, cls)
        head = pa.array(model_data["words"], pa.string()), np.array(
            model_data["counts"], np.int64
        )
        mapper = UnitMapper(*head, model_data["n_single"], model_data["n_pools"])
        arrays = {name: np.array(model_data[name]) for name in _MODEL_ARRAYS}
        return cls(
            model_data["vocabulary"], mapper, **arrays, tail=model_data.get("tail")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, including its full vocabulary, to a new folder."""
        mapper_fields = vars(replace(self.units)) | {
            "words": self.units.words.to_pylist()
        }
        arrays = {name: getattr(self, name) for name in _MODEL_ARRAYS}
        tables = {"vocabulary": self.vocabulary} | (
            {"tail": self.tail} if self.tail else {}
        )
        write_model(spark, path, type(self), mapper_fields | arrays, **tables)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per input row.

        Both scores are log10 probabilities of the whole text; ``base_score`` is an add-one unigram baseline for
        comparison. An empty text consists of just the end token.
        """
        emission_totals = self.class_tokens + self.class_types + 1
        emission_totals[0] = self.class_tokens[0] + 1
        model_params = (
            self.units,
            self.classes,
            np.log10(self.transitions / emission_totals),
            int(self.class_tokens[0]),
        )
        get_params = shared(documents.sparkSession, model_params)
        schema = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"
        texts_df = documents.select("doc_id", sanitized_text())
        texts_df = _with_tail_values(
            texts_df, _find_tail_occurrences(texts_df, self.units, self.tail), self.tail
        )
        head_scores = apply_text_udf(
            lambda texts, tail_lists: _score_head(texts, tail_lists, *get_params()),
            schema,
            col("tail"),
        )
        head_df = texts_df.select("doc_id", head_scores.alias("head"))
        # Materialize the generated row IDs so that both sides of the join below see the same values.
        scores_df = materialize_as_parquet(
            head_df.select(
                monotonically_increasing_id().alias("row"), "doc_id", "head.*"
            ),
            "head-scores",
        )
        rare_words_df = scores_df.select("row", explode("rare").alias("word")).join(
            self.vocabulary, "word"
        )
        rare_totals_df = rare_words_df.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        n_tokens = col("n_tokens")
        score = log_counts + col("log_classes")
        log_base_total = float(
            np.log10(self.class_tokens.sum() + self.class_types.sum() + 1)
        )
        return scores_df.join(rare_totals_df, "row", "left").select(
            "doc_id",
            n_tokens,
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - n_tokens * log_base_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _collect_head_vocabulary(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Collect up to ``max_words`` of the most frequent words and their counts. A count histogram avoids a full sort."""
    short_words_df = vocabulary.filter(octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    histogram = (
        short_words_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words + 1)
        .toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    head = short_words_df.filter(
        col("n") > int(excluded_counts.max(initial=0))
    ).toArrow()
    head = head.sort_by([("n", "descending"), ("word", "ascending")])
    return head["word"].cast(pa.string()).combine_chunks(), head["n"].to_numpy()


def _build_tail_vocabulary(
    vocabulary: DataFrame, mapper: UnitMapper, n_classes: int
) -> tuple[DataFrame | None, int]:
    """Return each frequent non-head ``word`` with its ``unit`` and initial class as ``value``, plus the row count."""
    is_long = octet_length("word") > _MAX_HEAD_WORD_BYTES
    is_non_head = is_long | (
        col("n") < int(mapper.counts.min(initial=np.iinfo(np.int64).max))
    )
    frequent_df = vocabulary.filter(is_non_head & (col("n") >= _LEAST_COUNT_TO_CLUSTER))
    if frequent_df.isEmpty():
        return None, 0
    ranked_df, n_words = with_global_rank(frequent_df, is_long, desc("n"), "word")
    unit_id = col("rank") + len(mapper)
    initial_class = (col("rank") + mapper.n_single) % (n_classes - 1) + 1
    return (
        ranked_df.select(
            "word",
            unit_id.cast("int").alias("unit"),
            initial_class.cast("int").alias("value"),
        ),
        n_words,
    )


def _assign_tail_classes(
    tail: DataFrame, classes: np.ndarray, overflow_classes_df: DataFrame | None
) -> DataFrame:
    """Return each tail ``word`` with its class as ``value``, from ``classes`` or else ``overflow_classes_df``."""
    get_classes = shared(tail.sparkSession, pa.array(classes, pa.int32()))

    def lookup_classes(unit_ids: pa.Array) -> pa.Array:
        return get_classes().take(unit_ids)

    word_classes_df = tail.filter(col("unit") < len(classes)).select(
        "word", arrow_udf(lookup_classes, "int")("unit").alias("value")
    )
    if overflow_classes_df:
        word_classes_df = word_classes_df.unionByName(
            tail.select("word", "unit").join(overflow_classes_df, "unit").drop("unit")
        )
    return materialize_as_parquet(word_classes_df, "tail-classes")


def _find_tail_occurrences(
    texts_df: DataFrame, mapper: UnitMapper, tail: DataFrame | None
) -> DataFrame | None:
    """Return the distinct pairs of a text hash (``key``) and a tail ``word`` that occurs in that text."""
    if not tail:
        return None
    get_mapper = shared(texts_df.sparkSession, mapper)

    def extract_non_head_words(texts: pa.StringArray) -> list:
        words = Words.split(texts)
        is_non_head = get_mapper().index.places(words.values) < 0
        return [
            to_list_array(
                words.values.filter(is_non_head),
                lengths_to_offsets(is_non_head)[words.bounds],
            )
        ]

    word_lists_df = texts_df.select(
        xxhash64("text").alias("key"),
        apply_text_udf(extract_non_head_words, "words array<string>").alias("beyond"),
    )
    words_df = word_lists_df.select("key", explode("beyond.words").alias("word"))
    occurrences_df = words_df.join(
        _with_join_hint(tail.select("word"), array("word")), "word", "semi"
    )
    return materialize_as_parquet(occurrences_df, "tail-mentions").distinct()


def _with_tail_values(
    texts_df: DataFrame, occurrences_df: DataFrame | None, tail: DataFrame | None
) -> DataFrame:
    """Add a ``tail`` column listing each tail ``word`` in the text with its ``value``.

    Hash collisions between texts are harmless: they only add entries that are never looked up.
    """
    if not tail:
        return texts_df.withColumn(
            "tail", lit(None).cast("array<struct<word: string, value: int>>")
        )
    tail_lists_df = (
        occurrences_df.join(tail, "word")
        .groupBy("key")
        .agg(collect_list(struct("word", "value")).alias("tail"))
    )
    # Materialize the lists first so that Spark can apply skew join handling to heavily duplicated texts.
    tail_lists_df = _with_join_hint(
        materialize_as_parquet(tail_lists_df, "tail-words"), col("tail.word")
    )
    return (
        texts_df.withColumn("key", xxhash64("text"))
        .join(tail_lists_df, "key", "left")
        .drop("key")
    )


def _with_join_hint(df: DataFrame, words: Column) -> DataFrame:
    """Add a broadcast or shuffle join hint based on the size of the ``words`` arrays, at eight bytes per value."""
    n_bytes = octet_length(concat_ws("", words)) + _BYTES_AROUND_WORD * F.size(words)
    return broadcast_if_small(
        df, (df.agg(F.sum(n_bytes)).first()[0] or 0) // (8 * len(df.columns))
    )


def _coalesce_tail_values(
    values: np.ndarray, words: Words, ranks: np.ndarray, tail_lists: pa.ListArray
) -> np.ndarray:
    """Return each word's tail value, as listed by :func:`_with_tail_values`, falling back to ``values``."""
    tail_words, tail_values = tail_lists.flatten().flatten()
    if not len(tail_words):
        return values
    non_head_indices = np.flatnonzero(ranks < 0)
    values = values.copy()
    tail_indices = (
        pc.index_in(
            words.values.take(non_head_indices), value_set=tail_words.cast(pa.string())
        )
        .fill_null(-1)
        .to_numpy()
    )
    values[non_head_indices[tail_indices >= 0]] = tail_values.to_numpy()[
        tail_indices[tail_indices >= 0]
    ]
    return values


def _count_successors(
    texts_df: DataFrame, mapper: UnitMapper, n_tail: int
) -> DataFrame:
    get_mapper = shared(texts_df.sparkSession, mapper)
    packer = UnitPacker(len(mapper) + n_tail)

    def count_bigrams(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.split(chunk["text"])
        ranks = get_mapper().index.places(words.values)
        unit_ids = np.insert(
            _coalesce_tail_values(
                get_mapper().of(words, ranks), words, ranks, chunk["tail"]
            ),
            words.bounds,
            0,
        )
        return count_distinct_pairs(*packer.pack(unit_ids[:-1], unit_ids[1:]))

    return texts_df.mapInArrow(
        lambda batches: aggregate_pair_counts(
            map(count_bigrams, iter_text_slices(batches))
        ),
        PAIR_SCHEMA,
    )


def _count_ngrams(
    texts_df: DataFrame, mapper: UnitMapper, classes: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    get_mapper = shared(texts_df.sparkSession, mapper)
    size = int(np.prod(shape))

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for chunk in iter_text_slices(batches):
            words = Words.split(chunk["text"])
            ranks = get_mapper().index.places(words.values)
            word_classes = _coalesce_tail_values(
                classes[get_mapper().of(words, ranks)], words, ranks, chunk["tail"]
            )
            totals += np.bincount(
                _compute_ngram_indices(word_classes, words.bounds, shape),
                minlength=size,
            )
        yield pa.record_batch({"code": np.flatnonzero(totals), "n": totals[totals > 0]})

    sparse_counts = (
        texts_df.mapInArrow(count_partition_ngrams, "code long, n long")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    ngram_counts = np.zeros(size, np.int64)
    ngram_counts[sparse_counts["code"].to_numpy()] = sparse_counts["n"].to_numpy()
    return ngram_counts.reshape(shape)


def _compute_ngram_indices(
    word_classes: np.ndarray, offsets: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the flat class n-gram index of each token, including end tokens. Texts are left-padded with class 0."""
    token_classes = np.insert(word_classes.astype(np.int32), offsets[1:], 0)
    ngram_indices = token_classes.copy()
    within_text = True
    for lag in range(1, len(shape)):
        lagged_classes = np.roll(token_classes, lag)
        within_text = within_text & (lagged_classes != 0)
        ngram_indices += lagged_classes * within_text * int(np.prod(shape[-lag:]))
    return ngram_indices


def _interpolate_probabilities(ngram_counts: np.ndarray) -> np.ndarray:
    """Return the interpolated probability of each n-gram's last class, given the preceding classes."""
    lower_order_probs = (
        _interpolate_probabilities(ngram_counts.sum(axis=0))
        if ngram_counts.ndim > 1
        else 1 / len(ngram_counts)
    )
    backoff_weight = _BACKOFF_STRENGTH * np.maximum(
        (ngram_counts > 0).sum(axis=-1, keepdims=True), 1
    )
    return (ngram_counts + backoff_weight * lower_order_probs) / (
        ngram_counts.sum(axis=-1, keepdims=True) + backoff_weight
    )


def _score_head(
    texts: pa.StringArray,
    tail_lists: pa.ListArray,
    mapper: UnitMapper,
    classes: np.ndarray,
    log_weights: np.ndarray,
    n_end_tokens: int,
) -> tuple:
    """Return each text's partial score, which omits the counts of non-head words, along with those words."""
    words = Words.split(texts)
    ranks = mapper.index.places(words.values)
    ngram_indices = _compute_ngram_indices(
        _coalesce_tail_values(
            classes[mapper.of(words, ranks)], words, ranks, tail_lists
        ),
        words.bounds,
        log_weights.shape,
    )
    n_tokens = words.counts + 1
    n_rare = words.sum_per_text(ranks < 0).astype(np.int64)
    log_counts = words.sum_per_text(
        np.log10(np.append(mapper.counts, 0) + 1)[ranks]
    ) + np.log10(n_end_tokens + 1)
    log_classes = np.bincount(
        offsets_to_parent_indices(lengths_to_offsets(n_tokens)),
        log_weights.ravel()[ngram_indices],
    )
    rare_words = to_list_array(
        words.values.filter(ranks < 0), lengths_to_offsets(n_rare)
    )
    return (
        n_tokens,
        words.counts - n_rare + (n_end_tokens > 0),
        log_counts,
        log_classes,
        rare_words,
    )
