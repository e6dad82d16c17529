"""Tests for the class-based language model: exact counts, normalization, class recovery and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tests.metering import metered
from tracetide.llm import class_lm, word_classes
from tracetide.llm.class_lm import ClassModel
from tracetide.llm.queries import language_model_scores
from tracetide.llm.word_classes import (
    compute_exchange_gains,
    log_likelihood,
    aggregate_pair_counts,
)
from tracetide.llm.words import WordIndex

GRAMMAR = [
    ["the", "a", "this"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "eats", "sleeps"],
]


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*reference_split_words(text), None]
    )
    for doc_id, text in rows:
        tokens, total = [*reference_split_words(text), None], counts.total() + len(
            counts
        ) + 1
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        yield doc_id, len(tokens), sum(counts[token] > 0 for token in tokens), score


@pytest.mark.parametrize("max_broadcast_words", [0, 30])
def test_counts_are_exact_on_edge_cases_for_any_broadcast_limit(
    unmerged, max_broadcast_words
):
    train_rows = EDGE_CASE_ROWS[::2] + [(50, generate_text(5, 3_000))]
    rows = EDGE_CASE_ROWS
    model = ClassModel.fit(
        with_conflicting_columns(documents(unmerged, train_rows)),
        n_classes=4,
        max_passes=1,
        max_broadcast_words=max_broadcast_words,
    )
    assert len(model.units.words) <= max_broadcast_words
    scored = model.score(with_conflicting_columns(documents(unmerged, rows))).collect()
    assert_rows_equal(
        [row[:4] for row in scored],
        reference_unigram_scores([text for _, text in train_rows], rows),
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_recovers_planted_classes_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choice(words) for words in GRAMMAR * 5) for _ in range(100)]
    model = ClassModel.fit(
        documents(spark, enumerate(texts)), order=2, n_classes=6, n_pools=1
    )
    class_by_word = dict(zip(model.units.words.to_pylist(), model.classes[1:]))
    class_sets = [{class_by_word[word] for word in words} for words in GRAMMAR]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))
    assert np.allclose(model.transitions.sum(axis=-1), 1)

    rows = [*enumerate(class_by_word), (100, "the cat runs"), (101, "runs cat the")]
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert scores[100] > scores[101] + 3
    emission_mass = Counter()
    for doc_id, class_id in enumerate(class_by_word.values()):
        emission_mass[class_id] += (
            10 ** scores[doc_id]
            / model.transitions[0, class_id]
            / model.transitions[class_id, 0]
        )
    for class_id, known_mass in emission_mass.items():
        assert known_mass + 1 / (
            model.class_tokens[class_id] + model.class_types[class_id] + 1
        ) == pytest.approx(1)


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    nouns, verbs = ([f"w{i}ing" for i in range(start, 4_400, 2)] for start in (0, 1))
    texts = [f"the {noun} is {verb} " * 20 for noun, verb in zip(nouns, verbs)]
    model = ClassModel.fit(documents(spark, enumerate(texts)), order=2, n_classes=8)
    test_texts = [
        f"the {a} is {b}" for pair in zip(nouns, verbs) for a, b in (pair, pair[::-1])
    ]
    scores = np.array(
        [
            row.score
            for row in sorted(
                model.score(documents(spark, enumerate(test_texts))).collect()
            )
        ]
    )
    assert (scores[::2] > scores[1::2] + 3).all()


@pytest.mark.parametrize("max_broadcast_words", [0, 5])
def test_frequent_tail_words_are_clustered_like_head_words(
    unmerged, monkeypatch, tmp_path, max_broadcast_words
):
    if not max_broadcast_words:
        monkeypatch.setattr(class_lm, "broadcast_if_small", lambda rows, n_rows: rows)
    rng = random.Random(0)
    grammar = [*GRAMMAR, ["very very", "far"] * 3 + ["o" * 70]]
    texts = [
        " ".join(rng.choice(words) for words in grammar * 3) + f" rare{n}"
        for n in range(60)
    ]
    train_df, test_df = (
        documents(unmerged, [*enumerate(texts), *extra_rows])
        for extra_rows in ([(0, texts[0])], EDGE_CASE_ROWS)
    )
    options = {"n_classes": 6, "n_pools": 2, "max_passes": 2}
    baseline = ClassModel.fit(
        train_df.selectExpr(f"replace(text, '{'o' * 70}', 'ooo') AS text"), **options
    )
    ClassModel.fit(train_df, max_broadcast_words=max_broadcast_words, **options).save(
        unmerged, str(tmp_path)
    )
    model = ClassModel.load(unmerged, str(tmp_path))
    expected = baseline.score(
        test_df.selectExpr("doc_id", f"replace(text, '{'o' * 70}', 'ooo') AS text")
    )
    assert_rows_equal(model.score(test_df), expected)
    assert baseline.tail is None
    assert model.units.n_single + model.tail.count() == 13


def test_splitting_tail_between_array_and_table_preserves_classes(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "_CLASSES_PER_WORD", 1)
    rng = random.Random(0)
    docs = documents(
        spark,
        [(n, " ".join(rng.choice(words) for words in GRAMMAR * 5)) for n in range(60)],
    )
    options = {"n_classes": 6, "n_pools": 2, "max_passes": 2}
    baseline = ClassModel.fit(docs, **options)
    split_model = ClassModel.fit(docs, max_broadcast_words=3, **options)
    assert split_model.units.n_single > 0 and split_model.tail.count() > 3
    assert_rows_equal(split_model.score(docs), baseline.score(docs))


def test_passes_do_not_shuffle_bigrams_when_tail_classes_fit_in_array(
    unmerged, tmp_path_factory
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(300)]
    n_shuffled = []
    docs = documents(
        unmerged, [(n, " ".join(rng.choices(words, k=500))) for n in range(40)]
    )
    for n_passes in (0, 2):
        with metered(unmerged, tmp_path_factory.mktemp("passes")) as metrics:
            model = ClassModel.fit(
                docs, n_classes=4, max_passes=n_passes, max_broadcast_words=50
            )
        assert model.tail.count() >= 250
        n_shuffled.append(metrics.n_shuffled)
    assert n_shuffled[1] - n_shuffled[0] < 2_000


@pytest.mark.parametrize("n_units", [2, 4_096, 4_097, 300_000, 2**25 + 1, 2**30])
def test_unit_packer_round_trips_pairs_in_32_bits(n_units):
    pairs = np.random.default_rng(0).integers(
        0, [n_units, 2 * n_units], (1_000, 2), np.int32
    )
    pairs[:2] = (0, 0), (n_units - 1, 2 * n_units - 1)
    packer = word_classes.UnitPacker(n_units)
    keys, codes = packer.pack(*pairs.T)
    assert min(keys.min(), codes.min()) == 0
    assert np.array_equal(packer.unpack(keys, codes), pairs.T)


def test_bigram_counts_above_16_bits_do_not_overflow(spark):
    counts = np.array([1, 65_535, 65_536, 2 * 65_535, 2**33, 7, 8, 9, 10])
    pair_counts = pa.Table.from_batches(
        aggregate_pair_counts([(*np.divmod(np.arange(9), 3), counts)])
    )
    bigram_counts = word_classes.build_bigram_counts(
        spark.createDataFrame(pair_counts), 3, 0
    )
    assert (
        word_classes.count_class_bigrams(bigram_counts, [np.arange(3)], None, 3)
        .ravel()
        .tolist()
        == counts.tolist()
    )


@pytest.mark.parametrize("all_clash", [False, True])
def test_word_index_distinguishes_near_identical_words(monkeypatch, all_clash):
    if all_clash:
        monkeypatch.setattr("tracetide.llm.words._HASH_FACTOR", np.uint64(0))
    words = [
        "x" * length + suffix
        for length in range(20)
        for suffix in ("x", "y", "\0", "é")
    ]
    for vocabulary in (words[::3], words[::-1], words[-3:], []):
        indices = WordIndex(pa.array(vocabulary, pa.string())).places(pa.array(words))
        assert indices.tolist() == [
            vocabulary.index(word) if word in vocabulary else -1 for word in words
        ]


def test_exchange_gains_equal_log_likelihood_delta():
    sequence = np.random.default_rng(0).integers(0, 9, 300)
    pair_counts = np.zeros((9, 9))
    classes = np.arange(9) % 4
    np.add.at(pair_counts, (sequence, np.roll(sequence, -1)), 1)

    def class_bigrams(assignments):
        return np.eye(4)[assignments].T @ pair_counts @ np.eye(4)[assignments]

    for unit in range(9):
        others_one_hot = np.eye(4)[classes] * (np.arange(9) != unit)[:, None]
        context_counts = (
            pair_counts[unit] @ others_one_hot,
            pair_counts[:, unit] @ others_one_hot,
            pair_counts[unit, unit],
        )
        after_move = [
            log_likelihood(
                class_bigrams(np.where(np.arange(9) == unit, target, classes))
            )
            for target in range(4)
        ]
        gains = compute_exchange_gains(
            class_bigrams(classes), classes[unit], *context_counts
        )
        assert gains == pytest.approx(
            np.array(after_move) - log_likelihood(class_bigrams(classes)), abs=1e-8
        )


def test_pair_counts_are_exact_when_memory_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(word_classes, "_PAIRS_IN_MEMORY", 10)
    units, partners = np.random.default_rng(0).integers(0, 12, (2, 600))
    units.sort()
    chunks = zip(np.split(units, 20), np.split(partners, 20), np.ones((20, 30), int))
    rows = [row for batch in aggregate_pair_counts(chunks) for row in batch.to_pylist()]
    assert [row["unit"] for row in rows] == list(range(12))
    actual = {
        (row["unit"], partner): count
        for row in rows
        for partner, count in zip(
            np.frombuffer(row["partners"], np.int32),
            np.frombuffer(row["counts"], np.int64),
        )
    }
    assert actual == Counter(zip(units, partners))


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    rows = [(1, None), (2, "some words")]
    scored = ClassModel.fit(documents(spark, [])).score(documents(spark, rows))
    assert_rows_equal(
        scored.select(scored.columns[:4]), reference_unigram_scores([], rows)
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored = language_model_scores(spark, small_dir).collect()
    assert_rows_equal(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored],
        reference_unigram_scores(train_texts, rows),
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(reference_split_words(text)) + 1 for text in train_texts)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(train_texts)
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )
