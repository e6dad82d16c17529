"""Tests for exact detection and removal of benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    reference_split_words,
)
from tracetide.llm import decontamination
from tracetide.llm.decontamination import (
    WindowSet,
    drop_contaminated,
    find_contamination,
)
from tracetide.llm.words import ALPHANUMERIC, Words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda mu"
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (2, "Two words"),
    (3, "?!"),
    (4, None),
    (None, "no id"),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    (20, "Before: ALPHA, beta_gamma\ndelta épsilon zeta eta theta iota kappa! After."),
    (21, "alpha beta gamma delta épsilon zeta eta theta iota"),
    (22, "kappa lambda mu; two"),
    (23, f"words {PASSAGE} and two words, two words"),
    (24, PASSAGE.replace("é", "É")),
]


def brute_force_contamination(text):
    words = reference_split_words(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = reference_split_words(item_text, WORD_PATTERN)
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.fixture
def benchmark(unmerged):
    return unmerged.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 100])
def test_hits_match_brute_force_for_any_broadcast_limit(
    unmerged, benchmark, max_broadcast_bytes
):
    hits_df = find_contamination(
        with_conflicting_columns(documents(unmerged, DOCUMENT_ROWS)),
        benchmark,
        10,
        max_broadcast_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENT_ROWS
    ]
    assert_rows_equal(
        hits_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda numbers, starts, length: np.zeros(len(starts)),
    )
    windows = WindowSet(pa.table({"item_id": ["1", "2"], "text": ["a b c", "c a"]}), 2)
    is_hit, item_ids = windows.find(
        Words.split(pa.array(["c b a", "a c a"]), ALPHANUMERIC)
    )
    assert (is_hit.tolist(), item_ids) == (
        [False, False, False, False, True, True],
        [set(), {"2"}],
    )


def test_drop_contaminated_keeps_exactly_the_clean_rows(unmerged, benchmark):
    clean_rows = [
        row for row in DOCUMENT_ROWS if not brute_force_contamination(row[1])[1]
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(unmerged, DOCUMENT_ROWS)), benchmark
    )
    assert clean_df.columns[5:] == list(CONFLICTING_COLUMNS)
    assert_rows_equal(
        clean_df, with_conflicting_columns(documents(unmerged, clean_rows))
    )


def test_removes_contaminated_spans_from_retained_documents(unmerged, benchmark):
    rows = [
        (1, f"Début: {PASSAGE}! Kept, and two  words; fin é"),
        (2, PASSAGE),
        (3, None),
    ]
    clean_df = drop_contaminated(
        documents(unmerged, rows), benchmark, max_hit_share=0.9
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text", "n_chars"),
        [(1, "Début: ! Kept, and ; fin é", 26), (3, None, None)],
    )


def test_empty_benchmark_drops_no_rows(unmerged, benchmark):
    assert drop_contaminated(
        documents(unmerged, DOCUMENT_ROWS), benchmark.limit(0)
    ).count() == len(DOCUMENT_ROWS)
