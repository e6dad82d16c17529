"""Test that incrementally updated token counts match a full re-encode of the edited text."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit, overlay, upper
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tracetide.llm.encoding import resolve_tokenizer_path
from tracetide.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [*"  \n\u00a0's7.,é×\u0301😀", "  ", "the", "ing", "ll", "<|endoftext|>"]


def make_token_counter(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def random_edits(rng, text):
    edits = []
    for _ in range(rng.randrange(6)):
        start = rng.randint(0, len(text))
        n_deleted = rng.choice([0, 1, 1, 3, 40, 1_000])
        inserted = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 60])))
        edits.append((start, n_deleted, inserted))
        text = text[:start] + inserted + text[start + n_deleted :]
    return edits, text


@pytest.mark.parametrize(
    ("path", "leaf_bytes"), [(BYTE_BPE, 1), (BYTE_BPE, 16), (WORD_BPE, 4)]
)
def test_two_rounds_of_random_edits_with_persisted_trees(
    spark, tmp_path, path, leaf_bytes
):
    rng = random.Random(leaf_bytes)
    reference_count = make_token_counter(path)
    rows = []
    expected = []
    for doc_id in range(600):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(80)))
        first_edits, intermediate_text = random_edits(rng, text)
        second_edits, final_text = random_edits(rng, intermediate_text)
        rows.append((doc_id, text, first_edits, second_edits))
        expected.append(
            (
                doc_id,
                final_text,
                reference_count(intermediate_text),
                reference_count(final_text),
            )
        )
    df = spark.createDataFrame(
        rows, f"doc_id long, text string, first {EDITS_TYPE}, second {EDITS_TYPE}"
    )
    apply_edits(
        df.coalesce(2), path, col("first"), leaf_bytes=leaf_bytes
    ).write.parquet(str(tmp_path / "saved"))
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    edited_rows = apply_edits(
        saved_df, path, col("second"), col("token_tree"), leaf_bytes
    ).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.text, row.n_tokens_before, row.n_tokens)
            for row in edited_rows
        ],
        expected,
    )
    for row in edited_rows:
        assert row.token_tree.chars[1] == len(row.text)
        for segment_tree in (row.token_tree.chars, row.token_tree.tokens):
            assert all(
                segment_tree[node]
                == segment_tree[2 * node] + segment_tree[2 * node + 1]
                for node in range(1, len(segment_tree) // 2)
            )


def test_reencodes_only_text_near_edit(spark):
    text = generate_text(0, 50_000)
    counted_df = count_tokens(documents(spark, [(1, text)]), BYTE_BPE)
    # Deliberately corrupt the first half. It keeps its original token count only if it is not re-encoded.
    corrupted_df = counted_df.withColumn("text", overlay("text", lit("#" * 100_000), 1))
    tree = col("token_tree").withField(
        "stamp", lit(count_tokens(corrupted_df, BYTE_BPE).first().token_tree.stamp)
    )
    edits = expr("array(struct(200000, 3, ' new words'))")
    (row,) = apply_edits(corrupted_df, BYTE_BPE, edits, tree).collect()
    assert row.n_tokens == make_token_counter(BYTE_BPE)(
        text[:200_000] + " new words" + text[200_003:]
    )
    assert 0 < row.n_reencoded < 300


@pytest.mark.parametrize(("path", "change"), [(BYTE_BPE, upper), (WORD_BPE, col)])
def test_tree_is_invalidated_by_same_length_text_change_or_different_tokenizer(
    spark, path, change
):
    counted_df = count_tokens(documents(spark, [(1, generate_text(0, 500))]), BYTE_BPE)
    changed_df = counted_df.withColumns(
        {"text": change("text"), "stale": col("n_tokens")}
    )
    (row,) = apply_edits(changed_df, path, lit(None), col("token_tree")).collect()
    assert row.n_tokens == make_token_counter(path)(row.text) != row.stale


def test_tree_stamp_matches_edited_text(spark):
    edited_df = apply_edits(
        documents(spark, [(1, "one two")]),
        BYTE_BPE,
        expr("array(struct(0, 3, 'three'))"),
    )
    assert (
        edited_df.first().token_tree.stamp
        == count_tokens(edited_df, BYTE_BPE).first().token_tree.stamp
    )


def test_counts_tokens_in_edge_case_rows(spark):
    counted_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), BYTE_BPE
    )
    reference_count = make_token_counter(BYTE_BPE)
    assert_rows_equal(
        counted_df.select("doc_id", "text", "n_tokens"),
        [(*row, reference_count(row[1])) for row in EDGE_CASE_ROWS],
    )


def test_handles_null_and_out_of_range_edits(spark):
    cases = [
        (None, None, None),
        (None, [(5, 5, "new")], "new"),
        ("kept", [None, (None, 2, "x"), (1, None, None), (1, -4, "")], "kept"),
        ("one two", [(-2, 3, "O"), (99, 1, "!")], "One two!"),
        ("all gone", [(0, 99, None)], ""),
    ]
    df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_TYPE}, wanted string"
    ).coalesce(1)
    reference_count = make_token_counter(BYTE_BPE)
    for row in apply_edits(df, BYTE_BPE, col("edits")).collect():
        assert (row.text, row.n_tokens) == (row.wanted, reference_count(row.wanted))
