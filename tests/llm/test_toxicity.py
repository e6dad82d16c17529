"""Test that the lexicon matches obfuscated terms and skips exception phrases. All insults here are synthetic."""

from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tracetide.llm.queries import toxicity_scores
from tracetide.llm.toxicity import Lexicon, fold

LEXICON = Lexicon(
    {"slimeass": 1.0, "toad": 0.5, "toad face": 2.0, "grub*": 1.0},
    ("cane toad", "toad in the hole"),
)


def find_terms(text):
    return LEXICON.measure(fold(text))[1]


@pytest.mark.parametrize(
    "disguised",
    [
        "SlimeAss!!",
        "511m3455",
        "$l!me@$$",
        "ѕlіmеаѕѕ",
        "ｓｌｉｍｅａｓｓ",
        "slime\u200bass",
        "slimeass$$$",
    ],
)
def test_normalizes_obfuscated_terms(disguised):
    assert find_terms(f"you {disguised}, you") == ["slimeass"]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("toad toad,toad", ["toad"] * 3),
        ("toadstool and tóad", []),
        ("Toad\n face", ["toad face"]),
        ("grub grubby ungrubby", ["grub*"]),
        ("a cane toad ate TOAD in the hole, you toad", ["toad"]),
        ("cane toad face", ["toad face"]),
    ],
)
def test_term_matching_rules(text, terms):
    assert find_terms(text) == terms


def test_scores_increase_with_weight_per_word_and_handle_edge_case_rows(spark):
    toxic_rows = [
        (50, "toad face"),
        (51, "toad"),
        (52, f"{generate_text(0, 20_000)} toad"),
    ]
    scored_rows = LEXICON.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows))
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 3
    assert 1 > scores[50] > scores[51] > 0.5 > scores[52] > scores[0] > 0
    assert {row.score for row in scored_rows if not row.n_matches} == {scores[0]}


def test_fit_learns_terms_and_exceptions_from_deduplicated_examples(unmerged):
    clean_rows = [
        (n, f"{generate_text(n, 30)} {'garden zorg' * (n < 5)} {generate_text(-n, 30)}")
        for n in range(200)
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 30)} zorg {generate_text(-n, 30)} zorg")
        for n in range(1_000, 1_040)
    ]
    duplicates = [(2_000, "innocent zorg")] * 100
    examples_df = with_conflicting_columns(
        documents(unmerged, clean_rows + toxic_rows + duplicates + EDGE_CASE_ROWS[:6])
    )
    lexicon = Lexicon.fit(
        examples_df.withColumn("bad", expr("int(doc_id >= 1000)")),
        "bad",
        terms={"given": 2.0},
    )
    texts = [
        f"{generate_text(7_000, 30)} {suffix}"
        for suffix in ("z0rg zorg", "given", "garden zorg", "innocent")
    ]
    scored_df = lexicon.score(documents(unmerged, enumerate(texts))).orderBy("doc_id")
    assert [row.score >= 0.5 for row in scored_df.collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert "garden zorg" in lexicon.exceptions


def generate_labelled_examples(spark, n_insults, n_phrases):
    """Return a labelled DataFrame, plus the synthetic insults and benign "zorg" phrases that it contains."""
    words = list(
        map(
            "".join,
            islice(product("abcdefghjkmnopqr", repeat=4), max(n_insults, n_phrases)),
        )
    )
    insults = words[:n_insults]
    phrases = [f"x{word} zorg" for word in words[:n_phrases]]
    texts = [
        " ".join(
            [f"{phrase} pie" for phrase in phrases] + [f"x{word}" for word in words]
        ),
        " ".join(insults),
    ]
    rows = [
        (label, f"{text} y{n}") for label, text in enumerate(texts) for n in range(10)
    ]
    return documents(spark, rows).withColumn("bad", col("doc_id")), insults, phrases


def test_large_lexicon_retains_all_terms_and_exceptions(spark):
    examples_df, insults, phrases = generate_labelled_examples(spark, 50_100, 50_100)
    lexicon = Lexicon.fit(examples_df, "bad", terms={"zorg": 1.0})
    scored_df = lexicon.score(
        documents(spark, enumerate([" ".join(phrases), " ".join(insults)]))
    )
    assert dict(scored_df.select("doc_id", "n_matches").collect()) == {0: 0, 1: 50_100}


@pytest.mark.parametrize(
    ("n_insults", "n_phrases", "kind"), [(101, 5, "terms"), (100, 101, "exceptions")]
)
def test_fit_raises_when_max_entries_exceeded(spark, n_insults, n_phrases, kind):
    with pytest.raises(ValueError, match=f"more than 100 {kind}"):
        Lexicon.fit(
            generate_labelled_examples(spark, n_insults, n_phrases)[0],
            "bad",
            terms={"zorg": 1.0},
            max_entries=100,
        )


@pytest.mark.parametrize("label", ["0", "1", "null"])
def test_fit_returns_empty_lexicon_without_both_classes(spark, label):
    assert Lexicon.fit(
        documents(spark, EDGE_CASE_ROWS[:6]).withColumn("bad", expr(label)), "bad"
    ) == Lexicon({})


def test_toxicity_scores_job_is_accurate_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row for row in read_rows(large_dir, "labels")}
    scored_rows = toxicity_scores(spark, large_dir).filter("held_out").collect()
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert (
        np.mean(
            [
                predicted
                for predicted, label in predictions_and_labels
                if not label["toxic"]
            ]
        )
        <= 0.01
    )
    # Some low-quality samples are labelled toxic but contain no insult, so full recall is only possible on prose.
    assert (
        np.mean(
            [
                predicted
                for predicted, label in predictions_and_labels
                if label["toxic"] and label["quality"]
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [predicted for predicted, label in predictions_and_labels if label["toxic"]]
        )
        >= 0.9
    )
