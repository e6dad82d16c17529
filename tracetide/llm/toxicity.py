"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    left,
    lit,
    sqrt,
    when,
)

from tracetide.llm.batches import apply_text_udf, shared, with_struct_fields
from tracetide.llm.model_files import read_model, write_model
from tracetide.llm.words import count_words
from tracetide.sources.workspace import materialize_as_parquet

# Maps each Latin letter to its look-alike digits and lowercase Cyrillic and Greek letters.
# Since 1 can stand for either i or l, both letters are normalized to i.
_HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "һн",
    "i": "1lıіӏι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
_SYMBOL_LETTERS = str.maketrans("@$!", "asi")
# Matches symbols used as letters rather than punctuation. A trailing $$$ or a leading @ is not a substitution.
_SYMBOLS_AS_LETTERS = re.compile(
    r"""! (?<=\w!) (?=\w)
      | @ (?: (?<=\w@) (?=\w) | \$\$?(?!\$) )
      | \$ (?<!\$\$) \$? (?!\$)""",
    re.VERBOSE,
)
# Smoothing constant added to each text's word count, so that a single match cannot dominate a short text.
_LENGTH_PRIOR = 50
# Training priors: the fraction of words that indicate toxicity, and the fraction of texts with them that are toxic.
_MARKER_SHARE, _MARKER_PURITY = 0.002, 0.95
_MIN_WEIGHT = 0.1
_STEM_LENGTHS = range(4, 9)
_MIN_EXCEPTION_TEXTS = 3


class _FoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        category = unicodedata.category(char)
        fallback = "" if category == "Cf" else char if category[0] in "LMN" else " "
        self[code] = next(
            (
                letter
                for letter, homoglyphs in _HOMOGLYPHS.items()
                if char in homoglyphs
            ),
            fallback,
        )
        return self[code]


_FOLDING_TABLE = _FoldingTable()


def fold(text: str) -> str:
    """Normalize text to single-space-separated words, mapping obfuscated spellings to one canonical form.

    Handles case, compatibility forms, invisible characters, homoglyphs, and digits or symbols used as letters.
    Accents are preserved because they distinguish words.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    if "@" in text or "$" in text or "!" in text:
        text = _SYMBOLS_AS_LETTERS.sub(
            lambda match: match[0].translate(_SYMBOL_LETTERS), text
        )
    return " ".join(text.translate(_FOLDING_TABLE).split())


class Match(NamedTuple):
    """A matched lexicon entry and its span in the normalized text."""

    start: int
    stop: int
    is_exception: bool
    weight: float
    term: str


@dataclass
class Lexicon:
    """Words and phrases with their ``weights``, plus ``exceptions``: phrases inside which matches are ignored.

    Both are normalized with :func:`fold` and match whole words only. A term ending in ``*`` is a stem and matches
    any longer word with that prefix. If several terms start at the same word, the highest-weighted one is used. A
    text's density is its total match weight per word, and its score is ``sigmoid(intercept + slope * sqrt(density))``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    intercept: float = -4.0
    slope: float = 60.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str,
        *,
        terms: Mapping[str, float] | None = None,
        exceptions: Iterable[str] = (),
        max_entries: int | None = None,
    ) -> "Lexicon":
        """Learn words, stems, exceptions and the score calibration from deduplicated texts labelled 0 or 1.

        Supplied ``terms`` and ``exceptions`` are included as is. Nothing is learned unless both labels are present.
        Every entry that passes the thresholds is kept and held in memory on each worker. Set ``max_entries`` to
        raise a ``ValueError`` when the number of learned terms, or of learned exceptions, exceeds that limit.
        """
        base_lexicon = cls(dict(terms or {}), tuple(exceptions))
        label_value = col(label).cast("double")
        text = apply_text_udf(
            lambda texts: [list(map(fold, texts.to_pylist()))], "text string"
        ).text
        labelled = (
            examples.filter(label_value.isin(0, 1))
            .select(label_value.cast("int"), text)
            .toDF("toxic", "text")
        )
        normalized_df = materialize_as_parquet(labelled.distinct(), "toxicity-examples")
        term_weights = _compute_term_weights(normalized_df, max_entries)
        if not term_weights:
            return base_lexicon

        def with_weights(column: str) -> Lexicon:
            learned_weights = {
                row.word: row[column]
                for row in term_weights
                if row[column] >= _MIN_WEIGHT
            }
            return replace(base_lexicon, weights=learned_weights | base_lexicon.weights)

        base_lexicon.exceptions += _find_exception_phrases(
            normalized_df, with_weights("weight"), max_entries
        )
        intercept, slope = _calibrate(
            normalized_df,
            [with_weights("without_clean"), with_weights("without_toxic")],
        )
        return replace(with_weights("weight"), intercept=intercept, slope=slope)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Load a lexicon written by :meth:`save`."""
        saved = read_model(spark, path, cls)
        return cls(**saved | {"exceptions": tuple(saved["exceptions"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon to a new directory as JSON, so terms and exceptions can be edited by hand."""
        write_model(spark, path, type(self), asdict(self))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the columns ``score`` (0 to 1), ``n_matches`` and ``terms`` (the distinct matched terms, sorted).

        Texts with no matches, including empty texts, get the minimum score.
        """
        get_lexicon = shared(documents.sparkSession, replace(self))

        def score_batch(texts: pa.StringArray) -> tuple:
            lexicon = get_lexicon()
            densities, terms = zip(
                *[lexicon.measure(fold(text)) for text in texts.to_pylist()]
            )
            scores = _sigmoid(lexicon.intercept + lexicon.slope * np.sqrt(densities))
            return (
                scores,
                list(map(len, terms)),
                [sorted(set(matched_terms)) for matched_terms in terms],
            )

        return with_struct_fields(
            documents,
            apply_text_udf(
                score_batch, "score double, n_matches long, terms array<string>"
            ),
        )

    def measure(self, normalized_text: str) -> tuple[float, list[str]]:
        """Return the density of a normalized text and the term of each match."""
        matches = self.matches(normalized_text)
        total_weight = max(sum(match.weight for match in matches), 0)
        return total_weight / (normalized_text.count(" ") + 1 + _LENGTH_PRIOR), [
            match.term for match in matches
        ]

    def matches(self, normalized_text: str) -> list[Match]:
        """Return the highest-weighted match at each position, in order, excluding matches inside an exception."""
        padded, candidates = f" {normalized_text} ", []
        for end_index, (length, is_exception, weight, term) in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            if padded[end_index] == " " or padded[end_index + 1] != " ":
                candidates.append(
                    Match(
                        end_index + 1 - length,
                        padded.index(" ", end_index) - 1,
                        is_exception,
                        weight,
                        term,
                    )
                )
        best_by_start, exception_stop = {}, 0
        for match in sorted(
            candidates,
            key=lambda match: (match.start, not match.is_exception, match.weight),
        ):
            if match.is_exception:
                exception_stop = max(exception_stop, match.stop)
            elif match.stop > exception_stop:
                best_by_start[match.start] = match
        return list(best_by_start.values())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for is_exception, entries in (
            (False, self.weights),
            (True, dict.fromkeys(self.exceptions, 0.0)),
        ):
            for term, weight in entries.items():
                pattern = f" {fold(term)}" if term.endswith("*") else f" {fold(term)} "
                if pattern.strip():
                    automaton.add_word(
                        pattern, (len(pattern), is_exception, weight, term)
                    )
        automaton.make_automaton()
        return automaton


def _collect_with_limit(entries: DataFrame, max_entries: int | None, kind: str) -> list:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``max_entries``."""
    if max_entries is None:
        return entries.collect()
    rows = entries.take(max_entries + 1)
    if len(rows) > max_entries:
        raise ValueError(
            f"the examples give more than {max_entries} {kind}; raise max_entries or leave it out"
        )
    return rows


def _compute_term_weights(normalized_df: DataFrame, max_entries: int | None) -> list:
    """Return candidate words and stems with their ``weight`` and their leave-one-out weight for each label."""
    counts = count_words(normalized_df, col("toxic"), once_per_text=True)
    label_sums = [
        F.sum(col("n") * (col("label") == value).cast("int")) for value in (0, 1)
    ]
    words = materialize_as_parquet(
        counts.groupBy("word").agg(*label_sums).toDF("word", "n_clean", "n_toxic"),
        "toxicity-words",
    )
    n_clean = col("n_clean")
    n_toxic = col("n_toxic")
    total_clean, total_toxic = words.agg(F.sum(n_clean), F.sum(n_toxic)).first()
    if not (total_clean and total_toxic):
        return []
    base_rate = total_toxic / (total_clean + total_toxic)
    prefixes = [
        when(F.length("word") > length, left("word", lit(length)))
        for length in _STEM_LENGTHS
    ]
    stemmed = words.withColumn("stem", explode(array(*prefixes))).filter(
        col("stem").isNotNull()
    )
    # A stem dominated by a single word would only add false positives.
    is_varied = (2 * F.max(n_toxic) <= F.sum(n_toxic)).alias("is_varied")
    stem_counts = stemmed.groupBy(concat("stem", lit("*"))).agg(
        F.sum(n_clean), F.sum(n_toxic), is_varied
    )
    stems = stem_counts.filter("is_varied").drop("is_varied")
    weighted_terms = (
        words.union(stems)
        .filter(n_toxic > 0)
        .select(
            "word",
            _toxicity_weight(n_toxic, n_clean, base_rate).alias("weight"),
            _toxicity_weight(n_toxic, greatest(n_clean - 1, lit(0)), base_rate).alias(
                "without_clean"
            ),
            _toxicity_weight(n_toxic - 1, n_clean, base_rate).alias("without_toxic"),
        )
    )
    candidates = weighted_terms.filter(col("without_clean") >= _MIN_WEIGHT)
    return sorted(
        _collect_with_limit(candidates, max_entries, "terms"),
        key=lambda row: (-row.weight, row.word),
    )


def _toxicity_weight(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the probability that a word indicates toxicity, times its excess toxic rate over ``base_rate``."""
    marker_toxic_rate = base_rate + (1 - base_rate) * _MARKER_PURITY
    log_likelihood_ratio = n_toxic * np.log(
        marker_toxic_rate / base_rate
    ) + n_clean * np.log((1 - marker_toxic_rate) / (1 - base_rate))
    excess_rate = (n_toxic / greatest(n_toxic + n_clean, lit(1)) - base_rate) / (
        1 - base_rate
    )
    return excess_rate / (1 + exp(-log_likelihood_ratio) / _MARKER_SHARE)


def _find_exception_phrases(
    normalized_df: DataFrame, lexicon: Lexicon, max_entries: int | None
) -> tuple[str, ...]:
    """Find phrases of a term plus an adjacent word that occur in several clean texts and almost no toxic ones."""
    get_lexicon = shared(normalized_df.sparkSession, lexicon)

    def extract_context_phrases(text: str) -> list[str]:
        phrases = set()
        for start, stop, *_ in get_lexicon().matches(text):
            if start:
                phrases.add(text[text.rfind(" ", 0, start - 1) + 1 : stop])
            if stop < len(text):
                next_space = text.find(" ", stop + 1)
                phrases.add(text[start : next_space if next_space > 0 else None])
        return list(phrases)

    phrases_col = apply_text_udf(
        lambda texts: [list(map(extract_context_phrases, texts.to_pylist()))],
        "phrases array<string>",
    )
    phrases = with_struct_fields(normalized_df, phrases_col).select(
        "toxic", explode("phrases").alias("phrase")
    )
    counts = phrases.groupBy("phrase").agg(
        count("*").alias("n"), avg("toxic").alias("toxic_share")
    )
    benign_phrases = counts.filter(
        (col("n") >= _MIN_EXCEPTION_TEXTS) & (col("toxic_share") <= 1 - _MARKER_PURITY)
    )
    rows = _collect_with_limit(
        benign_phrases.select("phrase", "n"), max_entries, "exceptions"
    )
    return tuple(
        row.phrase for row in sorted(rows, key=lambda row: (-row.n, row.phrase))
    )


def _calibrate(
    normalized_df: DataFrame, lexicons_by_label: list[Lexicon]
) -> tuple[float, float]:
    """Fit the intercept and slope by logistic regression on a density histogram, with the defaults as a weak prior.

    Densities use leave-one-out weights, so each training text is scored as an unseen text would be.
    """
    get_lexicons = shared(normalized_df.sparkSession, lexicons_by_label)

    def compute_densities(texts: pa.StringArray, labels: pa.Array) -> list:
        return [
            [
                get_lexicons()[label].measure(text)[0]
                for text, label in zip(texts.to_pylist(), labels.to_pylist())
            ]
        ]

    density_df = with_struct_fields(
        normalized_df, apply_text_udf(compute_densities, "density double", col("toxic"))
    )
    sqrt_densities, labels, counts = np.array(
        density_df.groupBy(F.round(sqrt("density"), 3), "toxic").count().collect()
    ).T
    features = np.column_stack([np.ones_like(sqrt_densities), sqrt_densities])
    prior = np.array([Lexicon.intercept, Lexicon.slope])
    precision = np.array([1 / 4, 1 / 60]) ** 2

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + precision @ (coefs - prior) ** 2 / 2
        )

    coefs = prior
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (probs - labels)) + precision * (
            coefs - prior
        )
        step = np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features + np.diag(precision),
            gradient,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
