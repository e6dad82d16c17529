"""Runnable jobs that apply each operator to a full corpus directory and return per-row results.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``, so that the
model can be evaluated on unseen text. If ``save_dir`` is given, the model is saved to that new directory. Passing
such a directory as ``model_dir`` loads the model and skips training, so the corpus needs no labels.

Where a job can be expressed in SQL, a ``JOB_NAME_SQL`` constant holds the equivalent DuckDB query.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, lower, lpad, sha2, size

from tracetide.llm.batches import Model
from tracetide.llm.class_lm import ClassModel
from tracetide.llm.decontamination import find_contamination
from tracetide.llm.encoding import resolve_tokenizer_path
from tracetide.llm.language import LanguageIdentifier
from tracetide.llm.mixing import DataMixture, assign_cyclic_weights
from tracetide.llm.pivot_search import PivotIndex, quantize
from tracetide.llm.quality import QualityClassifier, with_statistics
from tracetide.llm.simhash import find_near_duplicate_groups
from tracetide.llm.tables import in_fold, read_corpus_table
from tracetide.llm.token_counts import count_tokens
from tracetide.llm.token_store import TokenStore
from tracetide.llm.toxicity import Lexicon
from tracetide.operators.joins import lookup_table, bloom_prefilter
from tracetide.sources.workspace import make_unique_folder_path, materialize_as_parquet

TOKENIZER, END_ID = "word_bpe_49k.json", 2
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    plane_bits: int = 8,
    store_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as compressed bit planes and return a manifest of what can be read back."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = store_dir or make_unique_folder_path(spark, "tokens")
    tokenizer_path = tokenizer_path or resolve_tokenizer_path(TOKENIZER)
    return TokenStore.write(
        documents, output_dir, tokenizer_path, end_id, plane_bits=plane_bits
    ).manifest()


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)),
items AS (SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' '))) AS phrase
    FROM items),
runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT size FROM items) WHERE NOT is_item),
hits AS (SELECT id, item, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (size, phrase)),
found AS (SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS owners FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(owners), 0) AS n_items,
       sha256(coalesce(array_to_string(owners, ','), '')) AS items_sha256, owners IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Report how many words of each document are covered by benchmark n-grams, and which items they match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 3,
    n_classes: int = 32,
    model_dir: str | None = None,
    save_dir: str | None = None,
) -> DataFrame:
    """Score each document with a class-based n-gram model and an add-one smoothed unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)

    def fit() -> ClassModel:
        return ClassModel.fit(
            documents.filter(~held_out), order=order, n_classes=n_classes
        )

    model = _load_or_fit_model(spark, ClassModel, fit, model_dir, save_dir)
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.class_tokens.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    model_dir: str | None = None,
    save_dir: str | None = None,
) -> DataFrame:
    """Score each document's quality using regularised quadratic discriminant analysis."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    features_df = materialize_as_parquet(
        with_statistics(documents).select("doc_id", "statistics"), "statistics"
    )

    def fit() -> QualityClassifier:
        return QualityClassifier.fit(
            _labelled(features_df, data_dir, "quality", held_out), "quality"
        )

    model = _load_or_fit_model(spark, QualityClassifier, fit, model_dir, save_dir)
    return _select_predictions(model.score(features_df), held_out, threshold)


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_margin: float = 0.005,
    model_dir: str | None = None,
    save_dir: str | None = None,
) -> DataFrame:
    """Predict each document's language with a compression-based classifier, flagging low margins as rejected."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)

    def fit() -> LanguageIdentifier:
        return LanguageIdentifier.fit(documents.filter(~held_out))

    predictions = _load_or_fit_model(
        spark, LanguageIdentifier, fit, model_dir, save_dir
    ).identify(documents, min_margin)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan a weighted mixture of the sources and return the number of words sampled from each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = DataMixture(
        assign_cyclic_weights(documents, weights), budget, max_epochs, seed
    )
    plan_df = mixture.plan(documents, keep=["doc_id", "source"])
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the segment tree used to update it incrementally after edits."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        documents, tokenizer_path or resolve_tokenizer_path(TOKENIZER)
    )
    return counts_df.select("doc_id", "n_tokens", "token_tree")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    model_dir: str | None = None,
    save_dir: str | None = None,
) -> DataFrame:
    """Score each document's toxicity using a weighted lexicon learned from the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)

    def fit() -> Lexicon:
        return Lexicon.fit(_labelled(documents, data_dir, "toxic", held_out), "toxic")

    lexicon = _load_or_fit_model(spark, Lexicon, fit, model_dir, save_dir)
    return _select_predictions(lexicon.score(documents), held_out, threshold)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256.0,
    model_dir: str | None = None,
    save_dir: str | None = None,
) -> DataFrame:
    """Run an exact top-k inner product search over all embeddings for each id divisible by ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale)
    index = _load_or_fit_model(
        spark, PivotIndex, lambda: PivotIndex.build(vectors), model_dir, save_dir
    )
    return index.search(vectors.filter(col("vec_id") % query_every == 0), k)


def _load_or_fit_model(
    spark: SparkSession,
    kind: type[Model],
    fit: Callable[[], Model],
    model_dir: str | None,
    save_dir: str | None,
) -> Model:
    """Load the model from ``model_dir`` if set, otherwise fit one. In both cases, save it to ``save_dir`` if set."""
    model = kind.load(spark, model_dir) if model_dir else fit()
    if save_dir:
        model.save(spark, save_dir)
    return model


def _labelled(df: DataFrame, data_dir: str, label: str, held_out: Column) -> DataFrame:
    """Join the training rows to their labels.

    The Bloom filter keeps most unlabelled rows out of the shuffle when the labels are too large to broadcast.
    """
    labels = read_corpus_table(df.sparkSession, data_dir, "labels").filter(
        ~held_out & col(label).isNotNull()
    )
    return bloom_prefilter(df, labels.select("doc_id")).join(
        lookup_table(labels.select("doc_id", label)), "doc_id"
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
