"""Document quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

High-quality documents have similar statistics, while each type of low-quality text deviates differently. One
Gaussian per class, with its own covariance, models this (Friedman, "Regularized discriminant analysis", 1989).
"""

import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from tracetide.llm.arrays import (
    to_list_array,
    flatten_string_array,
    offsets_to_parent_indices,
)
from tracetide.llm.batches import apply_text_udf, with_struct_fields
from tracetide.llm.model_files import read_model, write_model
from tracetide.llm.words import Words

# Character classes whose ratios are used as features. All other bytes map to class 0.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
    "line_breaks": "\n",
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind

STATISTICS = (
    "n_words",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
_SHORT_WORD_BYTES = 3
_VARIANCE_FLOOR = 1e-6


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature vector for each text, ordered as in :data:`STATISTICS` (all zeros if empty).

    To make the features closer to Gaussian, word count and mean word length are log-transformed, and the ratios
    use the arcsine square root transform.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(
            lambda texts: [_compute_text_statistics(texts)], "statistics array<double>"
        ),
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Stores the covariance's inverse Cholesky factor, so scoring is one small matmul."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Binary QDA classifier with one Gaussian for label 0 (``poor``) and one for label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: str,
        *,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> "QualityClassifier":
        """Fit on the ``statistics`` of all rows labelled 0 or 1, using a single aggregation.

        Each class covariance is blended with the pooled covariance by ``pooling``, more strongly for small classes,
        then shrunk towards the pooled diagonal by ``shrinkage``. If either class has no examples, every document
        is scored with the smoothed prior of label 1, which is 0.5 when there are no examples at all.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("pooling and shrinkage must be from 0 to 1")
        moments = _compute_class_moments(train_df, label)
        n_features = len(STATISTICS)
        counts = moments[:, 0, 0]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                *[
                    Gaussian(np.zeros(n_features), np.eye(n_features), log_prior)
                    for log_prior in log_priors
                ]
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        gaussians = []
        for count, mean, class_cov, log_prior in zip(
            counts, means, covariances, log_priors
        ):
            class_weight = (1 - pooling) * count / (count + n_features)
            blended_cov = class_weight * class_cov + (1 - class_weight) * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
                shrinkage * np.diag(pooled_cov) + _VARIANCE_FLOOR
            )
            gaussians.append(
                Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)), log_prior)
            )
        return cls(*gaussians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """The classifier that :meth:`save` wrote. One that was fitted on other statistics is refused."""
        state = read_model(spark, path, cls)
        if tuple(state["statistics"]) != STATISTICS:
            raise ValueError(
                f"{path} was fitted on other statistics: {state['statistics']}"
            )
        class_params = [
            {name: np.array(value) for name, value in state[key].items()}
            for key in ("poor", "good")
        ]
        return cls(*[Gaussian(**params) for params in class_params])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both Gaussians, including their inverse Cholesky factors, to a new directory."""
        write_model(spark, path, type(self), {"statistics": STATISTICS, **asdict(self)})

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each feature vector."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the probability of label 1 as a ``score`` column to the output of :func:`with_statistics`."""

        @arrow_udf("double")
        def probability(statistics: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return features_df.withColumn("score", probability("statistics"))


def _compute_class_moments(train_df: DataFrame, label: str) -> np.ndarray:
    """Return each class's sum of outer products of its feature vectors, with a constant 1 prepended to each vector."""
    terms = ["1e0", *[f"statistics[{index}]" for index in range(len(STATISTICS))]]
    rows, columns = np.triu_indices(len(terms))
    sums = expr(
        f"array({', '.join(f'sum({terms[row]} * {terms[column]})' for row, column in zip(rows, columns))})"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    label_col = col(label).cast("double")
    for label_value, upper_triangle in (
        train_df.filter(label_col.isin(0, 1)).groupBy(label_col).agg(sums).collect()
    ):
        moments[int(label_value), rows, columns] = moments[
            int(label_value), columns, rows
        ] = upper_triangle
    return moments


def _compute_text_statistics(texts: pa.StringArray) -> pa.ListArray:
    data, offsets = flatten_string_array(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(texts) * n_classes,
    )
    char_ratios = (
        class_counts.reshape(-1, n_classes)[:, 1:]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.split(texts)
    lengths = words.ends - words.starts
    word_ids = words.numbered[0]
    n_words = np.maximum(words.counts, 1)
    is_doubled = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    n_short = words.sum_per_text(lengths <= _SHORT_WORD_BYTES)
    n_doubled = words.sum_per_text(is_doubled)
    word_ratios = (
        np.column_stack([n_short, n_doubled, words.n_repeated(1), words.n_repeated(3)])
        / n_words[:, None]
    )

    length_features = np.column_stack(
        [words.counts, words.sum_per_text(lengths) / n_words]
    )
    features = np.hstack(
        [
            np.log1p(length_features),
            np.arcsin(np.sqrt(np.hstack([char_ratios, word_ratios]))),
        ]
    )
    return to_list_array(features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS))
