"""Base class and shared utilities for the models."""

import warnings
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, cos, radians, sin

from tracetide.functions.numeric import finite
from tracetide.functions.time import DAY
from tracetide.sources.filesystem import FileSystem


class NoHistoryWarning(UserWarning):
    """Issued when there is too little training data and a model falls back to a constant prediction."""


class SavedModel:
    """Base class for models whose learned state is stored entirely in a fitted MLlib pipeline."""

    def __init__(self, *stages: Transformer):
        self.stages = PipelineModel(list(stages))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        with FileSystem(SparkSession.active(), path).replacing(path) as staging_path:
            self.stages.save(staging_path)

    @classmethod
    def load(cls, path: str):
        """Load a saved model from ``path``."""
        return cls(
            *PipelineModel.load(
                FileSystem(SparkSession.active(), path).settled(path)
            ).stages
        )


def build_sql_transformer(**expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds a column for each SQL expression."""
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def fit_ridge(
    examples: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> SQLTransformer:
    """Fit a ridge regression in one pass using the normal equations, and return a stage that adds ``prediction``.

    The model is stored as a SQL expression, which Spark evaluates in generated code without building vectors.
    If there are no examples, the stage predicts 0 and an :class:`NoHistoryWarning` is issued.
    """
    labelled = examples.select(*features, label.alias("label"))
    if labelled.isEmpty():
        warnings.warn(
            "there are no examples to learn from; the regression predicts 0",
            NoHistoryWarning,
            stacklevel=2,
        )
        return build_sql_transformer(prediction="0D")
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family="gaussian", regParam=penalty).fit(
        assembled
    )
    terms = [
        f"{weight!r}D * {name}"
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return build_sql_transformer(
        prediction=" + ".join([f"{model.intercept!r}D", *terms])
    )


def fit_preprocessor(
    examples: DataFrame, input_cols: Sequence[str]
) -> tuple[SQLTransformer, list[str]]:
    """Fit a stage that imputes and clips the input columns, and return it with its output column names.

    Null and non-finite values are replaced with the training mean. Other values are clipped to the training range.
    """
    summary = examples.agg(
        *[
            array(F.min(value), avg(value), F.max(value))
            for value in map(finite, input_cols)
        ]
    )
    expressions = {}
    for name, statistics in zip(input_cols, summary.first()):
        low, mean, high = (f"{value or 0.0!r}D" for value in statistics)
        expressions[f"clean_{name}"] = (
            f"if(abs({name}) < double('inf'), least(greatest({name}, {low}), {high}), {mean})"
        )
    return build_sql_transformer(**expressions), list(expressions)


def time_of_day_features() -> dict[str, Column]:
    """Return the cyclical (sine and cosine) encoding of each tick's time of day."""
    angle = radians(col("time_stamp") % DAY * (360 / DAY))
    return {"day_sine": sin(angle), "day_cosine": cos(angle)}
