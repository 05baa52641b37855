"""Fit MLlib linear models and apply them as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_term(
    estimator: Predictor, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit ``estimator`` on ``features`` and a ``label`` column, and return the linear predictor as a column.

    Coefficients are rounded to nine decimal places. Their low-order bits depend on task completion order,
    which would otherwise make predictions differ between runs.
    """
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df)
    terms = [
        f"{coef:.9f}D * {name}"
        for name, coef in zip(features, model.coefficients.toArray(), strict=True)
    ]
    return F.expr(" + ".join([f"{model.intercept:.9f}D", *terms]))
