"""Fit small linear models and return their predictions as native column expressions.

Both models use L2 regularisation equivalent to one extra uninformative example. This limits overfitting
on a short history and becomes negligible on a long one.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.plans.lineage import materialize


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a model with `fit_log_odds` and return its predicted probability."""
    return 1 / (1 + F.exp(-fit_log_odds(examples, feature_cols, label)))


def fit_log_odds(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression on the boolean `label` and return its predicted log odds.

    Falls back to the log odds of the smoothed base rate unless both classes are present.
    """
    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    training = materialize(
        examples.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    n_examples, n_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if n_positives in (0, n_examples):
        return F.log(F.lit((n_positives + 1) / (n_examples - n_positives + 1)))
    model = LogisticRegression(regParam=1 / n_examples, maxIter=25, tol=1e-4).fit(
        training
    )
    return _linear_predictor(feature_cols, model.coefficients, model.intercept)


def fit_ridge_regression(
    examples: DataFrame, feature_cols: Sequence[str], target: Column
) -> Column:
    """Predict `target` by ridge regression with no intercept, aggregating the normal equations in one pass."""
    products = [
        F.sum(F.col(name) * other)
        for name in feature_cols
        for other in [*map(F.col, feature_cols), target]
    ]
    n_examples, *sums = examples.agg(F.count("*"), *products).first()
    if not n_examples:
        return F.lit(0.0)
    gram, moments = np.hsplit(np.reshape(sums, (len(feature_cols), -1)), [-1])
    coefficients, *_ = np.linalg.lstsq(
        gram + np.diag(gram.diagonal()) / n_examples, moments[:, 0], rcond=None
    )
    return _linear_predictor(feature_cols, coefficients, 0.0)


def _linear_predictor(
    feature_cols: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    """Build the linear predictor, rounding coefficients to six decimals to remove summation-order noise."""
    terms = [
        F.col(name) * round(float(value), 6)
        for name, value in zip(feature_cols, coefficients, strict=True)
    ]
    return sum(terms, F.lit(round(intercept, 6)))
