"""Model training and evaluation with a temporal split: train on earlier years, evaluate on later ones.

A fitted model is returned as a column expression, so prediction is an ordinary projection.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, sqrt, stddev_pop, struct

from tilth.functions.numbers import sum_columns

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(1970, 1, 1)
# Just enough L2 regularisation to keep the fit well posed when features are constant or collinear.
RIDGE = 1e-4

METRICS: dict[str, Callable[[Column], Column]] = {
    "mean absolute error": lambda error: avg(F.abs(error)),
    "root mean squared error": lambda error: sqrt(avg(error * error)),
    "Brier score": lambda error: avg(error * error),
}


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions, with the held-out error of the model and of a naive baseline."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None


def fit(
    training: DataFrame, features: Sequence[str], label: str, probability: bool = False
) -> Column:
    """Fit a linear regression of ``label``, or a logistic one if ``probability``. Predicts null without training rows.

    Missing features are imputed with their training mean. ``training`` is scanned more than once.
    """
    summary = training.agg(
        avg(label).alias("label_mean"),
        (F.min(label) < F.max(label)).alias("label_varies"),
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in features],
    ).first()
    standardised = {
        name: coalesce((col(name) - summary[name][0]) / summary[name][1], lit(0.0))
        for name in features
        if summary[name][1] and not math.isclose(summary[name][1], 0, abs_tol=1e-9)
    }
    if not (summary["label_varies"] and standardised):
        return lit(summary["label_mean"]).cast("double")
    assembled = VectorAssembler(
        inputCols=list(standardised), outputCol="features"
    ).transform(training.withColumns(standardised))
    family = "binomial" if probability else "gaussian"
    model = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=RIDGE, tol=1e-2
    ).fit(assembled)
    linear_predictor = model.intercept + sum_columns(
        float(weight) * value
        for weight, value in zip(model.coefficients, standardised.values())
    )
    return 1 / (1 + exp(-linear_predictor)) if probability else linear_predictor


def score(
    predictions: DataFrame,
    held_out: DataFrame,
    metric: str,
    actual: str,
    predicted: str,
    baseline: Column,
) -> EvaluationResult:
    """Compute and log the model and baseline errors on the ``held_out`` rows with a non-null ``actual`` value."""
    metric_fn = METRICS[metric]
    error, baseline_error = held_out.agg(
        metric_fn(col(predicted) - col(actual)), metric_fn(baseline - col(actual))
    ).first()
    # Log as a warning so it shows even if logging is unconfigured: predictions should not be used without their error.
    log.warning(
        "%s: %s is %s on held-out rows, against the baseline's %s",
        predicted,
        metric,
        error,
        baseline_error,
    )
    return EvaluationResult(predictions, metric, error, baseline_error)
