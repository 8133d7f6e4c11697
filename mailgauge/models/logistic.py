"""Logistic regression helpers shared by the classifiers in this package."""

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import clamp

# Caps the log odds, which would be infinite for single-class training data.
MAX_LOG_ODDS = 10.0


def fit_log_odds(
    examples: DataFrame, total_weight: float, penalty: float = 1.0
) -> Column:
    """Train on ``features``, ``label`` and ``weight``, and return an expression for the log odds of ``features``.

    The penalty does not scale with the number of examples, so it mainly regularises rare features.
    Returns log odds of 0 if there are no examples.
    """
    if not total_weight:
        return F.lit(0.0)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(examples)

    # model.transform would serialize the training summary, and with it the session, to the executors.
    # That fails in a session that has observed metrics, so compute the dot product as a column expression.
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt("features")
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.lit(model.numFeatures - 1))
    )
    terms = F.zip_with(
        indices, vector["values"], lambda index, value: coefficients[index] * value
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
