"""Interpretable logistic regression baseline for the tree models."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.cleaning import clean_ages, get_usable_rows
from cardrisk.schema import NUMERIC_ATTRIBUTES
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize

# L2 regularization strength: the weight of the sum of squared coefficients added to mean log loss.
DEFAULT_REG_PARAM = 0.005
_TOLERANCE = 1e-9
_REPORT_SCHEMA = "term string, n_txns bigint, odds_ratio double"


def compute_odds_ratios(
    transactions: DataFrame, l2_penalty: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Return the fraud odds ratio per standard deviation of each numeric attribute.

    The ``intercept`` row holds the odds of an average transaction. The result is empty unless both
    classes are present.
    """
    spark = transactions.sparkSession
    numeric_df = clean_ages(
        transactions.select("txn_id", "outcome", *NUMERIC_ATTRIBUTES)
    )
    usable_df = materialize(get_usable_rows(numeric_df))
    stat_exprs = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name)))
        for name in NUMERIC_ATTRIBUTES
    ]
    n_txns, n_fraud, *column_stats = usable_df.agg(
        F.count("*"), F.count_if("outcome"), *stat_exprs
    ).first()
    if not 0 < n_fraud < n_txns:
        return create_literal_df(spark, [], _REPORT_SCHEMA)

    standardized_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(NUMERIC_ATTRIBUTES, column_stats)
    ]
    train_df = usable_df.select(
        F.col("outcome").cast("double").alias("label"),
        F.array(*standardized_cols).alias("values"),
    )
    # MLlib's L2 term is half the sum of squares, so double the penalty.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=_TOLERANCE
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("values")))
    )
    weights = _newton_step(
        train_df, np.append(model.coefficients, model.intercept), l2_penalty
    )
    odds_ratios = zip([*NUMERIC_ATTRIBUTES, "intercept"], np.exp(weights))
    return create_literal_df(
        spark, ((term, n_txns, ratio) for term, ratio in odds_ratios), _REPORT_SCHEMA
    )


def _newton_step(
    train_df: DataFrame, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Refine near-optimal ``weights`` (coefficients, then the intercept) to full precision.

    MLlib stops once the loss no longer decreases, leaving about half the digits correct and the
    rest dependent on partitioning. One Newton step doubles the number of correct digits.
    """
    n_terms = len(weights)
    features_with_bias = F.array_append("values", 1.0)
    margin = sum(
        F.col("x")[index] * float(weight) for index, weight in enumerate(weights)
    )
    p, term_value = F.col("p"), F.col("own")
    derivatives_df = (
        train_df.select("label", features_with_bias.alias("x"))
        .withColumn("p", 1 / (1 + F.exp(-margin)))
        .select("*", F.posexplode("x").alias("term", "own"))
        .groupBy("term")
        .agg(
            F.avg(term_value * (p - F.col("label"))),
            F.array(
                *(
                    F.avg(term_value * p * (1 - p) * F.col("x")[index])
                    for index in range(n_terms)
                )
            ),
        )
    )
    _, gradient, hessian = zip(*sorted(derivatives_df.collect()))
    ridge = np.diag([2 * l2_penalty] * (n_terms - 1) + [0])
    return weights - np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
