"""Classification metrics, with fraud as the positive class.

``confusion_counts`` aggregates rows into the columns ``tp``, ``fp``, ``tn`` and ``fn``. The other
expressions are computed from those columns, and ratios are null when their denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_counts(
    prediction_col: str = "prediction", label_col: str = "outcome"
) -> list[Column]:
    """Return confusion matrix counts for two boolean or 0/1 columns, ignoring rows with a null."""
    predicted = F.col(prediction_col).cast("boolean")
    actual = F.col(label_col).cast("boolean")
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    ]


def positives() -> Column:
    return F.col("tp") + F.col("fn")


def negatives() -> Column:
    return F.col("fp") + F.col("tn")


def total_count() -> Column:
    return positives() + negatives()


def accuracy() -> Column:
    return F.try_divide(F.col("tp") + F.col("tn"), total_count())


def precision() -> Column:
    return F.try_divide("tp", F.col("tp") + F.col("fp"))


def recall() -> Column:
    return F.try_divide("tp", positives())


def specificity() -> Column:
    return F.try_divide("tn", negatives())


def false_positive_rate() -> Column:
    return F.try_divide("fp", negatives())


def f1() -> Column:
    return F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def area_or_default(area: Column, n_fraud: Column, n_txns: Column) -> Column:
    """Return ``area`` if both classes occur, 1 for all fraud, 0 for no fraud, null for no rows."""
    return (
        F.when(n_txns == 0, None)
        .when(n_fraud == n_txns, 1.0)
        .when(n_fraud == 0, 0.0)
        .otherwise(area)
    )


def decision_auroc() -> Column:
    """Return the area under the ROC curve for binary predictions, i.e. their balanced accuracy."""
    return area_or_default((recall() + specificity()) / 2, positives(), total_count())


def decision_auprc() -> Column:
    """Return the area under the precision-recall curve for binary predictions.

    Precision is constant up to the predictions' recall, then falls linearly to the fraud rate.
    """
    fraud_rate = F.try_divide(positives(), total_count())
    area = recall() * precision() + (1 - recall()) * (precision() + fraud_rate) / 2
    return area_or_default(F.coalesce(area, fraud_rate), positives(), total_count())
