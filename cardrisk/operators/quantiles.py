"""Box plot statistics of a numeric column, grouped by outcome.

The outcome is true, false or null, so a table with one row per outcome is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import is_integer_column, nan_to_null
from cardrisk.operators.ordering import add_running_totals
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Distance of the Tukey fences from Q1 and Q3, in interquartile ranges.
WHISKER_IQR_MULTIPLIER = 1.5
# The quantile sketch's rank error is at most the row count divided by this value.
SKETCH_ACCURACY = 5000
_MAX_EXACT_DOUBLE_INT = 2**53


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.select("outcome", nan_to_null(df, column).alias(column)).dropna(
        subset=column
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return _select_non_null_values(df, column).groupBy("outcome", column).count()


def compute_five_number_summary(df: DataFrame, column: str) -> DataFrame:
    """Compute ``<column>_min``, exact ``q1``, ``q2``, ``q3`` and ``<column>_max`` per outcome.

    Outcomes with no values are omitted. Quartiles are linearly interpolated from cumulative counts
    of the distinct values, because Spark's ``percentile`` would hold all of an outcome's values in
    one task.
    """
    return _summarise_value_counts(_count_values(df, column), column)


def _summarise_value_counts(counts: DataFrame, column: str) -> DataFrame:
    cumulative_counts = add_running_totals(counts, ["outcome"], [column], ["count"])

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("total_count") - 1)
        lower, upper = (
            F.min(F.when(F.col("running_count") > rank, F.col(column))).cast("double")
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_counts.groupBy("outcome").agg(
        F.min(column).alias(f"{column}_min"),
        *(interpolate_quantile(q).alias(label) for label, q in QUARTILES.items()),
        F.max(column).alias(f"{column}_max"),
    )


def approximate_five_number_summary(df: DataFrame, column: str) -> DataFrame:
    """Compute ``n_rows`` and an approximate five-number summary in one pass.

    The quartiles are observed values, not interpolated. The sketch uses doubles, so if any quartile
    is an integer too large to represent exactly, all quartiles fall back to an exact computation.
    """

    def summarise(
        values: DataFrame, n_rows: Column, quartiles: list[Column]
    ) -> DataFrame:
        stats = values.groupBy("outcome").agg(
            n_rows, F.min(column), *quartiles, F.max(column)
        )
        return stats.toDF(
            "outcome", "n_rows", f"{column}_min", *QUARTILES, f"{column}_max"
        )

    estimates = F.percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)
    approx_summary = summarise(
        _select_non_null_values(df, column),
        F.count("*"),
        [estimates[index] for index in range(3)],
    )
    summary_rows = approx_summary.collect()
    max_abs_quartile = max(
        (abs(row[label]) for row in summary_rows for label in QUARTILES), default=0
    )
    if max_abs_quartile < _MAX_EXACT_DOUBLE_INT or not is_integer_column(df, column):
        return create_literal_df(df.sparkSession, summary_rows, approx_summary.schema)
    exact_quartiles = [
        F.min(F.when(F.col("running_count") >= q * F.col("total_count"), F.col(column)))
        for q in QUARTILES.values()
    ]
    cumulative_counts = add_running_totals(
        _count_values(df, column), ["outcome"], [column], ["count"]
    )
    return summarise(cumulative_counts, F.sum("count"), exact_quartiles)


def join_on_outcome(
    df: DataFrame, per_outcome: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with one row per outcome, using null-safe equality."""
    lookup = F.broadcast(per_outcome.withColumnRenamed("outcome", "_outcome"))
    return df.join(lookup, F.col("outcome").eqNullSafe(F.col("_outcome")), how).drop(
        "_outcome"
    )


def _tukey_fences() -> tuple[Column, Column]:
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def compute_boxplot_summary(df: DataFrame, column: str) -> DataFrame:
    """Compute the five-number summary and the whiskers (the min and max excluding outliers)."""
    counts = materialize(_count_values(df, column))
    summary = _summarise_value_counts(counts, column)
    inlier_value = F.when(F.col(column).between(*_tukey_fences()), F.col(column))
    return (
        join_on_outcome(counts, summary)
        .groupBy(*summary.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
    )


def find_iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows outside their outcome's Tukey fences, with the ``side`` and ``fence`` crossed."""
    lower_fence, upper_fence = _tukey_fences()
    value = nan_to_null(df, column)
    return (
        join_on_outcome(df, compute_five_number_summary(df, column))
        .filter((value < lower_fence) | (value > upper_fence))
        .select(
            *df.columns,
            F.when(value < lower_fence, "low").otherwise("high").alias("side"),
            F.when(value < lower_fence, lower_fence)
            .otherwise(upper_fence)
            .alias("fence"),
        )
    )
