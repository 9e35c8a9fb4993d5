"""Reliability bins and isotonic calibration of scores against observed fraud rates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.ordering import add_row_numbers
from cardrisk.schema import DOUBLE, struct
from cardrisk.sources.workspace import materialize

RELIABILITY_BINS = 10
# Maximum number of points (scores or pools) in the segment given to a task.
POINTS_PER_SEGMENT = 200_000


def compute_reliability_bins(
    scores: DataFrame, n_bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per run and score bin."""
    bin_no = F.least(F.floor(n_bins * F.col("score")), F.lit(n_bins - 1)).cast("int")
    label = F.col("outcome").cast("double")
    return scores.groupBy("run_id", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_txns"),
        F.count_if("outcome").alias("n_fraud"),
        F.avg("score").alias("mean_score"),
        F.avg(label).alias("fraud_share"),
        F.avg(F.pow(F.col("score") - label, 2)).alias("brier"),
    )


def fit_isotonic_calibration(
    scores: DataFrame, stretch_points: int = POINTS_PER_SEGMENT
) -> DataFrame:
    """Return counts and the exact isotonic regression fit (``calibrated``) per run and distinct score.

    Uses the pool adjacent violators algorithm (PAVA), whose result does not depend on merge order.
    Segments of up to ``stretch_points`` scores are pooled in parallel, and the resulting pools
    become the input of a much smaller next pass. Segment boundaries shift by half a segment between
    passes, until each run fits in one segment or no adjacent pools violate monotonicity.
    """
    points = scores.groupBy("run_id", "score").agg(
        F.count("*").alias("n_txns"), F.count_if("outcome").alias("n_fraud")
    )
    passes, n_unchanged_passes = [], 0
    while n_unchanged_passes < 2:
        offset = len(passes) % 2 * (stretch_points // 2)
        pooled = materialize(_pool_adjacent_violators(points, stretch_points, offset))
        passes.append(pooled)
        max_run_points, n_merged = pooled.agg(
            F.max("n_rows"), F.count_if(F.expr("pool < score"))
        ).first()
        if (max_run_points or 0) <= stretch_points:
            break
        n_unchanged_passes = 0 if n_merged else n_unchanged_passes + 1
        points = pooled.groupBy("run_id", F.col("pool").alias("score")).agg(
            F.sum("n_txns").alias("n_txns"), F.sum("n_fraud").alias("n_fraud")
        )

    fitted = passes.pop()
    for pooled in reversed(passes):
        rates = fitted.select("run_id", F.col("score").alias("pool"), "calibrated")
        fitted = pooled.drop("calibrated").join(rates, ["run_id", "pool"])
    return fitted.select(*points.columns, "calibrated")


def _pool_adjacent_violators(
    points: DataFrame, stretch_points: int, offset: int
) -> DataFrame:
    """Run PAVA per segment, adding the run's ``n_rows`` and each pool's minimum score and fraud rate."""

    def pool_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("score")
        n_txns = segment["n_txns"].to_numpy()
        n_fraud = segment["n_fraud"].to_numpy()
        pool_starts = np.arange(len(segment))
        while not (is_increasing := np.diff(n_fraud / n_txns, prepend=-1) > 0).all():
            boundaries = np.flatnonzero(is_increasing)
            pool_starts = pool_starts[boundaries]
            n_txns = np.add.reduceat(n_txns, boundaries)
            n_fraud = np.add.reduceat(n_fraud, boundaries)
        pool_sizes = np.diff(pool_starts, append=len(segment))
        pooled = segment.append_column(
            "pool", segment["score"].take(np.repeat(pool_starts, pool_sizes))
        )
        return pooled.append_column(
            "calibrated", pa.array(np.repeat(n_fraud / n_txns, pool_sizes))
        )

    numbered = add_row_numbers(points, ["run_id"], ["score"])
    position = (
        F.col("row_no")
        - 1
        + F.when(F.col("n_rows") > stretch_points, offset).otherwise(0)
    )
    segments = numbered.groupBy("run_id", F.floor(position / stretch_points))
    return segments.applyInArrow(
        pool_segment, struct(*numbered.schema, pool=DOUBLE, calibrated=DOUBLE)
    )
