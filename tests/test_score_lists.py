import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators.curves import compute_curve_areas
from cardrisk.operators.score_lists import (
    ROWS_PER_RANGE,
    compute_curve_areas_by_position,
)
from cardrisk.sources.tables import create_literal_df

SCORES_PER_ROW = 4


def make_score_lists_df(spark, size, fraud_share):
    rng = np.random.default_rng(0)
    outcomes = rng.random(size) < fraud_share
    raw_scores = rng.normal(outcomes, 1)
    scores = np.column_stack(
        [raw_scores, raw_scores.round(), np.zeros(size), raw_scores.clip(max=0)]
    )
    rows = zip(range(size), outcomes.tolist(), scores.tolist())
    return create_literal_df(
        spark, rows, "txn_id bigint, outcome boolean, scores array<double>"
    )


@pytest.mark.parametrize(
    ("size", "fraud_share", "range_rows"),
    [
        (2000, 0.3, ROWS_PER_RANGE),
        (2000, 0.3, 150),
        (500, 0, 150),
        (500, 1, 150),
        (0, 0.3, 150),
    ],
)
def test_curve_areas_by_position_match_exploded_scores(
    spark, size, fraud_share, range_rows
):
    df = make_score_lists_df(spark, size, fraud_share).repartition(3)
    exploded_df = df.select(
        "outcome", F.posexplode("scores").alias("position", "score")
    )
    expected = sorted(compute_curve_areas(exploded_df, ["position"]).collect())
    actual = sorted(
        compute_curve_areas_by_position(df, SCORES_PER_ROW, range_rows).collect()
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict(), rel=1e-12) for row in expected
    ]
