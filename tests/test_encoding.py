import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import joins
from cardrisk.operators.encoding import (
    MAX_INLINE_LEVELS,
    FeatureEncoder,
    CategoryLevels,
    expand_vectors,
    one_hot_encode,
)
from cardrisk.plans.features import one_hot
from cardrisk.schema import ATTRIBUTES, TEXT_ATTRIBUTES, TRANSACTIONS
from cardrisk.sources.tables import create_literal_df
from tests.builders import make_df, make_transaction
from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

PASSTHROUGH_COLUMNS = ["customer_age", "gender", "amount"]


@pytest.fixture(params=["few levels", "as if countless"])
def encoding(spark, request, monkeypatch):
    if request.param == "as if countless":
        monkeypatch.setattr("cardrisk.operators.encoding.FEW_LEVELS", 0)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    history = [
        make_transaction(1, customer_age=20.0, gender="b", amount=10),
        make_transaction(2, customer_age=21.0, gender="B", amount=30),
        make_transaction(3, customer_age=None, gender=None, amount=None),
    ]
    return FeatureEncoder.fit(
        make_df(spark, history),
        [name for name in ATTRIBUTES if name not in PASSTHROUGH_COLUMNS],
    )


def test_new_rows_are_encoded_with_fitted_means_and_levels(spark, encoding):
    rows = [
        make_transaction(4, customer_age=float("nan"), gender="b", amount=None),
        make_transaction(5, customer_age=80.5, gender="unseen", amount=-7),
        make_transaction(6, gender=None),
    ]
    compact_df = encoding.with_compact_features(make_df(spark, rows))
    feature_names = [feature.feature_name for feature in encoding.layout]
    assert feature_names == ["customer_age", "gender_B", "gender_b", "amount"]
    assert_rows_equal(
        expand_vectors(
            compact_df.select("txn_id", "features", encoding.unseen_levels()),
            encoding.n_levels,
        ),
        [(4, [21, 0, 1, 20], 0), (5, [81, 0, 0, -7], 1), (6, [40, 0, 0, 10], 0)],
    )


def test_encoder_save_load_round_trip(folder, encoding):
    encoding.save(folder)
    loaded = FeatureEncoder.load(folder)
    assert (loaded.attributes, loaded.means) == (encoding.attributes, encoding.means)
    assert (loaded.layout, loaded.levels.n_bytes) == (encoding.layout, {"gender": 2})


def test_schema_error_lists_missing_and_mistyped_columns(spark, encoding):
    df = (
        make_df(spark, [make_transaction(1)])
        .drop("amount")
        .withColumn("gender", F.lit(1))
    )
    with pytest.raises(
        ValueError, match="gender is int, not string; amount is missing"
    ):
        encoding.with_features(df)


def test_fit_rejects_unknown_excluded_column(spark):
    with pytest.raises(ValueError, match="acount"):
        FeatureEncoder.fit(make_df(spark, []), exclude=["acount"])


def test_high_cardinality_column_materializes_all_levels(spark):
    df = spark.range(100_000).select(F.col("id").cast("string"))
    levels = CategoryLevels.learn(df, ["id"])
    assert levels.table.inputFiles()
    expected_codes = list(enumerate(sorted(map(str, range(100_000)))))
    layout_df = levels.layout(["id", "amount"]).select("feature_index", "level_value")
    assert collect_sorted_rows(layout_df) == [*expected_codes, (100_000, None)]
    assert (
        collect_sorted_rows(levels.with_codes(df).select("_id_code", "id"))
        == expected_codes
    )


def test_one_hot_columns_replace_source_column_and_preserve_level_names(spark, folder):
    df = create_literal_df(
        spark, [("b, `c`", 1), ("B", 2), (None, 3), ("a.c", 4)], "g string, n int"
    )
    stored_df = folder.replace_rows(one_hot_encode(df, ["g", "n"]))
    assert stored_df.columns == ["g_B", "g_a.c", "g_b, `c`", "n"]
    assert_rows_equal(
        stored_df, [(0, 0, 1, 1), (1, 0, 0, 2), (0, 0, 0, 3), (0, 1, 0, 4)]
    )


def test_case_colliding_column_names_are_stable_when_levels_are_added(spark):
    def get_encoded_columns(*levels):
        return one_hot_encode(
            create_literal_df(spark, zip(levels), "g string"), ["g"]
        ).columns

    original_columns = get_encoded_columns("Visa", "visa", "visa 1")
    assert [name[:7] for name in original_columns] == ["g_Visa_", "g_visa_", "g_visa "]
    assert (
        get_encoded_columns("Amex", "VISA", "Visa", "visa", "visa 1")[2:]
        == original_columns
    )


def test_one_hot_rejects_collision_with_existing_column(spark):
    with pytest.raises(ValueError, match="another column"):
        one_hot_encode(create_literal_df(spark, [("a", 1)], "g string, g_a int"), ["g"])


def test_one_hot_matches_pandas_get_dummies(spark, data_dir):
    history_pdf = run_sql(
        data_dir, "SELECT * FROM card_transactions ORDER BY txn_id"
    ).to_pandas()
    encoded = (
        one_hot(spark, data_dir).orderBy("txn_id").drop(*TRANSACTIONS.names).toPandas()
    )
    expected = pd.get_dummies(history_pdf[TEXT_ATTRIBUTES])
    assert (encoded.to_numpy() == expected.to_numpy()).all()
    collision_mask = expected.columns.str.lower().duplicated(keep=False)
    for name, expected_name, has_collision in zip(
        encoded.columns, expected.columns, collision_mask
    ):
        assert re.fullmatch(
            re.escape(expected_name) + "_[0-9a-f]{8}" * int(has_collision), name
        )


@pytest.mark.parametrize("n_levels", [0, 1, MAX_INLINE_LEVELS, MAX_INLINE_LEVELS + 1])
def test_low_cardinality_column_is_encoded_without_join(spark, n_levels):
    known_levels = sorted(f"it's \\ {n}" for n in range(n_levels))
    levels = CategoryLevels.learn(
        create_literal_df(spark, zip([*known_levels, None]), "g string"), ["g"]
    )
    df = create_literal_df(
        spark, enumerate([*known_levels, None, "unseen"]), "n int, g string"
    )
    encoded_df = levels.with_codes(df).select("n", "_g_code")
    assert ("Join" in get_physical_plan(encoded_df)) == (n_levels > MAX_INLINE_LEVELS)
    assert collect_sorted_rows(encoded_df) == list(
        enumerate([*range(n_levels), None, None])
    )
