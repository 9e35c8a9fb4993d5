"""Train/test split of usable historical transactions, and model training on top of it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    FraudModel,
    with_class_weights,
)
from cardrisk.models.growing import BinnedRows
from cardrisk.operators import smote
from cardrisk.operators.cleaning import get_reusable_training_rows
from cardrisk.operators.encoding import FeatureEncoder
from cardrisk.operators.splitting import hold_out
from cardrisk.session import map_concurrently, run_concurrently
from cardrisk.sources.workspace import materialize_to_parquet

RAW = "raw_data"
BALANCED = "smote_data"
WEIGHTED = "weighted_data"
# Class imbalance strategy for each run type.
DATA_ENHANCEMENTS = {RAW: "None", BALANCED: "SMOTE", WEIGHTED: "Class weights"}


def build_training_vectors(
    encoder: FeatureEncoder, df: DataFrame, run_name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Encode usable rows as compact vectors, applying SMOTE or class weights if the run uses them."""
    vectors = encoder.compact_vectors(df)
    if run_name == RAW:
        return vectors
    if run_name == BALANCED:
        return smote.oversample_compact(vectors, coded=encoder.n_levels, seed=seed)
    if run_name == WEIGHTED:
        return with_class_weights(vectors)
    raise ValueError(
        f"Unknown run {run_name!r}; choose from {', '.join(DATA_ENHANCEMENTS)}."
    )


def fit_on_all(
    transactions: DataFrame,
    run_name: str = RAW,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    usable_df: DataFrame | None = None,
    n_fits: int = 1,
) -> FraudModel:
    """Fit the encoder and the model on all transactions, without a holdout set.

    Pass ``usable_df`` to reuse usable rows that have already been materialized.
    """
    encoder, train_df = run_concurrently(
        transactions.sparkSession,
        lambda: FeatureEncoder.fit(transactions),
        lambda: (
            get_reusable_training_rows(transactions) if usable_df is None else usable_df
        ),
    )
    vectors = _prepare_reusable_vectors(encoder, train_df, run_name, params.seed)
    return FraudModel.fit(encoder, vectors, params, n_fits)


def _prepare_reusable_vectors(
    encoder: FeatureEncoder, df: DataFrame, run_name: str, seed: int
) -> DataFrame:
    vectors = build_training_vectors(encoder, df, run_name, seed)
    if run_name == BALANCED:
        # Materialize only the synthetic rows: re-encoding the originals is cheaper than writing them.
        synthetic = materialize_to_parquet(vectors.filter("is_synthetic"), "synthetic")
        vectors = vectors.filter(~F.col("is_synthetic")).union(synthetic)
    return vectors


@dataclass(frozen=True)
class TrainingSets:
    """``rows`` are the usable transactions, marked by ``held_out``.

    ``balanced`` may hold the training rows' balanced vectors, if they have been made before.
    """

    encoding: FeatureEncoder
    rows: DataFrame
    balanced: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        transactions: DataFrame,
        seed: int = DEFAULT_SEED,
        exclude: Sequence[str] = (),
    ) -> TrainingSets:
        """Hold out 20% of the usable rows. Means and category levels are fit on the full table."""

        def split_train_test() -> DataFrame:
            usable_df = get_reusable_training_rows(transactions)
            return hold_out(
                usable_df,
                seed=seed,
                ids=materialize_to_parquet(usable_df.select("txn_id"), "ids"),
            )

        encoder, split_df = run_concurrently(
            transactions.sparkSession,
            lambda: FeatureEncoder.fit(transactions, exclude),
            split_train_test,
        )
        return cls(encoder, split_df)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("held_out")).drop("held_out")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("held_out").drop("held_out")

    def fit(
        self,
        run_name: str,
        params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
        n_fits: int = 1,
    ) -> FraudModel:
        """Fit a model on the training set. Test rows are never used for training or for SMOTE."""
        vectors = self._vectors(run_name, params.seed)
        return FraudModel.fit(self.encoding, vectors, params, n_fits)

    def binned(
        self, run_names: Sequence[str], params: BoostingParams = DEFAULT_BOOSTING_PARAMS
    ) -> dict[str, BinnedRows]:
        """Return the binned training rows for each run, ready for ``FraudModel.grow``.

        Runs that share a cluster should all finish binning before any of them grows trees. Each tree
        level is a short job that would otherwise queue behind long-running SMOTE tasks.
        """

        def bin_training_rows(run_name: str) -> BinnedRows:
            vectors = self._vectors(run_name, params.seed)
            return BinnedRows.of(self.encoding, vectors, params.max_bins, params.seed)

        return dict(
            zip(
                run_names,
                map_concurrently(self.rows.sparkSession, bin_training_rows, run_names),
            )
        )

    def _vectors(self, run_name: str, seed: int) -> DataFrame:
        if run_name == BALANCED and self.balanced is not None:
            return self.balanced
        return _prepare_reusable_vectors(self.encoding, self.train, run_name, seed)

    def with_test_results(self, scored_df: DataFrame, *columns: str) -> DataFrame:
        """Return each usable row's ID, label and holdout flag, plus ``columns`` for scored test rows."""
        label = F.col("outcome").cast("int")
        test_df = scored_df.select(
            "txn_id", label, F.lit(True).alias("held_out"), *columns
        )
        train_df = self.train.select("txn_id", label, F.lit(False).alias("held_out"))
        return test_df.unionByName(train_df, allowMissingColumns=True)
