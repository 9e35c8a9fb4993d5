"""Fraud classifier that combines gradient-boosted trees with their feature encoder."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.models.forest import Forest
from cardrisk.models.growing import BinnedRows
from cardrisk.models.mllib_export import read_nodes, write_booster
from cardrisk.operators.arrow_arrays import to_list_array, to_matrix
from cardrisk.operators.encoding import FeatureEncoder, expand_vectors
from cardrisk.sources.folders import Folder

FRAUD_THRESHOLD = 0.5


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of the tree ensemble. Training does not use early stopping."""

    n_rounds: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 32
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.n_rounds, self.max_leaves, self.min_leaf_rows, self.max_bins - 1)
            < 1
        ):
            raise ValueError(
                "Need at least one round, one leaf, one row per leaf and two bins."
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("The learning rate must be above 0 and at most 1.")

    @property
    def depth(self) -> int:
        """Maximum tree depth, derived from ``max_leaves`` because trees grow level-wise."""
        return int(math.log2(self.max_leaves))

    def mllib_params(self) -> dict:
        """Return the equivalent params for MLlib's ``GBTClassifier``."""
        return {
            "featuresCol": "_vector",
            "labelCol": "outcome",
            "weightCol": "weight",
            "impurity": "variance",
            "maxIter": self.n_rounds,
            "stepSize": float(self.learning_rate),
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


DEFAULT_BOOSTING_PARAMS = BoostingParams()


@dataclass(frozen=True)
class FraudModel:
    """Scores batch or streaming transactions from their raw attributes.

    ``booster`` and ``forest`` hold the same trees, for persistence and for inference respectively.
    """

    encoding: FeatureEncoder
    booster: GBTClassificationModel
    forest: Forest

    @classmethod
    def fit(
        cls,
        encoder: FeatureEncoder,
        vectors_df: DataFrame,
        params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
        n_fits: int = 1,
    ) -> Self:
        """Fit on compact vectors produced by ``encoder``. A ``weight`` column is used if present.

        ``vectors_df`` is scanned three times, so it should be backed by materialized data.
        ``n_fits`` is the number of concurrent fits and only affects performance.
        """
        binned_rows = BinnedRows.of(
            encoder, vectors_df, params.max_bins, params.seed, n_fits
        )
        return cls.grow(encoder, binned_rows, params)

    @classmethod
    def grow(
        cls,
        encoder: FeatureEncoder,
        binned_rows: BinnedRows,
        params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> Self:
        """Fit on rows already binned with the same ``encoder`` and ``params``."""
        trees = binned_rows.boost(
            params.n_rounds, params.learning_rate, params.depth, params.min_leaf_rows
        )
        folder = Folder.new(encoder.levels.table.sparkSession, "booster")
        write_booster(folder, trees, binned_rows.thresholds, params.mllib_params())
        return cls._with_trees(encoder, folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls._with_trees(FeatureEncoder.load(folder), folder / "booster")

    @classmethod
    def _with_trees(cls, encoder: FeatureEncoder, folder: Folder) -> Self:
        booster = GBTClassificationModel.read().session(folder.spark).load(folder.path)
        weights = booster.treeWeights
        width = len(encoder.attributes)
        forest = Forest.of(
            read_nodes(folder, len(weights)), weights, width, encoder.n_levels
        )
        return cls(encoder, booster, forest)

    def save(self, folder: Folder) -> None:
        self.encoding.save(folder)
        (folder / "booster").replace(self.booster.write().session(folder.spark).save)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``features``, fraud ``probability`` and ``prediction`` (1.0 or 0.0) columns.

        Raises ``ValueError`` if an attribute column is missing.
        """
        forest = self.forest
        width = len(self.encoding.attributes)

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(forest.probabilities(to_matrix(features, width)))

        encoded_df = self.encoding.with_compact_features(
            transactions.drop("probability", "prediction")
        )
        scored_df = encoded_df.withColumn(
            "probability", predict_probability("features")
        )
        prediction = (F.col("probability") > FRAUD_THRESHOLD).cast("double")
        return expand_vectors(scored_df, self.encoding.n_levels).withColumn(
            "prediction", prediction
        )

    def with_leaves(self, transactions: DataFrame) -> DataFrame:
        """Add a ``leaves`` column with the row's leaf index in each tree, numbered left to right."""
        forest = self.forest
        width = len(self.encoding.attributes)

        @F.arrow_udf("array<int>")
        def predict_leaves(features: pa.Array) -> pa.Array:
            leaves_by_tree = np.array(list(forest.leaves(to_matrix(features, width))))
            leaves_by_row = leaves_by_tree.T.astype(np.int32, order="C")
            return to_list_array(
                leaves_by_row.ravel(), np.full(len(features), len(leaves_by_tree))
            )

        encoded_df = self.encoding.with_compact_features(transactions)
        leaves_df = expand_vectors(
            encoded_df.withColumn("leaves", predict_leaves("features")),
            self.encoding.n_levels,
        )
        return leaves_df.select(*transactions.columns, "leaves")


def with_class_weights(vectors_df: DataFrame) -> DataFrame:
    """Add a ``weight`` column with mean 1 that gives both classes the same total weight."""
    is_fraud = F.col("outcome") == 1
    n_fraud, n_legitimate = vectors_df.agg(
        F.count_if(is_fraud), F.count_if(~is_fraud)
    ).first()
    class_size = F.when(is_fraud, n_fraud).otherwise(n_legitimate)
    return vectors_df.withColumn(
        "weight", F.try_divide(F.lit((n_fraud + n_legitimate) / 2), class_size)
    )
