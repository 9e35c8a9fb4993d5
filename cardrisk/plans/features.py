"""Queries that derive features and encode, split and balance historical data for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.jobs.training import write_training_sets
from cardrisk.operators import activity, encoding, smote
from cardrisk.operators.cleaning import (
    deduplicate_transactions,
    is_complete,
    get_usable_rows,
)
from cardrisk.operators.encoding import FeatureEncoder, CategoryLevels
from cardrisk.operators.neighbors import APPROXIMATE_SLACK, DEFAULT_NUM_NEIGHBORS
from cardrisk.operators.quantiles import join_on_outcome, compute_five_number_summary
from cardrisk.operators.splitting import held_out_count, hold_out
from cardrisk.schema import ATTRIBUTES, TEXT_ATTRIBUTES
from cardrisk.sources import tables
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import materialize


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the history's categorical attributes as one named boolean column per level."""
    return encoding.one_hot_encode(
        tables.transactions(spark, data_dir), TEXT_ATTRIBUTES
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's features in the order of the feature vector."""
    return CategoryLevels.learn(
        tables.transactions(spark, data_dir), TEXT_ATTRIBUTES
    ).layout(ATTRIBUTES)


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the usable historical transactions as feature vectors with a numeric label."""
    transactions = tables.transactions(spark, data_dir)
    return FeatureEncoder.fit(transactions).labelled_vectors(
        get_usable_rows(transactions)
    )


def encode_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on historical data, then apply it to the complete incoming rows."""
    folder = Folder.new(spark, "encoding")
    FeatureEncoder.fit(tables.transactions(spark, data_dir)).save(folder)
    encoder = FeatureEncoder.load(folder)
    incoming = deduplicate_transactions(
        tables.read_incoming(spark, data_dir).filter(is_complete()), *ATTRIBUTES
    )
    n_unseen = encoder.unseen_levels().alias("n_unseen")
    vectors = encoder.with_compact_features(incoming).select(
        "txn_id", "features", n_unseen
    )
    return encoding.expand_vectors(vectors, encoder.n_levels)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 20% of the transactions, rounded up, to the test set."""
    transactions = materialize(
        deduplicate_transactions(tables.transactions(spark, data_dir), "outcome")
    )
    return hold_out(transactions).select(
        "txn_id",
        "outcome",
        F.when(F.col("held_out"), "test").otherwise("train").alias("set_name"),
        F.lit(held_out_count(transactions.count())).cast("bigint").alias("n_test"),
    )


def _load_usable_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return all usable rows as compact vectors, and the level count per categorical position."""
    transactions = tables.transactions(spark, data_dir)
    encoder = FeatureEncoder.fit(transactions)
    return (
        materialize(encoder.compact_vectors(get_usable_rows(transactions))),
        encoder.n_levels,
    )


def _find_minority_neighbors(
    spark: SparkSession, data_dir: str, slack: float
) -> DataFrame:
    vectors, n_levels = _load_usable_vectors(spark, data_dir)
    return smote.find_minority_class(vectors).neighbors(
        DEFAULT_NUM_NEIGHBORS, n_levels, slack
    )


def smote_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five nearest neighbors within the minority class."""
    return _find_minority_neighbors(spark, data_dir, slack=0.0)


def approx_smote_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five approximate nearest minority neighbors, with less shuffling."""
    return _find_minority_neighbors(spark, data_dir, APPROXIMATE_SLACK)


def smote_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic rows that balance the classes, with their base and neighbor ids."""
    vectors, n_levels = _load_usable_vectors(spark, data_dir)
    return smote.generate_synthetic_samples(vectors, coded=n_levels)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable and synthetic rows as one balanced set of labelled vectors."""
    vectors, n_levels = _load_usable_vectors(spark, data_dir)
    return smote.oversample(vectors, coded=n_levels)


def resample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outcome's original and synthetic rows in the balanced set."""
    return smote.count_by_origin(smote_balance(spark, data_dir), "outcome")


def balanced_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of the amount for each outcome after balancing."""
    vectors, n_levels = _load_usable_vectors(spark, data_dir)
    amount_position = ATTRIBUTES.index("amount") + 1
    amount_vectors = smote.oversample_compact(vectors, coded=n_levels).withColumns(
        {name: F.slice(name, amount_position, 1) for name in ("features", "toward")}
    )
    amounts = materialize(
        encoding.expand_vectors(amount_vectors, {}).select(
            F.col("outcome").cast("boolean"),
            "is_synthetic",
            F.col("features")[0].alias("amount"),
        )
    )
    counts = smote.count_by_origin(amounts, "outcome")
    return join_on_outcome(counts, compute_five_number_summary(amounts, "amount"))


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded training, test and balanced sets, and count their rows."""
    folder = Folder.new(spark, "training-sets")
    return write_training_sets(tables.transactions(spark, data_dir), folder)


def account_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's point-in-time account activity and confirmed fraud count."""
    history = tables.transactions(spark, data_dir)
    incoming = tables.read_incoming(spark, data_dir)
    transactions = activity.merge_history_and_incoming(history, incoming)
    return activity.compute_recent_activity(
        transactions, tables.read_reviews(spark, data_dir)
    )
