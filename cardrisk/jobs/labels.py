"""Keep fraud labels in sync with investigators' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import broadcast_if_small
from cardrisk.operators.ordering import top_n_per_group
from cardrisk.schema import BIGINT, BOOLEAN, TEXT, TIMESTAMP_NTZ, TRANSACTIONS, struct
from cardrisk.sources.batch_tables import UpsertTable
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import materialize

_VERDICT_SCHEMA = struct(review_id=BIGINT, reviewed_at=TIMESTAMP_NTZ, note=TEXT)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each transaction's latest decided review, by ``reviewed_at`` then ``review_id``."""
    latest_first = [F.desc("reviewed_at"), F.desc("review_id")]
    decided_reviews = reviews.filter(F.isnotnull("outcome"))
    return top_n_per_group(decided_reviews, ["txn_id"], latest_first, 1).drop("row_no")


class LabelledTransactions:
    """A persisted copy of the transactions whose ``outcome`` reflects the latest verdict."""

    def __init__(self, folder: Folder):
        schema = struct(*TRANSACTIONS, *_VERDICT_SCHEMA, previous_outcome=BOOLEAN)
        self.table = UpsertTable(folder, schema, keys=["txn_id"])

    def start_from(self, transactions: DataFrame) -> None:
        """Initialize the table with the transactions' original labels, unless already done."""
        null_verdict_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in _VERDICT_SCHEMA
        }
        initial_df = transactions.distinct().withColumn(
            "previous_outcome", F.col("outcome")
        )
        self.table.write(initial_df.withColumns(null_verdict_cols), batch_id=0)

    def merge(self, reviews: DataFrame) -> None:
        """Update the transactions that have a newer verdict than the stored one.

        The merge is idempotent, so reviews may arrive out of order or more than once.
        """
        update_cols = ["outcome", *_VERDICT_SCHEMA.names]
        verdicts = materialize(
            get_latest_verdicts(reviews).select(
                "txn_id", F.struct(*update_cols).alias("verdict")
            )
        )
        is_newer = F.isnull("review_id") | (
            F.struct("verdict.reviewed_at", "verdict.review_id")
            > F.struct("reviewed_at", "review_id")
        )
        # Daily verdicts are few, so pre-filter with a broadcast semi join to avoid a table shuffle.
        updates = (
            self.table.read()
            .join(broadcast_if_small(verdicts.select("txn_id")), "txn_id", "semi")
            .join(verdicts, "txn_id")
            .filter(is_newer)
            .withColumns({name: F.col(f"verdict.{name}") for name in update_cols})
        )
        self.table.write(updates, self.table.next_batch_id())

    def changes(self) -> DataFrame:
        """Return each transaction's label before and after review, and the type of change."""
        label_change = (
            F.when(F.isnull("review_id"), "unreviewed")
            .when(F.isnull("previous_outcome"), "labelled")
            .when(F.col("previous_outcome") == F.col("outcome"), "confirmed")
            .otherwise("reversed")
        )
        columns = ["txn_id", "previous_outcome", "outcome", "review_id", "note"]
        return self.table.read().select(*columns, label_change.alias("label_change"))
