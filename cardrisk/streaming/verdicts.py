"""Join the transaction feed with the stream of investigators' verdicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import HotKeys
from cardrisk.schema import INCOMING, REVIEWS, struct
from cardrisk.sources.batch_tables import BatchTable
from cardrisk.sources.folders import Folder
from cardrisk.streaming.runner import (
    LandingZone,
    StreamJob,
    build_foreach_batch_writer,
    deduplicate_stream,
)

MAX_LABEL_DELAY = timedelta(days=7)
_VERDICT_SCHEMA = struct(*(field for field in REVIEWS if field.name != "note"))
_TRANSACTION_FIELDS = [
    INCOMING[name] for name in ("txn_ts", "account_number", "amount")
]


def build_fresh_labels_job(
    feed: LandingZone,
    reviews: LandingZone,
    folder: Folder,
    max_delay: timedelta = MAX_LABEL_DELAY,
) -> StreamJob:
    """Append to ``matches`` each verdict given between ``txn_ts`` and ``txn_ts + max_delay``.

    Both sides are stored on arrival and retained indefinitely, so either can arrive late. Skew is
    measured per micro-batch, so a ``txn_id`` is spread across tasks as soon as it becomes a hot key.
    """
    verdicts = BatchTable(folder / "verdicts", _VERDICT_SCHEMA)
    transactions = BatchTable(
        folder / "transactions", struct(INCOMING["txn_id"], *_TRANSACTION_FIELDS)
    )
    matches = BatchTable(
        folder / "matches", struct(*_VERDICT_SCHEMA, *_TRANSACTION_FIELDS)
    )
    is_verdict = F.isnotnull("review_id")
    is_fresh = F.col("reviewed_at").between(
        F.col("txn_ts"), F.col("txn_ts") + F.lit(max_delay)
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts.write(batch_df.filter(is_verdict), batch_id)
        transactions.write(batch_df.filter(~is_verdict), batch_id)
        # Ids increase over time, so a range filter lets the scans skip most of the stored data.
        bounds = map(F.lit, batch_df.agg(F.min("txn_id"), F.max("txn_id")).first())
        in_range = F.col("txn_id").between(*bounds)
        new_verdicts = batch_df.filter(is_verdict).select(verdicts.schema.names)
        new_transactions = batch_df.filter(~is_verdict).select(
            transactions.schema.names
        )
        joined_df = _join_verdicts_to_transactions(
            new_verdicts, transactions.read(before=batch_id + 1).filter(in_range)
        ).union(
            _join_verdicts_to_transactions(
                verdicts.read(before=batch_id).filter(in_range), new_transactions
            )
        )
        matches.write(joined_df.filter(is_fresh), batch_id)

    verdict_stream = (
        reviews.stream().filter(F.isnotnull("outcome")).select(_VERDICT_SCHEMA.names)
    )
    combined_stream = verdict_stream.unionByName(
        feed.stream().select(transactions.schema.names), True
    )
    writer = build_foreach_batch_writer(
        deduplicate_stream(combined_stream, "review_id", "txn_id"), join_batch
    )
    return StreamJob(folder, writer, matches.read)


def _join_verdicts_to_transactions(
    verdicts: DataFrame, transactions: DataFrame
) -> DataFrame:
    hot_keys = HotKeys.measure(verdicts, "txn_id")
    return hot_keys.join(verdicts, transactions, "inner", spread_by="review_id")
