"""Rule-based alerts on the transaction feed.

Keying state by account would skew all of a pooled account's rows into one task. The jobs that count
attempts therefore pre-aggregate each micro-batch to a few rows per account, in parallel, and then
upsert those into a state table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardrisk.functions import rules
from cardrisk.functions.rules import MAX_ALLOWED_ATTEMPTS
from cardrisk.functions.values import explode_matching_conditions
from cardrisk.operators.ordering import top_n_per_group
from cardrisk.operators.rules import find_attempts_by_rule
from cardrisk.schema import BIGINT, TEXT, TIMESTAMP_NTZ, struct
from cardrisk.sources.batch_tables import UpsertTable
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import cached
from cardrisk.streaming.runner import (
    StreamJob,
    build_append_job,
    build_foreach_batch_writer,
    deduplicate_stream,
)

BURST_GAP = timedelta(minutes=10)
_COUNTER_KEYS = ["account_number", "rule_code"]
_COUNTERS_SCHEMA = struct(
    account_number=BIGINT,
    rule_code=TEXT,
    attempts=BIGINT,
    earliest=ArrayType(TIMESTAMP_NTZ),
    last_ts=TIMESTAMP_NTZ,
)
_BURSTS_SCHEMA = struct(
    account_number=BIGINT,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    attempts=BIGINT,
    total_amount=BIGINT,
)


def rule_alerts(feed: DataFrame, folder: Folder) -> StreamJob:
    """Append one row to ``alerts`` per transaction and matching rule (A, B or C)."""
    hits = explode_matching_conditions(
        feed, "rule_code", rules.get_row_level_rules()
    ).select("txn_id", "rule_code", "account_number", "txn_ts", "amount")
    return build_append_job(
        deduplicate_stream(hits, "txn_id", "rule_code"), folder, "alerts"
    )


def build_attempt_alerts_job(
    feed: DataFrame, accounts: DataFrame, folder: Folder
) -> StreamJob:
    """Count each account's attempts under rules D and E, and report counts above the threshold.

    ``alert_ts`` is the time of the first attempt beyond ``MAX_ALLOWED_ATTEMPTS``. It moves earlier
    if an older attempt arrives late.
    """
    counters = UpsertTable(folder / "attempts", _COUNTERS_SCHEMA, _COUNTER_KEYS)

    def upsert_counters(batch_df: DataFrame, batch_id: int) -> None:
        with cached(find_attempts_by_rule(batch_df, accounts)) as attempts:
            counters.write(
                _update_attempt_counters(counters.read(before=batch_id), attempts),
                batch_id,
            )

    def read_alerts() -> DataFrame:
        alert_ts = F.get("earliest", MAX_ALLOWED_ATTEMPTS).alias("alert_ts")
        flagged_df = counters.read().filter(F.col("attempts") > MAX_ALLOWED_ATTEMPTS)
        return flagged_df.select(*_COUNTER_KEYS, "attempts", alert_ts, "last_ts")

    account_txns = feed.filter(F.isnotnull("account_number")).select(
        "txn_id",
        "txn_ts",
        "account_number",
        "cvv",
        "card_information",
        "amount",
        "credit_limit",
    )
    return StreamJob(
        folder,
        build_foreach_batch_writer(
            deduplicate_stream(account_txns, "txn_id"), upsert_counters
        ),
        read_alerts,
    )


def _update_attempt_counters(counters: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return updated counters for only the keys that have new attempts."""
    max_timestamps = MAX_ALLOWED_ATTEMPTS + 1
    totals = attempts.groupBy(*_COUNTER_KEYS).agg(
        F.count("*").alias("attempts"), F.max("txn_ts").alias("last_ts")
    )
    earliest_attempts = top_n_per_group(
        attempts, _COUNTER_KEYS, ["txn_ts"], max_timestamps
    ).select(*_COUNTER_KEYS, F.array("txn_ts").alias("earliest"))
    sorted_timestamps = F.sort_array(F.flatten(F.collect_list("earliest")))
    return (
        counters.join(totals, _COUNTER_KEYS, "semi")
        .unionByName(totals, allowMissingColumns=True)
        .unionByName(earliest_attempts, allowMissingColumns=True)
        .groupBy(*_COUNTER_KEYS)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.slice(sorted_timestamps, 1, max_timestamps).alias("earliest"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def over_limit_bursts(
    feed: DataFrame, folder: Folder, gap: timedelta = BURST_GAP
) -> StreamJob:
    """Sessionize each account's over-limit attempts into bursts of attempts at most ``gap`` apart.

    All bursts are stored, since a late attempt can extend or merge them. The result contains those
    that exceed ``MAX_ALLOWED_ATTEMPTS``, including any that are still open.
    """
    bursts = UpsertTable(
        folder / "bursts", _BURSTS_SCHEMA, keys=["account_number", "last_ts"]
    )

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        cutoff_ts = batch_df.agg((F.min("txn_ts") - F.lit(gap)).cast("string")).first()[
            0
        ]
        # The time filter is pushed down to the scan, so bursts that ended long ago are not read.
        candidates = (
            bursts.read(before=batch_id)
            .filter(
                (F.col("last_ts") >= F.lit(cutoff_ts).cast(TIMESTAMP_NTZ))
                & F.isnotnull("attempts")
            )
            .join(
                batch_df.select("account_number").distinct(), "account_number", "semi"
            )
        )
        merged = _merge_bursts(
            _aggregate_by_time_bucket(batch_df, gap).unionByName(candidates), gap
        )
        # A stored burst merged into one that ends later is overwritten by a null-valued tombstone.
        updates = candidates.select(*bursts.keys).join(
            merged, list(bursts.keys), "full"
        )
        bursts.write(updates, batch_id)

    attempts = feed.filter(F.isnotnull("account_number") & rules.over_limit()).select(
        "txn_id", "account_number", "txn_ts", "amount"
    )
    return StreamJob(
        folder,
        build_foreach_batch_writer(
            deduplicate_stream(attempts, "txn_id"), upsert_bursts
        ),
        lambda: bursts.read().filter(F.col("attempts") > MAX_ALLOWED_ATTEMPTS),
    )


def _aggregate_by_time_bucket(attempts: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate attempts into one partial burst per account and tumbling window of length ``gap``.

    This bounds an account's row count by the number of windows, regardless of its volume.
    """
    time_bucket = F.window("txn_ts", f"{gap // timedelta(microseconds=1)} microseconds")
    return (
        attempts.groupBy("account_number", time_bucket)
        .agg(F.min("txn_ts"), F.max("txn_ts"), F.count("*"), F.sum("amount"))
        .drop("window")
        .toDF(*_BURSTS_SCHEMA.names)
    )


def _merge_bursts(partial_bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each account's partial bursts that overlap or are at most ``gap`` apart."""
    account_window = Window.partitionBy("account_number").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_bursts.withColumn(
            "starts_burst", F.col("first_ts") > prev_max_ts + F.lit(gap)
        )
        .withColumn("burst_no", F.count_if("starts_burst").over(account_window))
        .groupBy("account_number", "burst_no")
        .agg(
            F.min("first_ts"),
            F.max("last_ts"),
            F.sum("attempts"),
            F.sum("total_amount"),
        )
        .drop("burst_no")
        .toDF(*_BURSTS_SCHEMA.names)
    )
