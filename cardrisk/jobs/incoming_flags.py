"""Flag new transactions incrementally, carrying attempt counts over from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.rules import FLAG_COLUMNS
from cardrisk.operators.cleaning import get_ids_in_range
from cardrisk.operators.joins import HotKeys
from cardrisk.operators.rules import (
    SIGNALS_SCHEMA,
    flag_signals,
    get_earliest_attempts,
    compute_rule_signals,
)
from cardrisk.schema import BIGINT, BOOLEAN, struct
from cardrisk.sources.batch_tables import UpsertTable
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import materialize

FLAGS_SCHEMA = struct(
    txn_id=BIGINT, **dict.fromkeys(FLAG_COLUMNS.values(), BOOLEAN), flagged=BOOLEAN
)
_SIGNALS_SCHEMA = struct(*SIGNALS_SCHEMA, is_incoming=BOOLEAN)
_HISTORY_BATCH_ID = -1


class IncomingFlags:
    """A persisted table of rule flags for transactions that arrive after the historical data.

    The only state is each account's four earliest attempts under rules D and E. They determine the
    flag of every other attempt, and they are the only stored rows whose flag late-arriving data
    can change. Each batch is therefore evaluated together with its accounts' earliest attempts
    rather than their full history.
    """

    def __init__(self, folder: Folder, history: DataFrame, accounts: DataFrame):
        self.flags = UpsertTable(folder / "flags", FLAGS_SCHEMA, keys=["txn_id"])
        self._openings = UpsertTable(
            folder / "opening_attempts", _SIGNALS_SCHEMA, keys=["account_number"]
        )
        self._history = history
        self._accounts = accounts

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's flags and any earlier flags that it changes.

        Batch IDs increase from 0. A batch may be replayed, but a given ID must always refer to the
        same rows.
        """
        committed_batch_ids = self._openings.batch_ids()
        if batch_id in committed_batch_ids:
            return
        if _HISTORY_BATCH_ID not in committed_batch_ids:
            self._start_from_history()
        hot_keys = HotKeys.measure(batch_df, "account_number")
        previous_ids = self.flags.read(before=batch_id).select("txn_id")
        seen_ids = get_ids_in_range(
            previous_ids.union(self._history.select("txn_id")), batch_df
        )
        new_signals = compute_rule_signals(batch_df, self._accounts, hot_keys).join(
            seen_ids, "txn_id", "anti"
        )
        previous_signals = self._openings.read(before=batch_id).join(
            batch_df.select("account_number").distinct(), "account_number", "semi"
        )
        signals = materialize(
            new_signals.withColumn("is_incoming", F.lit(True)).unionByName(
                previous_signals
            )
        )
        self.flags.write(
            flag_signals(signals, hot_keys).filter("is_incoming"), batch_id
        )
        self._keep_openings(signals, batch_id)

    def _start_from_history(self) -> None:
        hot_keys = HotKeys.measure(self._history, "account_number")
        signals = compute_rule_signals(self._history, self._accounts, hot_keys)
        self._keep_openings(
            signals.withColumn("is_incoming", F.lit(False)), _HISTORY_BATCH_ID
        )

    def _keep_openings(self, signals: DataFrame, batch_id: int) -> None:
        earliest_attempts = (
            get_earliest_attempts(signals).select(*signals.columns).distinct()
        )
        self._openings.write(earliest_attempts, batch_id)
