"""Fraud ring detection: accounts linked by attempts with the same incorrect card details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.components import connected_components, with_group_min
from cardrisk.operators.joins import HotKeys
from cardrisk.sources.workspace import materialize

_CARD_DETAIL_COLUMNS = ["cvv", "card_information"]


def find_account_rings(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each ring member with ``ring_id`` (the smallest account number) and ``ring_size``."""
    mismatches = materialize(_find_mismatched_details(transactions, accounts))
    # Link accounts that share details to the smallest account in the group, avoiding pairwise edges.
    edges = with_group_min(mismatches, _CARD_DETAIL_COLUMNS, "account_number").select(
        "account_number", "smallest"
    )
    members = connected_components(edges).toDF("account_number", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    with_sizes = HotKeys.measure(members, "ring_id").join(
        members, ring_sizes, "inner", "account_number"
    )
    return with_sizes.select("account_number", "ring_id", "ring_size")


def _find_mismatched_details(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct, non-null card details that don't match their account's record."""
    entered_details = (
        transactions.select("account_number", *_CARD_DETAIL_COLUMNS).dropna().distinct()
    )
    # Joining on all three columns avoids skew, even for an account with very many attempts.
    return entered_details.join(accounts, entered_details.columns, "anti")
