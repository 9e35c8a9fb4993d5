"""Unsupervised anomaly ranking of new transactions against the transaction history.

Each attribute gets a surprisal based on how rare its value is in the history, as in the
histogram-based outlier score (Goldstein and Dengel, 2012). The amount is also compared with the
account's own baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import nan_to_null, explode_records
from cardrisk.operators.cleaning import deduplicate_transactions
from cardrisk.operators.joins import HotKeys, lookup_join
from cardrisk.operators.ordering import add_row_numbers
from cardrisk.schema import ATTRIBUTES, IDENTIFIERS, TEXT_ATTRIBUTES
from cardrisk.sources.workspace import materialize

SCORED_ATTRIBUTES = [name for name in ATTRIBUTES if name not in IDENTIFIERS]
ANOMALY_REASONS = [*SCORED_ATTRIBUTES, "amount_for_account", "new_account"]
# Below 1, so that an unseen bin is rarer than any bin observed in the history.
_UNSEEN_PSEUDOCOUNT = 0.5
_BINS_PER_DOUBLING = 2
# Degrees of freedom of the Student's t distribution assumed for an account's log amounts.
_BASELINE_PRIOR_DOF = 4
# For an account with n historical amounts, this value divided by n is added to the variance.
_BASELINE_VARIANCE_INFLATION = 2.0
# An account with no history scores like an amount this many standard deviations from the baseline.
_NEW_ACCOUNT_DEVIATIONS = 3.0


def rank_anomalies(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each new transaction with its ``unusual_score``, ``main_reason`` and 1-based rank.

    The score is the Euclidean norm of the surprisals, so one extreme value outweighs several mildly
    rare ones. The reason is an attribute name, ``amount_for_account`` or ``new_account``.
    """
    output_cols = ["txn_id", "account_number", "amount"]
    new_txns = deduplicate_transactions(incoming, "account_number", *SCORED_ATTRIBUTES)
    hot_keys = HotKeys.measure(incoming, "account_number")
    with_baselines = hot_keys.join(
        new_txns.select(*output_cols),
        _compute_account_baselines(history),
        "left",
        spread_by="txn_id",
    )
    surprisals = _compute_attribute_surprisals(
        history, new_txns, output_cols
    ).unionByName(with_baselines.select(*output_cols, *_account_surprisal_columns()))
    scored = surprisals.groupBy(*output_cols).agg(
        F.sqrt(F.sum(F.pow("surprise", 2))).alias("unusual_score"),
        F.lit(ANOMALY_REASONS)[F.max_by("reason_no", "surprise")].alias("main_reason"),
    )
    ranked = add_row_numbers(scored, [], [F.desc("unusual_score"), "txn_id"])
    return ranked.withColumnRenamed("row_no", "unusual_rank").drop("n_rows")


def _signed_log_scale(value: Column) -> Column:
    """Apply a signed log transform, which is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def _bin_attributes(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot to one row per attribute, binning text by exact value and numbers on a log scale."""
    values = explode_records(
        {
            "reason_no": F.lit(reason_no),
            "text": F.col(name) if name in TEXT_ATTRIBUTES else F.lit(None),
            "number": (
                F.lit(None)
                if name in TEXT_ATTRIBUTES
                else nan_to_null(df, name).cast("double")
            ),
        }
        for reason_no, name in enumerate(SCORED_ATTRIBUTES)
    )
    log_bin = F.floor(
        _signed_log_scale(F.col("number")) * (_BINS_PER_DOUBLING / math.log(2))
    )
    bin_id = F.xxhash64("text", log_bin).alias("bin_id")
    return df.select(*keep_cols, values).select(*keep_cols, "reason_no", bin_id)


def _compute_attribute_surprisals(
    history: DataFrame, new_txns: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Compute ``ln(largest bin count / own bin count)`` for each new row and attribute."""
    binned_history = _bin_attributes(
        deduplicate_transactions(history, *SCORED_ATTRIBUTES)
    )
    histogram = materialize(binned_history.groupBy("reason_no", "bin_id").count())
    max_count_rows = sorted(
        histogram.groupBy("reason_no").agg(F.max("count")).collect()
    )
    max_counts = F.lit(
        [count for _, count in max_count_rows] or [1] * len(SCORED_ATTRIBUTES)
    )
    rarity = max_counts[F.col("reason_no")] / F.coalesce(
        "count", F.lit(_UNSEEN_PSEUDOCOUNT)
    )
    join_keys = ["reason_no", "bin_id"]
    with_counts = lookup_join(
        _bin_attributes(new_txns, *keep_cols),
        histogram,
        join_keys,
        "left",
        "txn_id",
        width=2,
    )
    return with_counts.select(*keep_cols, "reason_no", F.ln(rarity).alias("surprise"))


def _compute_account_baselines(history: DataFrame) -> DataFrame:
    """Compute each account's mean log amount and its variance, inflated for small samples."""
    log_amount = _signed_log_scale(F.col("amount"))
    variance = F.var_pop(log_amount) + F.try_divide(
        F.lit(_BASELINE_VARIANCE_INFLATION), F.count(log_amount)
    )
    return (
        deduplicate_transactions(history, "account_number", "amount")
        .groupBy("account_number")
        .agg(
            F.count("*").alias("n_past"),
            F.avg(log_amount).alias("usual"),
            variance.alias("variance"),
        )
    )


def _account_surprisal_columns() -> list[Column]:
    """Build ``reason_no`` and ``surprise`` for rows already joined with their account baseline."""
    is_new_account = F.isnull("n_past")
    z_score = (_signed_log_scale(F.col("amount")) - F.col("usual")) / F.sqrt("variance")
    deviations = F.coalesce(
        F.when(is_new_account, _NEW_ACCOUNT_DEVIATIONS), z_score, F.lit(0.0)
    )
    surprisal = (
        (_BASELINE_PRIOR_DOF + 1)
        / 2
        * F.log1p(F.pow(deviations, 2) / _BASELINE_PRIOR_DOF)
    )
    reason_no = F.when(is_new_account, ANOMALY_REASONS.index("new_account")).otherwise(
        ANOMALY_REASONS.index("amount_for_account")
    )
    return [reason_no.alias("reason_no"), surprisal.alias("surprise")]
