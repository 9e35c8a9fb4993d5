"""Deduplication, missing-value imputation and selection of rows usable for training."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import nan_to_null
from cardrisk.operators.joins import can_broadcast
from cardrisk.schema import AGE, NUMERIC_ATTRIBUTES, TEXT
from cardrisk.sources.workspace import materialize_to_parquet


def deduplicate_transactions(
    transactions: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select ``txn_id`` and the given columns, with one row per transaction.

    Rows that share a ``txn_id`` are identical, so only the selected columns need to be compared and
    shuffled. Partial aggregation removes each task's duplicates before the shuffle, however many
    there are.
    """
    df = transactions.select("txn_id", *columns)
    # Deduplicating on the key alone is cheaper and saves a shuffle in a later join, but string
    # columns would force a sort-based aggregation over all rows.
    has_string_cols = any(field.dataType == TEXT for field in df.schema)
    return df.distinct() if has_string_cols else df.dropDuplicates(["txn_id"])


def get_ids_in_range(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct ``txn_id`` values of ``existing_df`` within the ID range of ``new_df``.

    IDs increase as transactions are posted, so the filter lets the scan skip most of a long history.
    """
    min_id, max_id = new_df.agg(F.min("txn_id"), F.max("txn_id")).first()
    in_range = F.col("txn_id").between(F.lit(min_id), F.lit(max_id))
    return deduplicate_transactions(existing_df.filter(in_range))


def compute_column_means(
    df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
) -> dict[str, float | None]:
    """Return each column's mean, ignoring null and NaN, or ``None`` if all its values are missing.

    Raises ``ValueError`` if ``df`` is not empty and a ``required`` column has only missing values.
    """
    mean_exprs = [F.avg(nan_to_null(df, name)).cast("double") for name in columns]
    n_rows, *values = df.agg(F.count("*"), *mean_exprs).first()
    means = dict(zip(columns, values))
    all_null_cols = [name for name in required if means[name] is None]
    if n_rows and all_null_cols:
        raise ValueError(
            f"No known value to fill gaps with in: {', '.join(all_null_cols)}"
        )
    return means


def fill_missing(df: DataFrame, col_name: str, mean: float | None) -> Column:
    """Return the column with null and NaN replaced by ``mean``, cast to the column's type."""
    return F.coalesce(
        nan_to_null(df, col_name), F.lit(mean).cast(df.schema[col_name].dataType)
    )


def impute_and_round_age(transactions: DataFrame, mean: float | None) -> Column:
    """Impute missing ages with ``mean`` and round to whole years, with halves away from zero."""
    age = fill_missing(transactions, AGE, mean)
    # F.round converts through a decimal string and is slow, so skip it for whole numbers.
    return F.when(age == F.rint(age), age).otherwise(F.round(age))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN in each of the given columns with that column's mean."""
    means = compute_column_means(df, columns, required=columns)
    return df.withColumns(
        {name: fill_missing(df, name, means[name]) for name in columns}
    )


def clean_ages(transactions: DataFrame) -> DataFrame:
    """Fill missing ages with the table's mean age and round all ages."""
    mean = compute_column_means(transactions, [AGE], required=[AGE])[AGE]
    return transactions.withColumn(AGE, impute_and_round_age(transactions, mean))


def is_complete() -> Column:
    """Check that all numeric attributes are non-null, except age, which is imputed."""
    return reduce(
        operator.and_, (F.isnotnull(name) for name in NUMERIC_ATTRIBUTES if name != AGE)
    )


def is_usable() -> Column:
    """Check that the transaction is complete and labelled."""
    return is_complete() & F.isnotnull("outcome")


def get_usable_rows(transactions: DataFrame) -> DataFrame:
    """Return the distinct transactions that are usable for training and testing."""
    return transactions.filter(is_usable()).distinct()


def get_reusable_training_rows(transactions: DataFrame) -> DataFrame:
    """Return the ``get_usable_rows`` result for a stored table in a form that is cheap to reread.

    Rows with a unique ID need no deduplication and are read directly from the source. Only the rest
    are shuffled and materialized, unless their IDs are too many to broadcast; then all rows are.
    """
    id_hash = F.xxhash64("txn_id")
    counts = transactions.groupBy(id_hash.alias("_repeated")).count()
    duplicate_keys = materialize_to_parquet(
        counts.filter(F.col("count") > 1).drop("count"), "repeated"
    )
    if not can_broadcast(duplicate_keys):
        return materialize_to_parquet(get_usable_rows(transactions), "usable")
    unique_df, duplicates_df = (
        transactions.join(
            F.broadcast(duplicate_keys), id_hash == F.col("_repeated"), how
        )
        for how in ("anti", "semi")
    )
    return unique_df.filter(is_usable()).union(
        materialize_to_parquet(get_usable_rows(duplicates_df), "usable")
    )
