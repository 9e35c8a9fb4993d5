"""Helper expressions for missing values, sums and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType


def is_integer_column(df: DataFrame, col_name: str) -> bool:
    """Check whether the column has an integer type."""
    return isinstance(df.schema[col_name].dataType, IntegralType)


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null in the column, so that aggregates skip both."""
    column = F.col(col_name)
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    return column


def sum_or_zero(col_name: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``; 0 if there are no non-null values."""
    values = F.col(col_name) if where is None else F.when(where, F.col(col_name))
    return F.coalesce(F.sum(values), F.lit(0))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def explode_matching_conditions(
    df: DataFrame, output_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``output_col``."""
    matched_names = [
        F.when(condition, F.lit(name)) for name, condition in conditions.items()
    ]
    return df.withColumn(output_col, F.explode(F.array(*matched_names))).filter(
        F.isnotnull(output_col)
    )
