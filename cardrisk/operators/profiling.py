"""Column-level profiling for any table. Duplicate rows are counted and NaN is treated as missing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardrisk.functions.values import is_integer_column, nan_to_null, explode_records
from cardrisk.sources.tables import create_literal_df

HISTOGRAM_BINS = 10
# Each column's values are hashed into disjoint shards whose distinct counts are summed. The shards
# are merged in parallel, and their errors partly cancel, leaving about 0.6% overall.
_DISTINCT_SHARDS = 16
_DISTINCT_SHARD_ERROR = 0.025
_PREVIEW_OVERFETCH_FACTOR = 4
_DESCRIBE_SCHEMA = (
    "column_name string, n_values bigint, mean_value double, stddev_value double, "
    "min_value double, max_value double, min_text string, max_text string"
)


def profile_columns(df: DataFrame, key: str) -> DataFrame:
    """Return each column's type and missing count, plus the table's row and distinct key counts."""
    n_keys = df.agg(F.count_distinct(key)).scalar()
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count(nan_to_null(df, name)) for name in df.columns)).alias(
            "n_known"
        ),
    )
    return counts.select(
        "n_rows", F.posexplode("n_known").alias("column_index", "n_known")
    ).select(
        F.lit(df.columns)[F.col("column_index")].alias("column_name"),
        "column_index",
        F.lit([dtype for _, dtype in df.dtypes])[F.col("column_index")].alias(
            "data_type"
        ),
        "n_rows",
        n_keys.alias("n_keys"),
        (F.col("n_rows") - F.col("n_known")).alias("n_missing"),
    )


def compute_content_digest(df: DataFrame) -> str:
    """Return a checksum of the rows that is independent of row order and file layout."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    hash_inputs = (
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    )
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    ).first()
    return f"{n_rows}:{int(hash_sum or 0) % 2**64:016x}"


def preview(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Return the deduplicated rows for the ``n_keys`` smallest keys.

    Only the key column is read in full, and it is not shuffled. One pass is enough unless heavily
    duplicated keys fill the fetched batch.
    """
    smallest_keys, remaining = [], df.select(key)
    while len(smallest_keys) < n_keys and (
        batch := remaining.orderBy(key).take(_PREVIEW_OVERFETCH_FACTOR * n_keys)
    ):
        smallest_keys += sorted({value for (value,) in batch})
        remaining = remaining.filter(F.col(key) > smallest_keys[-1])
    return df.filter(F.col(key).isin(smallest_keys[:n_keys])).distinct()


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, min and max, plus mean and sample stddev for numeric columns."""
    values = df.select(*(nan_to_null(df, name).alias(name) for name in columns))
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_stats = [
        {
            "column_name": F.lit(name),
            "n_values": F.count(name),
            "mean_value": F.avg(name).cast("double"),
            "stddev_value": F.stddev_samp(name),
            "min_value": F.min(name).cast("double"),
            "max_value": F.max(name).cast("double"),
        }
        for name in numeric_cols
    ]
    text_stats = [
        {
            "column_name": F.lit(name),
            "n_values": F.count(name),
            "min_text": F.min(name).cast("string"),
            "max_text": F.max(name).cast("string"),
        }
        for name in columns
        if name not in numeric_cols
    ]
    # Aggregate separately, because string min/max would disable codegen for a combined aggregate.
    report = create_literal_df(df.sparkSession, [], _DESCRIBE_SCHEMA)
    for stats in filter(None, (numeric_stats, text_stats)):
        stats_df = values.select(explode_records(stats))
        report = report.unionByName(stats_df, allowMissingColumns=True)
    return report


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    hashes = [
        F.when(nan_to_null(df, name).isNotNull(), F.xxhash64(name)) for name in columns
    ]
    shard_counts = (
        df.select(F.posexplode(F.array(*hashes)).alias("position", "value_hash"))
        .dropna()
        .groupBy(
            "position", F.pmod("value_hash", F.lit(_DISTINCT_SHARDS)).alias("shard")
        )
        .agg(
            F.count("*").alias("n_values"),
            F.approx_count_distinct("value_hash", _DISTINCT_SHARD_ERROR).alias(
                "approx_distinct"
            ),
        )
        .drop("shard")
    )
    zero_counts = create_literal_df(
        df.sparkSession, ((i, 0, 0) for i in range(len(columns))), shard_counts.schema
    )
    return (
        shard_counts.union(zero_counts)
        .groupBy(F.lit(list(columns))[F.col("position")].alias("column_name"))
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_values", "approx_distinct")
            )
        )
    )


def _get_column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Return ``(min, max)`` for each column, or ``(0, 0)`` if all its values are missing."""
    range_exprs = [
        F.array(F.min(nan_to_null(df, name)), F.max(nan_to_null(df, name)))
        for name in columns
    ]
    ranges = df.agg(*range_exprs).first()
    return {name: (low or 0, high or 0) for name, (low, high) in zip(columns, ranges)}


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows and fraud per non-empty, equal-width bin between each column's min and max."""

    def build_bin_inputs(name: str, low: float, high: float) -> dict[str, Column]:
        value = nan_to_null(df, name)
        # Subtract before casting, unless that overflows, to preserve precision for large integers.
        offset = F.coalesce(
            F.try_subtract(value, F.lit(low)).cast("double"), value - float(low)
        )
        return {
            "column_name": F.lit(name),
            "value": value.cast("double"),
            "offset": offset,
            "span": F.lit(float(high - low) or 1.0),
        }

    values = explode_records(
        build_bin_inputs(name, *bounds)
        for name, bounds in _get_column_ranges(df, columns).items()
    )
    bin_no = F.least(F.floor(bins * F.col("offset") / F.col("span")), F.lit(bins - 1))
    return (
        df.select("outcome", values)
        .filter(F.isnotnull("value"))
        .groupBy("column_name", bin_no.cast("int").alias("bin_no"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("n_rows"),
            F.count_if("outcome").alias("n_fraud"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Each task pre-aggregates its rows to one set of moments per pair, so very little is shuffled.
    """

    def centre_column(name: str, low: float, high: float) -> Column:
        # Centre before casting to preserve precision for large integers such as account numbers.
        midpoint = (
            (low + high + 1) // 2 if is_integer_column(df, name) else (low + high) / 2
        )
        return (nan_to_null(df, name) - midpoint).cast("double")

    values = F.array(
        *(
            centre_column(name, *bounds)
            for name, bounds in _get_column_ranges(df, columns).items()
        )
    )
    index_pairs = list(combinations(range(len(columns)), 2))
    index_a, index_b = (
        F.lit(list(indices))[F.col("pair_no")] for indices in zip(*index_pairs)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations = (
        df.select(values.alias("values"))
        .withColumn(
            "pair_no", F.explode(F.sequence(F.lit(0), F.lit(len(index_pairs) - 1)))
        )
        .select(
            "pair_no",
            F.col("values")[index_a].alias("a"),
            F.col("values")[index_b].alias("b"),
        )
        .filter(F.isnotnull("a") & F.isnotnull("b"))
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
    )
    column_pairs = create_literal_df(
        df.sparkSession,
        (
            (pair_no, columns[a], columns[b])
            for pair_no, (a, b) in enumerate(index_pairs)
        ),
        "pair_no int, column_a string, column_b string",
    )
    return (
        column_pairs.join(correlations, "pair_no", "left")
        .fillna(0, "n_pairs")
        .drop("pair_no")
    )
