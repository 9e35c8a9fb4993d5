"""Encode transactions as feature vectors, passing numbers through and one-hot encoding text.

Vectors are kept in a compact form with one number per attribute, in which a text attribute is
represented by its level code. They are expanded to one-hot indicators only where needed. Levels
are stored in a DataFrame, so high-cardinality columns are supported.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cardrisk.functions.values import nan_to_null
from cardrisk.operators import joins
from cardrisk.operators.cleaning import impute_and_round_age, compute_column_means
from cardrisk.operators.ordering import add_row_numbers
from cardrisk.schema import (
    AGE,
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    TEXT,
    TEXT_ATTRIBUTES,
    require_transaction_columns,
    struct,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize_to_parquet

# The code of a null or unseen level.
MISSING_LEVEL_CODE = -1
# Up to this many levels are indexed on the driver, which avoids the jobs of a distributed sort.
FEW_LEVELS = 10_000
# Columns with up to this many levels are encoded by a CASE expression, far cheaper than a join.
MAX_INLINE_LEVELS = 32
_LEVELS_SCHEMA = struct(column_name=TEXT, level_value=TEXT, level_code=IntegerType())


@dataclass(frozen=True)
class CategoryLevels:
    """The distinct non-null values of text columns, indexed from 0 in code point order.

    ``counts`` and ``n_bytes`` hold each column's number of levels in ``table`` and their total
    size in bytes.
    """

    table: DataFrame
    counts: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> CategoryLevels:
        distinct_df = (
            df.unpivot([], list(columns), *_LEVELS_SCHEMA.names[:2]).dropna().distinct()
        )
        level_rows = distinct_df.take(FEW_LEVELS + 1) if columns else []
        if len(level_rows) <= FEW_LEVELS:
            levels = {
                name: sorted(row[1] for row in level_rows if row[0] == name)
                for name in columns
            }
            indexed_rows = [
                (name, level, code)
                for name in columns
                for code, level in enumerate(levels[name])
            ]
            table = create_literal_df(df.sparkSession, indexed_rows, _LEVELS_SCHEMA)
            sizes = {
                name: (len(values), len("".join(values).encode()))
                for name, values in levels.items()
            }
        else:
            numbered_df = add_row_numbers(distinct_df, ["column_name"], ["level_value"])
            code = (F.col("row_no") - 1).cast("int").alias("level_code")
            table = materialize_to_parquet(
                numbered_df.select(*distinct_df.columns, code), "levels"
            )
            size_agg = F.struct(F.count("*"), F.sum(F.octet_length("level_value")))
            sizes = dict.fromkeys(columns, (0, 0))
            sizes.update(table.groupBy("column_name").agg(size_agg).collect())
        return cls(table, *({name: sizes[name][i] for name in columns} for i in (0, 1)))

    @classmethod
    def load(cls, folder: Folder) -> CategoryLevels:
        return cls(
            (folder / "levels").read_rows(_LEVELS_SCHEMA),
            **folder.read_json("levels.json"),
        )

    def save(self, folder: Folder) -> None:
        (folder / "levels").replace_rows(self.table)
        folder.write_json(
            "levels.json", {"counts": self.counts, "n_bytes": self.n_bytes}
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``_<column>_code`` for each column; null where its level is null or unseen."""
        lookup_sizes = {
            name: 2 * n + self.n_bytes[name] / 16 for name, n in self.counts.items()
        }
        small_columns = [
            name
            for name, size in lookup_sizes.items()
            if size <= joins.BROADCAST_ROWS / len(lookup_sizes)
        ]
        inline_columns = [
            name for name in small_columns if self.counts[name] <= MAX_INLINE_LEVELS
        ]
        df = df.withColumns(self._listed_codes(inline_columns))
        # The remaining small columns share one lookup table, so it is broadcast only once.
        broadcast_columns = [
            name for name in small_columns if name not in inline_columns
        ]
        broadcast_df = F.broadcast(self._lookup(broadcast_columns))
        for name in broadcast_columns:
            join_condition = _level_key(F.lit(name), name) == F.col(f"_{name}_level")
            df = df.join(
                broadcast_df.toDF(f"_{name}_level", f"_{name}_code"),
                join_condition,
                "left",
            )
        for name in (name for name in self.counts if name not in small_columns):
            keyed_df = df.withColumn("_level", _level_key(F.lit(name), name))
            lookup_df = self._lookup([name]).toDF("_level", f"_{name}_code")
            if df.isStreaming:
                df = keyed_df.join(lookup_df, "_level", "left")
            else:
                salted_df = keyed_df.withColumn("_salt", F.xxhash64(F.struct("*")))
                df = joins.HotKeys.measure(keyed_df, "_level").join(
                    salted_df, lookup_df, "left", "_salt"
                )
        return df.drop(
            "_level", "_salt", *(f"_{name}_level" for name in broadcast_columns)
        )

    def _listed_codes(self, columns: Sequence[str]) -> dict[str, Column]:
        levels = {name: [None] * self.counts[name] for name in columns}
        for name, level, code in self.table.filter(
            F.col("column_name").isin(columns)
        ).collect():
            levels[name][code] = level

        def build_code_expr(name: str) -> Column:
            # Plain comparisons are much faster than an array search or a map lookup.
            case_expr = F.when(F.isnull(name), F.lit(None).cast("int"))
            for code, level in enumerate(levels[name]):
                case_expr = case_expr.when(F.col(name) == level, code)
            return case_expr

        return {f"_{name}_code": build_code_expr(name) for name in columns}

    def _lookup(self, columns: Sequence[str]) -> DataFrame:
        levels_df = self.table.filter(F.col("column_name").isin(columns))
        return levels_df.select(
            _level_key(F.col("column_name"), "level_value"), "level_code"
        )

    def layout(self, attributes: Sequence[str]) -> DataFrame:
        """Return one row per feature, expanding each text attribute into its levels."""
        offset_entries, numeric_rows, offset = [], [], 0
        for name in attributes:
            offset_entries += [F.lit(name), F.lit(offset)]
            numeric_rows += [] if name in self.counts else [(name, None, 0)]
            offset += self.counts.get(name, 1)
        feature_index = F.create_map(*offset_entries)[F.col("column_name")] + F.col(
            "level_code"
        )
        return self.table.union(
            create_literal_df(self.table.sparkSession, numeric_rows, _LEVELS_SCHEMA)
        ).select(
            feature_index.alias("feature_index"),
            "column_name",
            "level_value",
            F.concat_ws("_", "column_name", "level_value").alias("feature_name"),
        )


def _level_key(column_name: Column, level_column: str) -> Column:
    return F.concat(column_name, F.lit("="), level_column)


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each given text column, in position, with a boolean ``<column>_<level>`` per level.

    A null sets no indicator. Non-text columns are left unchanged. Spark column names are
    case-insensitive, so names that differ only in case are suffixed with a hash of their level.
    """
    text_columns = [name for name in columns if df.schema[name].dataType == TEXT]
    levels = sorted(CategoryLevels.learn(df, text_columns).table.collect())

    def encode_column(name: str) -> list[Column]:
        column = F.col(f"`{name.replace('`', '``')}`")
        if name not in text_columns:
            return [column]
        aliases = _build_indicator_names(
            name, [level for column_name, level, _ in levels if column_name == name]
        )
        return [
            column.eqNullSafe(level).alias(alias) for level, alias in aliases.items()
        ]

    encoded_df = df.select(
        *(column for name in df.columns for column in encode_column(name))
    )
    if len({name.lower() for name in encoded_df.columns}) < len(encoded_df.columns):
        raise ValueError("An indicator would have the name of another column.")
    return encoded_df


def _build_indicator_names(column_name: str, levels: Sequence[str]) -> dict[str, str]:
    lowercase_counts = Counter(level.lower() for level in levels)
    indicator_names = {level: f"{column_name}_{level}" for level in levels}
    for level in levels:
        if lowercase_counts[level.lower()] > 1:
            indicator_names[
                level
            ] += f"_{hashlib.sha256(level.encode()).hexdigest()[:8]}"
    return indicator_names


def expand_vectors(vectors_df: DataFrame, n_levels: Mapping[int, int]) -> DataFrame:
    """Expand compact ``features`` into full one-hot encoded vectors.

    ``n_levels`` maps each categorical position to its number of levels. If a row has a second
    compact vector ``toward``, the result is linearly interpolated toward it by the fraction ``gap``.
    """

    def expand(vector_column: str) -> Column:
        segments, offset = [], 0
        for position, cardinality in sorted(n_levels.items()):
            code = f"int({vector_column}[{position}])"
            segments += [
                f"slice({vector_column}, {offset + 1}, {position - offset})"
            ] * (position > offset)
            segments += [
                f"array_repeat(0D, {code})",
                f"array_repeat(1D, int({code} != {MISSING_LEVEL_CODE}))",
                f"array_repeat(0D, {cardinality - 1} - {code})",
            ]
            offset = position + 1
        segments.append(f"slice({vector_column}, {offset + 1}, size({vector_column}))")
        return F.expr(f"concat({', '.join(segments)})")

    if "toward" not in vectors_df.columns:
        return vectors_df.withColumn("features", expand("features"))
    expanded_df = vectors_df.withColumns(
        {name: expand(name) for name in ("features", "toward")}
    )
    interpolated = F.zip_with(
        "features", "toward", lambda a, b: a + F.col("gap") * (b - a)
    )
    return expanded_df.withColumn(
        "features", F.coalesce(interpolated, "features")
    ).drop("toward")


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputes and encodes transactions using the means and levels fitted on the history.

    A fitted encoder also works on streaming DataFrames.
    """

    attributes: list[str]
    means: dict[str, float | None]
    levels: CategoryLevels

    @classmethod
    def fit(
        cls, transactions: DataFrame, exclude: Sequence[str] = ()
    ) -> FeatureEncoder:
        """Learn means and levels. Every attribute becomes a feature unless it is excluded."""
        if unknown := set(exclude) - set(ATTRIBUTES):
            raise ValueError(f"Not attributes: {', '.join(sorted(unknown))}")
        attributes = [name for name in ATTRIBUTES if name not in exclude]
        require_transaction_columns(transactions, attributes)
        numeric_columns = [name for name in attributes if name in NUMERIC_ATTRIBUTES]
        text_columns = [name for name in attributes if name in TEXT_ATTRIBUTES]
        means, levels = run_concurrently(
            transactions.sparkSession,
            lambda: compute_column_means(
                transactions,
                numeric_columns,
                required=[AGE] if AGE in numeric_columns else [],
            ),
            lambda: CategoryLevels.learn(transactions, text_columns),
        )
        return cls(attributes, means, levels)

    @classmethod
    def load(cls, folder: Folder) -> FeatureEncoder:
        return cls(
            **folder.read_json("encoding.json"), levels=CategoryLevels.load(folder)
        )

    def save(self, folder: Folder) -> None:
        self.levels.save(folder)
        folder.write_json(
            "encoding.json", {"attributes": self.attributes, "means": self.means}
        )

    @cached_property
    def layout(self) -> list[Row]:
        """Feature metadata in vector order, used to label a fitted model's per-feature output."""
        return sorted(self.levels.layout(self.attributes).collect())

    @property
    def n_features(self) -> int:
        return sum(self.levels.counts.get(name, 1) for name in self.attributes)

    @property
    def n_levels(self) -> dict[int, int]:
        """The number of levels at each categorical position of a compact vector."""
        return {
            self.attributes.index(name): n for name, n in self.levels.counts.items()
        }

    def with_compact_features(self, transactions: DataFrame) -> DataFrame:
        """Add ``features`` in compact form, imputing missing numeric values with the mean."""
        require_transaction_columns(transactions, self.attributes)
        code_columns = {name: f"_{name}_code" for name in self.levels.counts}

        def encode_attribute(name: str) -> Column:
            if name in code_columns:
                return F.coalesce(code_columns[name], F.lit(MISSING_LEVEL_CODE)).cast(
                    "double"
                )
            return self._number(transactions, name)

        indexed_df = self.levels.with_codes(transactions)
        features = F.array(*map(encode_attribute, self.attributes))
        return indexed_df.withColumn("features", features).drop(*code_columns.values())

    def with_features(self, transactions: DataFrame) -> DataFrame:
        """Add full ``features``, in which null or unseen text sets no indicator."""
        return expand_vectors(self.with_compact_features(transactions), self.n_levels)

    def compact_vectors(self, transactions: DataFrame) -> DataFrame:
        """Return ``txn_id``, ``outcome`` as 1 or 0, and compact ``features``."""
        label = F.col("outcome").cast("int")
        return self.with_compact_features(transactions).select(
            "txn_id", label, "features"
        )

    def labelled_vectors(self, transactions: DataFrame) -> DataFrame:
        """Return ``txn_id``, ``outcome`` as 1 or 0, and full ``features``."""
        return expand_vectors(self.compact_vectors(transactions), self.n_levels)

    def unseen_levels(self) -> Column:
        """Count each row's levels that were not seen during fitting. Requires compact features."""
        unseen_flags = [
            F.isnotnull(self.attributes[position])
            & (F.col("features")[position] == MISSING_LEVEL_CODE)
            for position in self.n_levels
        ]
        return sum((flag.cast("int") for flag in unseen_flags), F.lit(0))

    def _number(self, transactions: DataFrame, name: str) -> Column:
        mean = self.means[name] or 0.0
        value = (
            impute_and_round_age(transactions, mean)
            if name == AGE
            else nan_to_null(transactions, name)
        )
        return F.coalesce(value.cast("double"), F.lit(mean))
