"""Read and write CSV files of transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardrisk.schema import (
    AGE,
    ATTRIBUTES,
    BIGINT,
    MONEY_ATTRIBUTES,
    TEXT,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    struct,
)
from cardrisk.sources.folders import Folder

# Escape sequences used in partitioned exports for characters that a text file line cannot preserve
# (line breaks, a byte order mark). The first entry escapes the escape character itself.
_ESCAPES = {"\x1b": "\x1be", "\n": "\x1bn", "\r": "\x1br", "\ufeff": "\x1bb"}
# A URL-encoded name up to this length is still a valid directory name after Spark escapes it again.
_MAX_FOLDER_NAME_LENGTH = 80
# URL encoding escapes this character, so it can safely prefix partition values that are digests.
_DIGEST_SEPARATOR = "~"

# Maps the headers of a bank's flat card extract, in file order, to this library's column names.
EXTRACT_COLUMN_MAPPING = {
    "AcountNumber": "account_number",
    "CVV": "cvv",
    "CardInformation": "card_information",
    "CustomerAge": "customer_age",
    "Gender": "gender",
    "Marital Status": "marital_status",
    "Cards": "cards",
    "CardColour": "card_colour",
    "CardType": "card_type",
    "TransactionType": "transaction_type",
    "Domain": "txn_domain",
    "ATM": "atm",
    "POSWEBLimit": "pos_web_limit",
    "CreditLimit": "credit_limit",
    "Amount": "amount",
    "AverageIncomeExpendicture": "average_income_expenditure",
    "NewBalance": "new_balance",
    "OldBalance": "old_balance",
    "Outcome": "outcome",
}


@dataclass(frozen=True)
class ExportFolder:
    """A directory of CSV exports, read as rows of ``file_name`` and ``line_text``.

    Each export is a single file or, if ``in_parts``, a ``file_name=<name>`` partition of part files.
    A name too long for a directory is stored as each line's first field, and its digest is used as
    the partition value.
    """

    folder: Folder
    in_parts: bool = False

    def add(self, lines: DataFrame) -> None:
        """Append lines, partitioned by ``file_name``. Each task writes its own part files."""
        if not self.in_parts:
            raise ValueError("Exports can only be written in parts.")
        text = F.coalesce("line_text", F.lit(""))
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        encoded_name = F.url_encode("file_name")
        is_too_long = F.length(encoded_name) > _MAX_FOLDER_NAME_LENGTH
        digest = F.concat(F.lit(_DIGEST_SEPARATOR), F.sha2(encoded_name, 256))
        output_df = lines.select(
            F.concat_ws(",", F.when(is_too_long, encoded_name), text).alias("value"),
            F.when(is_too_long, digest).otherwise(encoded_name).alias("file_name"),
        )
        output_df.write.mode("append").partitionBy("file_name").text(self.folder.path)

    def read(self) -> DataFrame:
        lines = self._lines(self.folder.spark.read)
        # With no partition directories, Spark would treat file_name as a data column of the files.
        return lines if self.folder.has_data() else lines.limit(0)

    def stream(self, **options: str) -> DataFrame:
        """Stream the lines of each new file. ``options`` are passed to Spark's file source."""
        self.folder.create()
        return self._lines(self.folder.spark.readStream.options(**options))

    def _lines(self, reader) -> DataFrame:
        if not self.in_parts:
            raw_df = reader.schema(struct(value=TEXT)).text(self.folder.path)
            # The file name comes from a URI, where a plus sign is literal, not an encoded space.
            name = F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            )
            return raw_df.select(
                name.alias("file_name"), F.col("value").alias("line_text")
            )
        partitioned_df = reader.schema(struct(value=TEXT, file_name=TEXT)).text(
            self.folder.path
        )
        # Spark reads an empty partition value back as null.
        name = F.coalesce("file_name", F.lit(""))
        fields = F.when(name.startswith(_DIGEST_SEPARATOR), F.split("value", ",", 2))
        fields = fields.otherwise(F.array(name, "value"))
        return partitioned_df.select(fields.alias("fields")).select(
            F.url_decode(F.col("fields")[0]).alias("file_name"),
            _unescape_line(F.col("fields")[1]).alias("line_text"),
        )


def _unescape_line(line: Column) -> Column:
    text = line
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.when(line.contains("\x1b"), text).otherwise(line)


def normalize_extract(df: DataFrame) -> DataFrame:
    """Rename flat extract columns, cast the label to boolean and add ``txn_id`` if it is missing.

    Generated ids depend on how the input is partitioned, so save the result before relying on
    them. A DataFrame that already has this library's schema is returned unchanged.
    """
    column_mapping = {
        variant: name
        for header, name in EXTRACT_COLUMN_MAPPING.items()
        for variant in (header, header.replace(" ", "_"))
    }
    df = df.withColumnsRenamed(column_mapping)
    if "outcome" in df.columns:
        df = df.withColumn("outcome", F.col("outcome").cast("boolean"))
    if "txn_id" not in df.columns:
        df = df.withColumn("txn_id", F.monotonically_increasing_id())
    return df


def read_flat_extract(
    spark: SparkSession, path: str, money: DataType = BIGINT, multi_line: bool = False
) -> DataFrame:
    """Read a flat card extract as transactions, failing on a header mismatch or malformed value.

    Empty fields are null, as is ``txn_ts``: the extract has no timestamps or keys. ``money`` is the
    data type of amounts, limits and balances. With ``multi_line``, quoted values may contain line
    breaks; Spark then reads each file in one task, so split a large extract into many files.
    """
    types = {name: TRANSACTIONS[name].dataType for name in ATTRIBUTES}
    # Casting accepts more formats than the CSV reader does, such as 1 for true and nan for NaN.
    types |= dict.fromkeys(MONEY_ATTRIBUTES, money) | {AGE: TEXT, "outcome": TEXT}
    csv_schema = struct(
        **{header: types[name] for header, name in EXTRACT_COLUMN_MAPPING.items()}
    )
    raw_df = spark.read.option("multiLine", multi_line).csv(
        path, csv_schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    derived_cols = {
        AGE: F.col(AGE).cast("double"),
        "txn_ts": F.lit(None).cast(TIMESTAMP_NTZ),
    }
    return (
        normalize_extract(raw_df).withColumns(derived_cols).select(*TRANSACTIONS.names)
    )
