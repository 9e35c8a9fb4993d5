"""Expressions that split CSV export lines into fields and parse them into typed values.

Spark's CSV reader tolerates stray quotes, spaces around numbers and loosely formatted timestamps.
In an export these indicate corruption, so the expressions here parse strictly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardrisk.schema import BIGINT, BOOLEAN, DOUBLE, TEXT, TIMESTAMP_NTZ

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED = '(?:[^"]++|"")*+'
_PLAIN = '[^",]*+'
_FIELD = f'(?:"{_QUOTED}"|{_PLAIN})'
_VALID_QUOTING = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?+((?<="){_QUOTED}|{_PLAIN})"?+,'
_HEADER = r'\A(?:txn_id|"txn_id")(?:,|\z)'
_FORMATS = {
    BIGINT: r"\A-?[0-9]++\z",
    DOUBLE: r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    TIMESTAMP_NTZ: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    BOOLEAN: r"(?i)\A(?:1|0|true|false)\z",
}


def is_record(line: Column) -> Column:
    """Check whether the line is a data record, meaning it is not null, empty or a header."""
    return (line != "") & ~line.rlike(_HEADER)


def split_fields(line: Column) -> Column:
    """Split the line into fields and strip enclosing quotes; null if the quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_QUOTING), fields
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as ``data_type``; null if it is empty, malformed or out of range."""
    if data_type == TEXT:
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    is_valid = field.rlike(_FORMATS[data_type])
    if data_type == DOUBLE:
        is_valid &= F.substring_index(field, ".", 1).try_cast(BIGINT).isNotNull()
    return F.when(is_valid, field.try_cast(data_type))
