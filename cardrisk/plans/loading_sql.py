"""DuckDB SQL for the loading queries."""

from cardrisk.schema import BIGINT, BOOLEAN, DOUBLE, TEXT, TIMESTAMP_NTZ, TRANSACTIONS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_CAST_TEMPLATES = {
    TEXT: "{0}",
    BIGINT: "CASE WHEN {0} SIMILAR TO '-?[0-9]+' THEN try_cast({0} AS BIGINT) END",
    DOUBLE: """CASE WHEN {0} SIMILAR TO '-?[0-9]+([.][0-9]+)?'
                     AND try_cast(split_part({0}, '.', 1) AS BIGINT) IS NOT NULL
                    THEN try_cast({0} AS DOUBLE) END""",
    TIMESTAMP_NTZ: """CASE WHEN length({0}) = 19 AND CAST(try_cast({0} AS TIMESTAMP) AS VARCHAR) = {0}
                  THEN try_cast({0} AS TIMESTAMP) END""",
    BOOLEAN: """CASE WHEN lower({0}) IN ('1', 'true') THEN true
                     WHEN lower({0}) IN ('0', 'false') THEN false END""",
}
_TYPED_COLUMNS = ", ".join(
    f"{_CAST_TEMPLATES[field.dataType].format(f'fields[{position}]')} AS {field.name}"
    for position, field in enumerate(TRANSACTIONS, start=1)
)
_FIRST_INVALID_COLUMN_CASES = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(TRANSACTIONS.names, start=1)
)
_COLUMNS = ", ".join(TRANSACTIONS.names)

PARSED_LINES = f"""
WITH records AS (
    SELECT line_id, file_name,
           regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{20}}') AS well_formed,
           [nullif(CASE WHEN f[2] = '"' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}')] AS fields
    FROM card_export_lines
    WHERE line_text <> '' AND split_part(line_text, ',', 1) NOT IN ('txn_id', '"txn_id"')
), typed AS (
    SELECT *, {_TYPED_COLUMNS} FROM records
), faults AS (
    SELECT *, CASE {_FIRST_INVALID_COLUMN_CASES} END AS unfit,
           CASE WHEN fields[1] IS NULL THEN 'txn_id'
                WHEN fields[2] IS NULL THEN 'txn_ts' END AS missing
    FROM typed
)
SELECT {_COLUMNS}, line_id, file_name,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN missing IS NOT NULL THEN 'missing_key'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN well_formed THEN coalesce(missing, unfit) END AS bad_column
FROM faults
"""

ACCEPTED_LINES = f"SELECT {_COLUMNS} FROM ({PARSED_LINES}) WHERE reason IS NULL"

REJECTED_LINES = f"""
SELECT line_id, file_name, reason, bad_column FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
"""

LATEST_LINES = f"""
SELECT {_COLUMNS}, line_id, file_name FROM ({PARSED_LINES}) WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY txn_id)
"""

LATEST_VERDICTS = """
SELECT * FROM outcome_reviews WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""

LABEL_CHANGES = f"""
SELECT txn_id, t.outcome AS previous_outcome, coalesce(v.outcome, t.outcome) AS outcome,
       review_id, note,
       CASE WHEN review_id IS NULL THEN 'unreviewed' WHEN t.outcome IS NULL THEN 'labelled'
            WHEN t.outcome = v.outcome THEN 'confirmed' ELSE 'reversed' END AS label_change
FROM (SELECT DISTINCT txn_id, outcome FROM card_transactions) t
LEFT JOIN ({LATEST_VERDICTS}) v USING (txn_id)
"""
