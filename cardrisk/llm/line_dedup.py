"""Line-level deduplication to remove boilerplate: long lines shared by many documents.

Only line hashes and positions are shuffled. The positions to drop are joined back to each document,
which is then rebuilt from its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import (
    enrich_from_lookup,
    document_key,
    repartition_small_input,
    materialize,
)
from cardrisk.llm.text import WHITE_SPACE, ascii_lower, bind_once, null_to_empty
from cardrisk.operators.joins import lookup_join


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return every row with cleaned ``text``, its original ``n_lines``, and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of whitespace and
    ASCII-lowercased. If a key has at least ``min_chars`` characters and occurs under at least
    ``min_docs`` distinct IDs, its lines are dropped from all but the largest of those IDs.

    Null or empty text counts as one empty line and is unchanged; a text with every line dropped
    becomes empty. Rows that share an ID count as one document, but each is cleaned and returned.
    Null is treated as the smallest ID. Texts are never truncated, and empty input produces empty
    output. Other columns pass through unless their names collide with an output column.
    """
    lines = materialize(_hash_lines(docs, min_chars), "lines")
    docs_by_digest = lines.select("digest", "key.doc_id").distinct().groupBy("digest")
    doc_counts = docs_by_digest.agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    repeated_lines = materialize(
        doc_counts.filter(F.col("n_docs") >= min_docs).drop("n_docs"), "repeated-lines"
    )

    salted = lines.withColumn("salt", F.xxhash64("key", "position"))
    dropped_lines = (
        lookup_join(
            salted, repeated_lines, ["digest"], "inner", spread_by="salt", width=3
        )
        .filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    row_width = 8 + F.size("positions") / 4
    return enrich_from_lookup(
        docs,
        document_key(),
        materialize(dropped_lines, "lost-lines"),
        _build_cleaned_columns,
        row_width,
    )


def _lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and 128-bit digest of each line long enough to be deduplicated."""
    keyed_docs = repartition_small_input(docs).select(
        document_key().alias("key"), "text"
    )
    lines = keyed_docs.select("key", F.posexplode(_lines()).alias("position", "line"))
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.unhex(F.md5(ascii_lower(trimmed))).alias("digest")
    return lines.filter(F.length(trimmed) >= min_chars).select(
        "key", "position", digest
    )


def _build_cleaned_columns(found: Column) -> dict[str, Column]:
    dropped_positions = found["positions"]

    def filter_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.transform(positions, lambda position: lines[position])

    cleaned_text = F.array_join(bind_once(_lines(), filter_lines), "\n")
    return {
        "text": F.when(dropped_positions.isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(_lines()).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast(
            "bigint"
        ),
    }
