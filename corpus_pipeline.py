"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the directory of input tables. Its
result is written as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so
losing an executor never forces earlier stages to be recomputed.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.frames import read_table, materialize
from cardrisk.llm.jaccard_join import drop_near_duplicates
from cardrisk.llm.line_dedup import drop_repeated_lines
from cardrisk.llm.mixing import explode_copies
from cardrisk.llm.queries import (
    build_segmentation_report,
    build_standard_mix,
    train_standard_toxicity_model,
)
from cardrisk.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Each row is classified on its full text, regardless of its id. Null and empty texts are kept.
    Like every stage, this ignores extra columns and returns an empty result for empty input.
    """
    scored = train_standard_toxicity_model(spark, sf_dir).score(
        docs.select(DOCUMENT_COLUMNS)
    )
    is_toxic = (F.col("predicted") == 1) & (F.col("text") != "")
    return scored.filter(~is_toxic.eqNullSafe(True)).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more document ids from all but the largest.

    ``n_chars`` is recomputed. Every row is kept, including duplicates and rows that lose all their
    lines. Null text stays null.
    """
    cleaned = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8. Exact
    duplicate rows are kept once. Texts that are null or have no words never match and are all kept.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix, emitting each row zero, one or two times.

    Null is treated as a separate source, and duplicate rows are sampled together. A text with no
    words is emitted only as many times as its entire source is repeated.
    """
    return explode_copies(build_standard_mix(docs.select(DOCUMENT_COLUMNS))).select(
        DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each row's full text.

    Duplicate rows get the same two encodings. Empty text yields one encoding with no pieces, and
    null text yields none.
    """
    return build_segmentation_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
