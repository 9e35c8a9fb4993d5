"""Predefined corpus queries. Each takes a Spark session and the input table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.frames import read_table
from cardrisk.llm.jaccard_join import similarity_classes
from cardrisk.llm.license_rules import RULES, LicenseRule
from cardrisk.llm.licenses import scan_licenses
from cardrisk.llm.line_dedup import drop_repeated_lines
from cardrisk.llm.mixing import assign_cyclic_weights, mix_sources
from cardrisk.llm.segmentation import sample_segmentations
from cardrisk.llm.text import null_to_empty
from cardrisk.llm.toxicity import ToxicityModel, train_toxicity

# Phrases the license report always includes, even when an overlapping match suppresses them.
BASE_PHRASES = (
    LicenseRule.phrase("mit", "under the mit license", keyword="mit"),
    LicenseRule.phrase("apache-2", "apache license version 2", keyword="apache"),
    LicenseRule.phrase("cc-by-nc", "cc by nc", keyword="nc"),
)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    docs = read_table(spark, sf_dir, "documents")
    return similarity_classes(docs, shingle_words=3, threshold=0.9)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each document."""
    return build_segmentation_report(read_table(spark, sf_dir, "documents"))


def build_segmentation_report(docs: DataFrame) -> DataFrame:
    """Report each row's samples, the first one's length, and whether all decode to the text."""
    return sample_segmentations(docs).select(
        "doc_id",
        F.size("samples").alias("n_samples"),
        F.array_size(F.get("samples", 0)["ids"]).alias("n_pieces"),
        F.forall("samples", lambda sample: sample["round_trip"]).alias("round_trip"),
        "samples",
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2 to 150% of the word count, capped at two copies."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), scale=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mixed = build_standard_mix(read_table(spark, sf_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents; report counts and a text hash."""
    cleaned = drop_repeated_lines(
        read_table(spark, sf_dir, "documents"), min_chars=40, min_docs=5
    )
    digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def is_held_out() -> Column:
    """Flag the 20% holdout set, whose labels must not be used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_standard_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being toxic."""
    scored = train_standard_toxicity_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of the base phrases."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents"), (*BASE_PHRASES, *RULES)
    )
    base_detections = F.filter(
        "detections", lambda detection: detection.rule < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _format_labels(F.col("base.label")).alias("base_labels"),
        _format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
