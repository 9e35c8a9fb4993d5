"""FracMinHash document sketches (Irber et al., 2022).

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with
the text, and all sketches sample the same shingles. The sketch of a union is therefore the union of
the sketches, which allows estimating the containment of a paragraph in a book or an entire source.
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
from cardrisk.llm.text import bind_once, split_words
from cardrisk.operators.joins import lookup_join

SHINGLE_WORDS = 5
SCALE = 8
_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the sketch of the full text as a sorted array of distinct hashes.

    Case and whitespace are ignored, and a text shorter than ``shingle_words`` forms one shingle. A
    null or empty text has an empty sketch. A text with n distinct shingles has an empty sketch with
    probability ``(1 - 1 / scale) ** n``: by default 45% of ten-word texts and 12% of twenty-word
    texts. The sketch depends only on the text, not on ids, duplicate rows or other columns.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be at least 1.")

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (F.get(tokens, start + offset) for offset in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(tokens) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    hashes = bind_once(split_words(F.lower(text)), hash_shingles)
    return F.sort_array(
        F.array_distinct(F.filter(hashes, lambda h: h <= _MAX_HASH // scale))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")


def text_digest(text: Column) -> Column:
    """Hash the text, ignoring case and whitespace, to distinguish texts with empty sketches."""
    return F.md5(F.array_join(split_words(F.lower(text)), " "))


def estimate_jaccard(
    left: Column, right: Column, same_text: Column | bool = True
) -> Column:
    """Estimate the Jaccard similarity from two sketches.

    The estimate is undefined for two empty sketches, so they score 1 if ``same_text`` and 0
    otherwise. If texts may be short, pass whether their ``text_digest`` values are equal.
    """
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    similarity = bind_once(intersection_size, lambda n: F.try_divide(n, total_size - n))
    return F.coalesce(similarity, F.lit(same_text).cast("double"))


def estimate_containment(
    query: Column, reference: Column, same_text: Column | bool = True
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    The estimate is undefined for an empty ``query`` sketch. It counts as contained only if
    ``reference`` is also empty and ``same_text`` is true, as in ``estimate_jaccard``.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(query)
    )
    return F.coalesce(
        containment, ((F.size(reference) == 0) & same_text).cast("double")
    )


def merge_sketches(
    docs: DataFrame,
    group_key: Column,
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Return each ``group``'s merged sketch as one row per ``hash``, as its size is unbounded."""
    hashes = compute_sketch(F.col("text"), shingle_words, scale)
    return (
        repartition_small_input(docs)
        .select(group_key.alias("group"), F.explode(hashes).alias("hash"))
        .distinct()
    )


def estimate_corpus_containment(
    docs: DataFrame,
    corpus_sketches: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Add each row's ``containment`` in the union of ``corpus_sketches`` (see ``merge_sketches``).

    Containment is 0 for an empty sketch. Duplicate rows and null ids are scored like any other row,
    and empty input gives empty output. Other columns pass through, except that an existing
    ``containment`` column is overwritten.
    """
    doc_hashes = materialize(
        merge_sketches(docs, document_key(), shingle_words, scale), "sketches"
    )
    corpus_hashes = materialize(
        corpus_sketches.select("hash", F.lit(1.0).alias("found")).distinct(),
        "merged-sketch",
    )
    salted_df = doc_hashes.withColumn("salt", F.xxhash64("group"))
    joined_df = lookup_join(salted_df, corpus_hashes, ["hash"], "left", "salt")
    scores_df = joined_df.groupBy(F.col("group").alias("key")).agg(
        (F.count("found") / F.count("*")).alias("share")
    )

    def build_columns(match: Column) -> dict[str, Column]:
        return {"containment": F.coalesce(match["share"], F.lit(0.0))}

    return enrich_from_lookup(
        docs,
        document_key(),
        materialize(scores_df, "containments"),
        build_columns,
        width=7,
    )
