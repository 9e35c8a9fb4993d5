"""License detection using ordered signature rules.

A single pass over the texts finds each document's keywords and evaluates only the rules for those
keywords, so most documents skip signature matching. Only matches are shuffled, to resolve overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.frames import document_key, repartition_small_input, materialize
from cardrisk.llm.license_rules import CONFIDENCE, RULES, RuleKind, LicenseRule
from cardrisk.llm.text import ascii_lower, bind_once, split_words

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for every row.

    ``detections`` lists all matches in position order. Each has a zero-based word range from
    ``start`` to ``end`` (exclusive), its ``rule`` index, ``label`` and ``kind``, and a ``kept``
    flag. A match is suppressed if it overlaps one of a higher kind or is contained in one of the
    same kind; ties go to the earlier rule. ``labels`` holds the sorted labels of the kept matches,
    excluding denials, and ``score`` is their highest confidence, or 0 if there are none.

    Null or empty text has no words and no matches. Rows with null or duplicate IDs are each scanned
    and returned. Texts are never truncated, empty input produces empty output, and other columns
    are ignored.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    tokens = split_words(ascii_lower(F.col("text")), LICENSE_WORD_PATTERN)
    scan_result = bind_once(tokens, lambda words: _scan_tokens(words, rules)).alias(
        "found"
    )
    scanned = materialize(
        repartition_small_input(docs).select(document_key().alias("key"), scan_result),
        "license-matches",
    )

    is_accepted = F.col("kept") & (F.col("kind") != RuleKind.DENIAL.value)
    confidence = F.lit([CONFIDENCE[kind] for kind in RuleKind])[F.col("kind")]
    detection = F.struct("start", "end", "rule", "label", "kind", "kept")
    doc_summaries = (
        _resolve_overlaps(_explode_matches(scanned, rules))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(detection)).alias("detections"),
            F.sort_array(F.collect_set(F.when(is_accepted, F.col("label")))).alias(
                "labels"
            ),
            F.max(F.when(is_accepted, confidence)).alias("score"),
        )
    )
    return scanned.join(doc_summaries, "key", "left").select(
        "key.doc_id",
        "found.n_words",
        F.coalesce("detections", F.array()).alias("detections"),
        F.coalesce("labels", F.array()).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _scan_tokens(tokens: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return ``n_words`` and the ``matches`` of each rule whose keyword appears in the tokens."""
    keywords = F.lit([rule.keyword for rule in rules])
    # The lookahead consumes only the leading space, so matches of the same rule can overlap.
    patterns = F.lit([f" (?=({rule.pattern}) )" for rule in rules])

    def run_candidate_rules(found_keywords: Column) -> Column:
        rule_indices = F.sequence(F.lit(0), F.lit(len(rules) - 1))
        candidates = F.filter(
            rule_indices, lambda i: F.array_contains(found_keywords, keywords[i])
        )
        padded_text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))

        def match_candidates(text: Column) -> Column:
            return F.transform(candidates, lambda i: _match_rule(text, i, patterns[i]))

        results = bind_once(padded_text, match_candidates)
        return F.when(
            F.size(found_keywords) > 0,
            F.filter(results, lambda x: F.size(x.lengths) > 0),
        )

    matches = bind_once(
        F.array_intersect(tokens, F.array_distinct(keywords)), run_candidate_rules
    )
    return F.struct(
        F.size(tokens).cast("bigint").alias("n_words"), matches.alias("matches")
    )


def _match_rule(text: Column, rule_index: Column, pattern: Column) -> Column:
    """Return the gaps between match starts (``steps``) and the match ``lengths``, both in words."""

    def count_words(segment: Column) -> Column:
        return (
            F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" "))) + 1
        )

    return F.struct(
        rule_index.alias("rule"),
        F.transform(F.split(text, pattern), count_words).alias("steps"),
        F.transform(F.regexp_extract_all(text, pattern, 1), count_words).alias(
            "lengths"
        ),
    )


def _explode_matches(scanned: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, deduplicating identical documents first."""
    rule_matches = scanned.select("key", F.inline("found.matches")).distinct()
    pairs = F.slice(F.arrays_zip("steps", "lengths"), 1, F.size("lengths"))
    matches = rule_matches.select(
        "key", "rule", F.posexplode(pairs).alias("number", "match")
    )
    start = (
        F.sum("match.steps").over(Window.partitionBy("key", "rule").orderBy("number"))
        - 1
    )
    return matches.repartition("key").select(
        "key",
        "rule",
        start.alias("start"),
        (start + F.col("match.lengths")).alias("end"),
        F.lit([rule.label for rule in rules])[F.col("rule")].alias("label"),
        F.lit([rule.kind.value for rule in rules])[F.col("rule")].alias("kind"),
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Add the ``kept`` flag using two window passes per document, avoiding a self-join."""
    start = F.col("start")
    end = F.col("end")
    kind = F.col("kind")
    sort_keys = [start, -end, -kind, F.col("rule")]
    doc_window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy(*sort_keys)
    following = doc_window.orderBy(*(key.desc() for key in sort_keys))
    # Element k is the max preceding end (or min following start) among matches with kind >= k.
    last_end = F.array(
        *(F.max(F.when(kind >= k.value, end)).over(preceding) for k in RuleKind)
    )
    next_start = F.array(
        *(F.min(F.when(kind >= k.value, start)).over(following) for k in RuleKind)
    )
    with_bounds = matches.withColumns({"last_end": last_end, "next_start": next_start})

    is_contained = F.get("last_end", kind) >= end
    is_overridden = (F.get("last_end", kind + 1) > start) | (
        F.get("next_start", kind + 1) < end
    )
    return with_bounds.withColumn(
        "kept", ~F.coalesce(is_contained | is_overridden, F.lit(False))
    )
