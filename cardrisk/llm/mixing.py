"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, and
the remaining 0.4 is sampled without replacement. A document's inclusion probability is proportional
to its size, capped at 1. Documents are ranked by the odds of a uniform draw divided by the odds of
that probability, and the sample is a prefix of the ranking.

All rankings and running totals are range-partitioned, so no source has to fit in a single task and
the number of sources is unbounded. Each ranking reduces to one cutoff per source, which documents
are compared against in their own partitions, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED, random_fraction
from cardrisk.llm.frames import enrich_from_lookup, repartition_small_input, materialize
from cardrisk.llm.text import split_words
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.ordering import add_row_numbers, add_running_totals


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit(list(cycle))[((F.col("row_no") - 1) % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    fixed: Literal["words", "documents"] = "words",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` to every row.

    Sizes are in words. A budget of ``scale`` times the total word count is allocated in proportion
    to each ``source``'s ``weight`` in ``weights``. Each target is capped at ``max_copies`` times
    the source's size, and the excess is redistributed. ``inclusion`` is the probability of one copy
    beyond the guaranteed ones. ``fixed`` sets the unit in which the sample size is fixed: with
    "words", the sample is within half a document of the target; with "documents", it contains the
    expected number of documents and meets the target on average.

    Null is treated as a regular source; a source without a positive weight gets no copies. Null or
    empty text has size 0 and gets only the guaranteed copies. Duplicate rows are all counted and
    are sampled together. Draws depend only on the seed, ID, text and source, so IDs may be null or
    duplicated, and tie-breaking and reruns are deterministic. Texts are never truncated, and empty
    input produces empty output. Other columns pass through unless their names collide with an
    output column.
    """
    if scale < 0 or max_copies < 1 or fixed not in ("words", "documents"):
        raise ValueError(
            "Need scale >= 0, max_copies >= 1 and fixed 'words' or 'documents'."
        )
    stratum = F.struct("source")
    draw_key = F.xxhash64("doc_id", "text", "source")
    sized_docs = repartition_small_input(docs).withColumn(
        "size", F.size(split_words(F.col("text"))).cast("bigint")
    )
    units = sized_docs.groupBy(stratum.alias("stratum"), draw_key.alias("draw"), "size")
    units = materialize(units.agg(F.sum("size").alias("words")), "mix-units")

    plans = _with_inclusion_rates(
        _compute_source_targets(units, weights, scale, max_copies), units
    )
    planned_units = lookup_join(
        units, plans, ["stratum"], "inner", "draw", _estimate_row_width("stratum")
    )
    plans = plans.join(
        _compute_rank_cutoffs(planned_units, fixed, seed), "stratum", "left"
    )
    plans = materialize(plans.withColumnRenamed("stratum", "key"), "mix-plans")

    def build_sampling_columns(plan: Column) -> dict[str, Column]:
        inclusion = _inclusion_probability(plan["level"])
        is_sampled = (inclusion > 0) & (
            _pareto_rank(draw_key, inclusion, seed) <= plan["cut_off"]
        )
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "inclusion": inclusion,
            "copies": (plan["certain"] + is_sampled.eqNullSafe(True).cast("int")).cast(
                "int"
            ),
        }

    return enrich_from_lookup(
        sized_docs,
        stratum,
        plans,
        build_sampling_columns,
        _estimate_row_width("key"),
        spread_by=draw_key,
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per ``copy``, numbered from 1."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def _estimate_row_width(stratum_col: str) -> Column:
    return 8 + F.coalesce(F.octet_length(f"{stratum_col}.source"), F.lit(0)) / 8


def _solve_water_filling(
    buckets: DataFrame, group_cols: Sequence[str], id_col: str, budget: Column
) -> DataFrame:
    """Find, per group, the ``level`` at which ``min(room, level * width)`` sums to ``budget``.

    ``room`` is a bucket's capacity and ``width`` its weight, so buckets saturate in order of
    ``room / width``. Treating any prefix as saturated gives a lower bound on the level, and the
    correct prefix gives the exact level.
    """
    sort_keys = [F.col("room") / F.col("width"), id_col]
    totals = add_running_totals(buckets, group_cols, sort_keys, ["room", "width"])
    saturated_capacity = F.col("running_room") - F.col("room")
    remaining_weight = (
        F.col("total_width") - F.col("running_width") + F.col("width")
    ).cast("double")
    return totals.groupBy(*group_cols).agg(
        F.max((budget - saturated_capacity) / remaining_weight).alias("level")
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, guaranteed copies and remaining words to sample."""
    # Use decimals so the sum does not depend on aggregation order.
    weight = F.sum(F.col("weight").cast("decimal(24,12)")).alias("width")
    source_weights = (
        weights.groupBy(F.struct("source").alias("stratum"))
        .agg(weight)
        .filter("width > 0")
    )
    source_sizes = units.groupBy("stratum").agg(F.sum("words").alias("room"))
    sources = materialize(
        source_sizes.join(source_weights, "stratum", "left"), "mix-sources"
    )

    buckets = sources.dropna(subset="width").withColumn(
        "room", F.col("room") * max_copies
    )
    budget = F.lit(float(scale) * (sources.agg(F.sum("room")).first()[0] or 0))
    level = _solve_water_filling(buckets, [], "stratum", budget).first()["level"] or 0.0
    allocation = F.coalesce(F.col("width").cast("double") * level, F.lit(0.0))
    target = F.least(F.col("room") * float(max_copies), allocation)
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("room"))), F.lit(0)
    )
    return sources.select(
        "stratum",
        F.col("room").alias("source_size"),
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        (target - guaranteed_copies * F.col("room")).alias("rest"),
    )


def _with_inclusion_rates(targets: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``level``, the per-word inclusion probability that samples ``rest`` words on average."""
    words_by_size = (
        units.filter("size > 0")
        .groupBy("stratum", "size")
        .agg(F.sum("words").alias("room"))
    )
    weight = F.col("room").cast("decimal(19,0)") * F.col("size").cast("decimal(18,0)")
    buckets = words_by_size.withColumn("width", weight).join(
        targets.select("stratum", "rest"), "stratum"
    )
    levels = _solve_water_filling(buckets, ["stratum"], "size", F.col("rest"))
    return materialize(targets.join(levels, "stratum", "left"), "mix-targets")


def _inclusion_probability(rate_per_word: Column) -> Column:
    return F.least(F.greatest(rate_per_word * F.col("size"), F.lit(0.0)), F.lit(1.0))


def _pareto_rank(draw_key: Column, inclusion: Column, seed: int) -> Column:
    """Return the ratio of random odds to inclusion odds, with the draw key as a tiebreaker."""
    uniform = random_fraction(draw_key, "mix", seed)
    odds_ratio = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    return F.struct(odds_ratio.alias("odds_ratio"), draw_key.alias("draw"))


def _compute_rank_cutoffs(planned_units: DataFrame, fixed: str, seed: int) -> DataFrame:
    """Return the rank of the last sampled document for each source with a non-empty sample."""
    candidates = planned_units.withColumn(
        "inclusion", _inclusion_probability(F.col("level"))
    ).filter("inclusion > 0")
    ranked = candidates.select(
        "stratum",
        "rest",
        "inclusion",
        _pareto_rank(F.col("draw"), F.col("inclusion"), seed).alias("rank"),
        (F.col("words") if fixed == "words" else F.lit(1)).alias("amount"),
    )
    totals = add_running_totals(ranked, ["stratum"], ["rank"], ["amount", "inclusion"])
    quota = F.col("rest") if fixed == "words" else F.round("total_inclusion", 6)
    sample = totals.filter(F.col("running_amount") - F.col("amount") / 2 <= quota)
    return sample.groupBy("stratum").agg(F.max("rank").alias("cut_off"))
