"""An exact Jaccard self-join on word shingles, implemented as a metric-space similarity join.

Based on Quickjoin (Jacox and Samet, 2008) and MRSimJoin (Silva and Reed, 2012). Documents with
identical shingle sets are deduplicated into one point, and each candidate component forms an
initial region (see ``shingles``). Pivots partition a region into Voronoi cells, and points near a
boundary are replicated to the neighbouring cells (see ``voronoi``). Cells are partitioned
recursively, first by Spark until they fit in a task and then within the task. Every link is found
in one of these cells, and each point counts its links only in its home cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import voronoi
from cardrisk.llm.frames import (
    enrich_from_lookup,
    limit_arrow_batch_size,
    document_key,
    repartition_small_input,
    materialize,
)
from cardrisk.llm.shingles import (
    find_candidate_components,
    find_isolated_sets,
    compute_probe_fraction,
    shingle_set,
)
from cardrisk.llm.text import bind_once
from cardrisk.operators.joins import broadcast_if_small, lookup_join
from cardrisk.operators.ordering import top_n_per_group
from cardrisk.operators.rings import connected_components

REGION_POINTS = 1024
# A set with more shingles than this counts as several points towards the size of its region.
_SHINGLES_PER_POINT = 2048
# Unsplittable regions are the most expensive to join, so even small ones are split into many tiles.
_MIN_BLOCKS = 16
_MEMBER_COLUMNS = ["region", "node", "weight", "size", "shingles", "home", "partner"]


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_points: int = REGION_POINTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts directly linked documents, including exact duplicates. Each task joins up to
    about ``region_points`` sets.

    A null text or one without words has no shingles and no links. Duplicate rows count as one
    document, but all are returned; rows with the same id and different text are separate documents.
    ``component_id`` is null only if every id in the component is null. Texts are never truncated,
    empty input gives empty output, and other columns are ignored.
    """
    probes_df, classes_df = _similarity_join(
        docs, shingle_words, threshold, region_points
    )
    return lookup_join(
        probes_df, classes_df, ["digest"], "left", "row", width=8
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "key.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_points: int = REGION_POINTS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` component, with all columns.

    Rows without words are always kept. Ties between duplicate rows are broken by keeping the row
    whose other columns sort first as JSON.
    """
    probes_df, classes_df = _similarity_join(
        docs, shingle_words, threshold, region_points
    )
    clustered_df = lookup_join(
        probes_df, classes_df, ["digest"], "inner", "row", width=8
    )
    keep_flags = clustered_df.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        keep_flags.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"), "fates"
    )

    packed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    flagged_df = enrich_from_lookup(
        packed_df,
        F.col("key"),
        duplicate_keys,
        lambda match: {"stays": match.stays},
        width=7,
    )
    result_df = flagged_df.filter(F.col("stays").isNull()).select("row")
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated_df = (
            flagged_df.filter("stays")
            .groupBy("key")
            .agg(F.min_by("row", F.to_json("row")))
        )
        result_df = result_df.union(deduplicated_df.drop("key"))
    return result_df.select("row.*")


def _similarity_join(
    docs: DataFrame, shingle_words: int, min_similarity: float, region_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, and ``first`` and ``n_links`` per linked set."""
    if shingle_words < 1 or not 0 < min_similarity <= 1 or region_points < 2:
        raise ValueError(
            "Need shingle_words >= 1, 0 < threshold <= 1 and region_points >= 2."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = repartition_small_input(docs).select(document_key().alias("key"), "text")
    probe = shingle_set(F.col("text"), shingle_words, compute_probe_fraction(threshold))
    indexed_df = texts_df.select(
        "key", probe.alias("set"), F.monotonically_increasing_id().alias("row")
    )
    probes_df = materialize(indexed_df.select("key", "row", "set.*"), "shingle-probes")
    distinct_sets = materialize(_deduplicate_sets(probes_df), "distinct-sets")

    nodes = broadcast_if_small(distinct_sets.select("node"))
    node_probes = probes_df.withColumnRenamed("row", "node").join(nodes, "node", "semi")
    candidate_sets = distinct_sets.join(
        find_isolated_sets(node_probes, threshold), "node", "anti"
    )
    candidate_keys = materialize(
        candidate_sets.select("first.key", "node", "weight"), "accompanied-sets"
    )
    # Full shingle sets are larger than their texts, so build them only for the remaining candidates.
    candidate_texts = texts_df.join(
        broadcast_if_small(candidate_keys, width=5), "key"
    ).dropDuplicates(["node"])
    full_sets = candidate_texts.withColumn(
        "set", shingle_set(F.col("text"), shingle_words)
    )
    shingles = F.col("set.hashes").alias("shingles")
    points = materialize(
        full_sets.select("node", "weight", "set.size", shingles), "shingle-sets"
    )

    members = points.join(
        find_candidate_components(points, threshold), "node"
    ).withColumns(
        {
            "region": F.col("island").cast("string"),
            "home": F.lit(True),
            "partner": F.lit(True),
        }
    )
    link_dfs = _link_regions(
        materialize(members.select(_MEMBER_COLUMNS), "regions"),
        threshold,
        region_points,
    )
    links = materialize(reduce(DataFrame.union, link_dfs), "links")
    return probes_df, materialize(
        _build_similarity_classes(distinct_sets, links), "similarity-classes"
    )


def _deduplicate_sets(probes_df: DataFrame) -> DataFrame:
    """Return each distinct set's ``node`` id, document count (``weight``) and ``first`` document."""
    non_empty_df = probes_df.filter(F.col("size") > 0)
    distinct_docs = non_empty_df.groupBy("digest", "key").agg(F.min("row").alias("row"))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    return distinct_docs.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.count("*").alias("weight"),
        F.min(sort_key).alias("first"),
    )


def _build_similarity_classes(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    components = connected_components(links.select("node", "anchor"))
    n_links = F.col("weight") - 1 + F.coalesce("n_near", F.lit(0))
    linked_sets = distinct_sets.join(
        link_counts.join(components, "node"), "node", "left"
    ).withColumns({"n_links": n_links, "root": F.coalesce("root", "node")})
    linked_sets = materialize(linked_sets.filter(F.col("n_links") > 0), "linked-sets")
    representatives = linked_sets.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    labelled_sets = lookup_join(
        linked_sets.drop("first"), representatives, ["root"], "inner", "node", width=4
    )
    return labelled_sets.select("digest", "first", "n_links")


def _link_regions(
    members: DataFrame, threshold: Fraction, capacity: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``node``, ``anchor`` and ``n_links`` whose union is the join result."""
    leaf_dfs = []
    while True:
        region_loads = members.groupBy("region").agg(
            F.sum(_load(capacity)).alias("load")
        )
        oversized_regions = materialize(
            region_loads.filter(F.col("load") > capacity).select("region"),
            "large-regions",
        )
        if oversized_regions.isEmpty():
            leaf_dfs.append(members)
            break
        leaf_dfs.append(_join_on_region(members, oversized_regions, "anti"))
        measured = _assign_pivots(
            _join_on_region(members, oversized_regions, "semi"), threshold
        )
        region_plans = materialize(_plan_regions(measured, capacity), "region-plans")
        planned_df = _join_on_region(measured, region_plans, "inner")
        unsplittable_df = planned_df.filter(~F.col("is_split"))
        leaf_dfs.append(_split_into_tiles(unsplittable_df))
        yield _build_core_links(unsplittable_df)
        if region_plans.filter("is_split").isEmpty():
            break
        members = materialize(_cells(planned_df.filter("is_split")), "regions")
    regions = reduce(DataFrame.unionByName, leaf_dfs).groupBy("region")
    yield regions.applyInArrow(
        lambda region: voronoi.join_region(region, threshold),
        "node bigint, anchor bigint, n_links bigint",
    )


def _load(capacity: int) -> Column:
    n_points = F.greatest(F.size("shingles") / _SHINGLES_PER_POINT, F.lit(1))
    return F.least(n_points, F.lit(capacity / 2))


def _join_on_region(members: DataFrame, regions: DataFrame, how: str) -> DataFrame:
    return lookup_join(members, regions, ["region"], how, "node", width=6)


def _jaccard_distance(pivot: Column) -> Column:
    total_size = F.size("shingles") + F.size(pivot)
    return bind_once(
        F.size(F.array_intersect("shingles", pivot)), lambda n: 1 - n / (total_size - n)
    )


def _assign_pivots(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each point's ``nearest`` pivot, the ``windows`` it lies in, and whether it is ``core``.

    The centre is the set of shingles found in a majority of the pivots, and the core is the ball of
    half the join radius around it. By the triangle inequality, all core points are linked to one
    another. ``changes`` is the symmetric difference between a point and the centre.
    """
    sample_order = [F.xxhash64("region", "node"), "node"]
    sampled_df = top_n_per_group(
        members.filter("home"), ["region"], sample_order, voronoi.N_PIVOTS
    )
    pivots = F.sort_array(F.collect_list(F.struct("row_no", "shingles")))["shingles"]

    def select_majority_shingles(sorted_shingles: Column) -> Column:
        half = F.shiftright(F.size("pivots"), 1)
        return F.array_distinct(
            F.filter(
                sorted_shingles, lambda x, i: F.get(sorted_shingles, i + half) == x
            )
        )

    region_pivots = sampled_df.groupBy("region").agg(pivots.alias("pivots"))
    centre = bind_once(F.sort_array(F.flatten("pivots")), select_majority_shingles)
    region_pivots = materialize(region_pivots.withColumn("centre", centre), "pivots")
    width = 4 + F.size(F.flatten("pivots"))
    joined_df = lookup_join(members, region_pivots, ["region"], "inner", "node", width)

    distances = F.col("distances")
    max_distance = F.array_min(distances) + voronoi.window_width(threshold)
    cell_ids = F.sequence(F.lit(0), F.size(distances) - 1)
    added = F.array_except("shingles", "centre")
    removed = F.array_except("centre", "shingles")
    symmetric_diff = F.sort_array(F.concat(added, removed))
    measured = joined_df.withColumn(
        "distances", F.transform("pivots", _jaccard_distance)
    ).select(
        *_MEMBER_COLUMNS,
        (F.array_position(distances, F.array_min(distances)) - 1).alias("nearest"),
        F.filter(cell_ids, lambda cell: distances[cell] <= max_distance).alias(
            "windows"
        ),
        (
            _jaccard_distance(F.col("centre"))
            <= float(1 - threshold) / 2 - voronoi.DISTANCE_TOLERANCE
        ).alias("core"),
        symmetric_diff.alias("changes"),
    )
    return materialize(measured, "measured-points")


def _replicate_to_cells(measured: DataFrame) -> DataFrame:
    """Replicate each point to every ``cell`` in its windows, keeping ``home`` only in the nearest."""
    replicas = measured.withColumn("cell", F.explode("windows"))
    return replicas.withColumn(
        "home", F.col("home") & (F.col("cell") == F.col("nearest"))
    )


def _cells(measured: DataFrame) -> DataFrame:
    cells = _replicate_to_cells(measured).withColumn(
        "region", F.concat_ws("/", "region", "cell")
    )
    return cells.select(_MEMBER_COLUMNS)


def _plan_regions(measured: DataFrame, capacity: int) -> DataFrame:
    """Return each region's ``is_split`` flag, and the core stats and block counts used if false."""
    n_pairs = F.count_if("home").cast("double") * F.count("*")
    cell_costs = (
        _replicate_to_cells(measured)
        .groupBy("region", "cell")
        .agg(n_pairs.alias("n_pairs"))
    )
    split_costs = cell_costs.groupBy("region").agg(
        F.sum("n_pairs").alias("n_pairs_after")
    )

    def count_blocks(condition: Column) -> Column:
        block_load = F.least(F.sum(_load(capacity)) / _MIN_BLOCKS, F.lit(capacity / 2))
        return F.ceil(
            F.sum(F.when(condition, _load(capacity)).otherwise(0)) / block_load
        )

    is_core = F.col("core")
    region_stats = measured.groupBy("region").agg(
        n_pairs.alias("n_pairs"),
        count_blocks(~is_core).alias("n_outer_blocks"),
        count_blocks(is_core).alias("n_core_blocks"),
        F.min(F.when(is_core, F.col("node"))).alias("core_anchor"),
        F.sum(F.when(is_core, F.col("weight"))).alias("core_weight"),
    )
    is_split = F.col("n_pairs_after") <= voronoi.MAX_SPLIT_RATIO * F.col("n_pairs")
    return region_stats.join(split_costs, "region").withColumn("is_split", is_split)


def _build_core_links(unsplittable_df: DataFrame) -> DataFrame:
    """Return the links within each core, which need no pairwise comparison."""
    n_links = F.when(F.col("home"), F.col("core_weight") - F.col("weight")).otherwise(0)
    anchor = F.col("core_anchor").alias("anchor")
    return unsplittable_df.filter("core").select(
        "node", anchor, n_links.alias("n_links")
    )


def _split_into_tiles(unsplittable_df: DataFrame) -> DataFrame:
    """Partition regions that pivots cannot split into bounded tiles, skipping core-to-core pairs.

    Points are shuffled as their ``changes`` from the centre, which are small for near-duplicates
    and give the same distances.
    """
    unsplittable_df = unsplittable_df.withColumn("shingles", F.col("changes"))
    is_core = F.col("core")
    n_outer = F.col("n_outer_blocks")
    n_core = F.col("n_core_blocks")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_core, n_outer + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_blocks = F.when(is_core, n_outer).otherwise(n_outer + n_core)
    replicas = unsplittable_df.filter(n_paired_blocks > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    home_df = replicas.filter("home").withColumns(
        {
            "region": F.concat_ws(":", "region", block_id, "other"),
            "partner": F.lit(False),
        }
    )
    partner_df = replicas.withColumns(
        {"region": F.concat_ws(":", "region", "other", block_id), "home": F.lit(False)}
    )
    return home_df.union(partner_df).select(_MEMBER_COLUMNS)
