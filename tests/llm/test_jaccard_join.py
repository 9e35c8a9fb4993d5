import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm import jaccard_join, queries, queries_sql, voronoi
from cardrisk.llm.jaccard_join import drop_near_duplicates, similarity_classes
from cardrisk.llm.shingles import shingle_hashes
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)

LONG_DOCUMENT_WORDS = generate_words(60_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "one\r"),
    (6, "one two"),
    (7, "É two"),
    (8, "é two"),
    (9, "one two"),
    (10, "repeated row of words"),
    (10, "repeated row of words"),
    (10, "ONE  two"),
    (None, "repeated\x0brow of words"),
    (None, "nobody else says this"),
    (-11, " ".join(LONG_DOCUMENT_WORDS)),
    (12, " ".join(replace_random_words(LONG_DOCUMENT_WORDS, 300, 1))),
    (13, " ".join(LONG_DOCUMENT_WORDS[:50_000] + generate_words(10_000, "other end"))),
    # Boundary cases: Jaccard similarity 9/10 is exactly at the threshold, and 8/9 is below it.
    *(
        (14 + n_removed, " ".join(generate_words(12, "tie")[: 12 - n_removed]))
        for n_removed in range(3)
    ),
]


def make_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard_join(sets, threshold):
    """Return each set's neighbors and connected component, keyed by set index."""
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    components = {}
    for start in range(len(sets)):
        if start not in components:
            components[start] = component = [start]
            for node in component:
                unvisited = [
                    neighbor
                    for neighbor in neighbors[node]
                    if neighbor not in components
                ]
                components |= dict.fromkeys(unvisited, component)
                component += unvisited
    return neighbors, components


def brute_force(rows, width, threshold):
    distinct_rows = list(dict.fromkeys(rows))
    sets = [make_shingles(text, width) for _, text in distinct_rows]
    neighbors, components = brute_force_jaccard_join(sets, Fraction(str(threshold)))
    results = {}
    for i, row in enumerate(distinct_rows):
        ids = {distinct_rows[member][0] for member in components[i]} - {None}
        results[row] = (row[0], len(sets[i]), min(ids, default=None), len(neighbors[i]))
    return [results[row] for row in rows]


def make_near_duplicate_chain(n_texts, seed):
    """Build word lists where each is a near-duplicate of the previous, but the first and last are dissimilar."""
    words = generate_words(60 + 2 * n_texts, seed)
    return [words[2 * i : 2 * i + 60] for i in range(n_texts)]


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.jaccard_components(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.SHINGLE_COMPONENTS_SQL)


def test_edge_cases_match_brute_force(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        similarity_classes(docs_df, 3, 0.9), brute_force(EDGE_CASE_ROWS, 3, 0.9)
    )


def test_oversized_regions_are_split_or_tiled_without_losing_edges(
    spark, nothing_is_small, monkeypatch
):
    base = generate_words(150, "base")
    passage = generate_words(50, "passage")
    texts = [
        *make_near_duplicate_chain(250, "drift"),
        *(replace_random_words(base, 1 + seed % 5, seed) for seed in range(120)),
        *[base] * 30,
        *(passage + generate_words(seed % 20, seed) for seed in range(40)),
    ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    split_calls = []
    original_cells = jaccard_join._cells
    monkeypatch.setattr(
        jaccard_join,
        "_cells",
        lambda region: split_calls.append(1) or original_cells(region),
    )

    result_df = similarity_classes(
        make_documents(spark, rows), 3, 0.85, region_points=40
    )
    assert_rows_equal(result_df, brute_force(rows, 3, 0.85))
    assert split_calls


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df, 3, 0.9)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 9, 10, None, -11, 13, 14, 16]
    assert_rows_equal(
        deduped_df.select("doc_id", "key"),
        [(doc_id, "theirs") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents(spark, [])).count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity_classes(make_documents(spark, []), threshold=0)


@given(st.text("aAbé \n\x0c\x1c", max_size=30), st.integers(1, 5))
def test_one_hash_per_distinct_shingle(text, width):
    assert len(shingle_hashes(text.encode(), width)) == len(make_shingles(text, width))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(1, 25)), min_size=30, max_size=150
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
    st.sampled_from([set(), set(range(20, 50))]),
)
def test_join_region_matches_brute_force(spans, threshold, center):
    sets = [set(range(start, start + length)) for start, length in spans]
    all_true = np.ones(len(sets), bool)
    sizes = [len(shingles) for shingles in sets]
    deltas = [sorted(shingles ^ center) for shingles in sets]
    region = pa.table(
        [np.arange(len(sets)), all_true.astype(int), all_true, all_true, sizes, deltas],
        ["node", "weight", "home", "partner", "size", "shingles"],
    )
    neighbors, components = brute_force_jaccard_join(sets, threshold)
    assert voronoi.join_region(region, threshold).to_pylist() == [
        {"node": node, "anchor": min(components[node]), "n_links": len(node_neighbors)}
        for node, node_neighbors in enumerate(neighbors)
        if node_neighbors
    ]


def test_pivots_prune_most_comparisons_in_sparse_region():
    sets = [
        shingle_hashes(" ".join(words).encode(), 3)
        for words in make_near_duplicate_chain(250, 1)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    all_indices = np.arange(len(sets))
    blocks = voronoi._iter_link_blocks(
        sets, sizes, all_indices, all_indices, Fraction(9, 10)
    )
    assert sum(link_matrix.size for _, _, link_matrix in blocks) < len(sets) ** 2 / 4
