import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardrisk.llm import queries
from cardrisk.llm.mixing import mix_sources, explode_copies
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import make_documents, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def weights(spark, weight_by_source):
    return create_literal_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def reference_targets(sizes):
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped = {
            name: weight for name, weight in uncapped.items() if name not in capped
        }


def assert_matches_reference_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert all(0 <= row.copies <= 2 for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2


def test_query_meets_source_targets(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    texts = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_matches_reference_mix(rows)


def test_samples_documents_without_shuffle(spark):
    docs_df = make_documents(
        spark, [(doc_id, "a b", "x") for doc_id in range(10)], DOCUMENT_SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights(spark, {"x": 1.0}), scale=0.3)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    assert explode_copies(mixed_df).count() == 3


def test_edge_case_mix_is_independent_of_partitioning(spark, request):
    rng = random.Random(1)
    sources = [None, "", "B", "a", "a", "a", "￿", "😀"]
    rows = [
        (doc_id, "w " * rng.randrange(1, 60), rng.choice(sources))
        for doc_id in range(400)
    ]
    rows += [
        (None, "x y", "a"),
        (1, "x", "B"),
        (1, "x", "B"),
        (2, None, "void"),
        (3, "", "void"),
    ]
    rows += [(4, "long\n" * 200_000, "a")]
    docs_df = with_conflicting_columns(make_documents(spark, rows, DOCUMENT_SCHEMA))
    mixed_df = queries.build_standard_mix(docs_df)
    mixed_rows = mixed_df.collect()
    assert Counter(row[:4] for row in mixed_rows) == Counter(
        (*row, "theirs") for row in rows
    )
    assert_matches_reference_mix(mixed_rows)
    assert explode_copies(mixed_df).count() == sum(row.copies for row in mixed_rows)

    request.getfixturevalue("nothing_is_small")
    assert collect_sorted_rows(
        queries.build_standard_mix(docs_df.repartition(3))
    ) == collect_sorted_rows(mixed_df)


def test_fixed_document_count_is_sampled_proportional_to_size(spark):
    sizes = [1, 2, 3, 4, 10]
    sources = list(map(str, range(1500)))
    rows = [
        (doc_id, "w " * size, source)
        for source in sources
        for doc_id, size in enumerate(sizes)
    ]
    equal_weights_df = weights(spark, dict.fromkeys(sources, 1.0))
    mixed_pdf = mix_sources(
        make_documents(spark, rows, DOCUMENT_SCHEMA),
        equal_weights_df,
        1.8,
        fixed="documents",
    ).toPandas()
    assert set(mixed_pdf.groupby("source")["copies"].sum()) == {5 + 3}
    means_by_size = mixed_pdf.groupby("size")[["inclusion", "copies"]].mean()
    np.testing.assert_allclose(means_by_size["inclusion"], [0.2, 0.4, 0.6, 0.8, 1])
    np.testing.assert_allclose(
        means_by_size["copies"] - 1, means_by_size["inclusion"], atol=0.06
    )


def test_source_with_zero_or_missing_weight_is_not_sampled(spark):
    docs_df = make_documents(
        spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")], DOCUMENT_SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights(spark, {"x": 1.0, "y": 0.0, "absent": 5.0}))
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.build_standard_mix(make_documents(spark, [], DOCUMENT_SCHEMA)).count()
        == 0
    )
