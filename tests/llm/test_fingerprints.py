import pytest
from pyspark.sql import functions as F

from cardrisk.llm import fingerprints
from cardrisk.llm.fingerprints import (
    estimate_containment,
    estimate_jaccard,
    compute_sketch,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_documents, generate_words, with_conflicting_columns

LONG_DOCUMENT_WORDS = generate_words(200_000, "book")


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs_df = make_documents(spark, [(1, " ".join(LONG_DOCUMENT_WORDS[:8000] * 2))])
    all_hashes, sketch = docs_df.select(
        compute_sketch(F.col("text"), scale=1), compute_sketch(F.col("text"))
    ).first()
    assert len(all_hashes) == 8000
    assert sketch == [value for value in all_hashes if value < 2**63 / 8]
    assert len(sketch) == pytest.approx(1000, rel=0.1)


def test_estimates_are_accurate_for_very_different_document_sizes(spark):
    cases = {
        "excerpt": (LONG_DOCUMENT_WORDS[-400:], LONG_DOCUMENT_WORDS, 1.0, 0.002),
        "half an excerpt": (
            LONG_DOCUMENT_WORDS[:2000] + generate_words(2000, 1),
            LONG_DOCUMENT_WORDS,
            0.5,
            0.01,
        ),
        "overlap": (
            LONG_DOCUMENT_WORDS[:6000],
            LONG_DOCUMENT_WORDS[3000:9000],
            0.5,
            1 / 3,
        ),
        "unrelated": (generate_words(2000, 2), LONG_DOCUMENT_WORDS, 0.0, 0.0),
    }
    rows = [(name, " ".join(a), " ".join(b)) for name, (a, b, _, _) in cases.items()]
    a = compute_sketch(F.col("a"))
    b = compute_sketch(F.col("b"))
    pairs_df = make_documents(spark, rows, "name string, a string, b string")
    for name, *estimates in pairs_df.select(
        "name", estimate_containment(a, b), estimate_jaccard(a, b)
    ).collect():
        assert estimates == pytest.approx(cases[name][2:], rel=0.1, abs=0.002)


def test_handles_short_and_null_texts(spark):
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (3, " \n"), (4, "Two\twords "), (5, "two")]
    )
    sketch = compute_sketch(F.col("text"), scale=1)
    other = compute_sketch(F.lit("two words"), scale=1)
    is_empty = fingerprints.sketch_to_hex(sketch) == ""
    similarities = [
        estimate_jaccard(sketch, sketch),
        estimate_jaccard(sketch, other),
        estimate_containment(sketch, other),
    ]
    assert_rows_equal(
        docs_df.select(is_empty, *similarities),
        [(True, 1.0, 0.0, 0.0)] * 3 + [(False, 1.0, 1.0, 1.0), (False, 1.0, 0.0, 0.0)],
    )


def test_empty_sketches_match_only_when_text_digests_match(spark):
    rows = [("red fox", "Red\tfox ", 1.0), ("red fox", "old owl", 0.0)]
    rows += [("red fox", None, 0.0), (None, " ", 1.0)]
    pairs_df = make_documents(spark, rows, "a string, b string, likeness double")
    a, b = (compute_sketch(F.col(name), scale=2**40) for name in "ab")
    digests_match = fingerprints.text_digest(F.col("a")) == fingerprints.text_digest(
        F.col("b")
    )
    similarities = [
        estimate_jaccard(a, b, digests_match),
        estimate_containment(a, b, digests_match),
    ]
    assert_rows_equal(
        pairs_df.select("a", "b", F.size(a) + F.size(b), *similarities),
        [(left, right, 0, similarity, similarity) for left, right, similarity in rows],
    )


def test_merged_sketches_equal_sketch_of_full_text(spark, either_join):
    chapters_df = make_documents(
        spark,
        [
            (1, " ".join(LONG_DOCUMENT_WORDS[:1004])),
            (2, " ".join(LONG_DOCUMENT_WORDS[1000:2000])),
        ],
    )
    merged_df = fingerprints.merge_sketches(chapters_df, F.lit("book"))
    expected_df = spark.range(1).select(
        F.explode(compute_sketch(F.lit(" ".join(LONG_DOCUMENT_WORDS[:2000]))))
    )
    assert collect_sorted_rows(merged_df.select("hash")) == collect_sorted_rows(
        expected_df
    )

    spanning_text = " ".join(LONG_DOCUMENT_WORDS[800:1200])
    disjoint_text = " ".join(LONG_DOCUMENT_WORDS[5000:5400])
    rows = [
        (1, spanning_text),
        (1, spanning_text),
        (1, disjoint_text),
        (None, spanning_text),
        (2, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    containment_df = fingerprints.estimate_corpus_containment(docs_df, merged_df)
    assert_rows_equal(
        containment_df.select("doc_id", "containment"),
        [(1, 1.0), (1, 1.0), (1, 0.0), (None, 1.0), (2, 0.0)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    merged_df = fingerprints.merge_sketches(docs_df, F.col("doc_id"))
    assert fingerprints.estimate_corpus_containment(docs_df, merged_df).count() == 0
