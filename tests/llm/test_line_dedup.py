from cardrisk.llm import queries, queries_sql
from cardrisk.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_documents, with_conflicting_columns


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.line_dedup(spark, medium_dir), medium_dir, queries_sql.LINE_DEDUP_SQL
    )


def test_handles_edge_cases(spark, either_join):
    shared_text = "in two ids\nin two ids"
    # (doc_id, input text, expected text or None if unchanged, n_lines, n_dropped)
    cases = [
        (1, "Café au lait\nown\n\x0c CAFé AU LAIT\r\n", "own\n", 4, 2),
        (2, "café au lait", "", 1, 1),
        (2, "café au lait", "", 1, 1),
        (2, "another text\ncafé au lait", "another text", 2, 1),
        (None, "café au lait\n😀😀😀😀", "😀😀😀😀", 2, 1),
        (
            9,
            "café au lait\ncafé au lait\n😀😀😀😀",
            "café au lait\ncafé au lait\n😀😀😀😀",
            3,
            0,
        ),
        (3, "CAFÉ AU LAIT\n café au lait\n😀😀😀😀", None, 3, 0),
        (4, "x\ncafé au lait\n" * 50_000, "x\n" * 50_000, 100_001, 50_000),
        (5, shared_text, None, 2, 0),
        (5, shared_text, None, 2, 0),
        (6, shared_text, None, 2, 0),
        (7, None, None, 1, 0),
        (8, "", None, 1, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    deduped_df = drop_repeated_lines(docs_df, min_chars=5, min_docs=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "position"),
        [
            (doc_id, text if expected is None else expected, *counts, "theirs")
            for doc_id, text, expected, *counts in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).count() == 0
