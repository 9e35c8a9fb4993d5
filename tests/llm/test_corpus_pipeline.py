from collections import Counter

import corpus_pipeline
from cardrisk.llm.frames import read_table, materialize
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "Subscribe to our newsletter to get more stories like this one."


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    story_words = generate_words(200, "story")
    texts = {
        # Synthetic toxic text.
        1: "you stupid pathetic idiot, you worthless clown",
        **{
            doc_id: f"{' '.join(generate_words(40, doc_id))}\n{FOOTER}"
            for doc_id in range(2, 7)
        },
        7: " ".join(story_words),
        8: " ".join(replace_random_words(story_words, 2, 1)),
        9: None,
        10: "",
        11: " ".join(generate_words(50_000, "long")),
        None: "a text without an id",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = make_documents(spark, [*rows, rows[6]], DOCUMENT_SCHEMA)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), medium_dir), name
        )
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter([*texts.keys() - {1}, 7])
    )
    assert [
        row.doc_id for row in outputs["line_dedup"] if FOOTER in (row.text or "")
    ] == [6]
    assert all(
        row.n_chars == len(row.text) for row in outputs["line_dedup"] if row.text
    )
    assert id_counts["jaccard_join"] == Counter(texts.keys() - {1, 8})
    assert id_counts["source_mix"].keys() == id_counts["jaccard_join"].keys()
    assert set(id_counts["source_mix"].values()) == {1, 2}
    assert id_counts["sentencepiece"] == id_counts["source_mix"]
    assert all(row.round_trip for row in outputs["sentencepiece"])


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
