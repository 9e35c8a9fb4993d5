"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from cardrisk.sources.tables import create_literal_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "found",
    "size",
    "Score",
    "label",
    "node",
    "weight",
    "target",
    "copies",
    "copy",
    "digest",
    "position",
    "n_lines",
    "samples",
    "stays",
    "count",
    "rule",
    "pattern",
    "period",
    "blocked",
    "root",
    "depth",
    "content",
    "batch",
    "hash",
    "containment",
]


def make_documents(spark, rows, schema="doc_id bigint, text string"):
    return create_literal_df(spark, rows, schema)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def generate_words(n_words, seed):
    """Generate a random word list that shares no shingles with lists from other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def replace_random_words(words, n_edits, seed):
    rng = random.Random(seed)
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(10**9)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]
