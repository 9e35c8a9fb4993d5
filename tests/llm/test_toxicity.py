import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import queries
from cardrisk.llm.frames import read_table
from cardrisk.llm.toxicity import NGRAM_SIZES, count_ngrams, train_toxicity
from tests.comparing import assert_rows_equal, auroc
from tests.llm.corpora import make_documents, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Both vocabularies are synthetic.
TOXIC_WORDS = ["grubnik", "snarfle", "blortish"]
NEUTRAL_WORDS = [
    "river",
    "stone",
    "garden",
    "window",
    "paper",
    "morning",
    "yellow",
    "table",
]


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    held_out_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert auroc(held_out_pdf["toxic"], held_out_pdf["score"]) > 0.95
    positive_rates = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    models = [
        queries.train_standard_toxicity_model(spark, str(path))
        for path in (small_dir, tmp_path)
    ]
    np.testing.assert_allclose(models[0].weights, models[1].weights, atol=1e-6)


def test_handles_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(NEUTRAL_WORDS, k=20)
                + rng.choices(TOXIC_WORDS, k=3 * (doc_id % 4 == 0))
            ),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(123)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    train_df = make_documents(
        spark, [*rows, rows[0], (121, None), (122, ""), (None, "river")]
    )
    model = train_toxicity(
        with_conflicting_columns(train_df), make_documents(spark, labels, LABEL_SCHEMA)
    )

    cases = [
        (1, None, 0),
        (2, "", 0),
        (None, "SNARFLE\tgrubniks", 1),
        (3, "yellow garden", 0),
        (3, "yellow garden", 0),
        (4, "stone table " * 100_000, 0),
        (5, "stone table " * 100_000 + "blortish snarfle", 1),
    ]
    scored_df = model.score(
        with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted", F.col("score").between(0, 1), "label"),
        [(doc_id, predicted, True, "theirs") for doc_id, _, predicted in cases],
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_without_usable_training_data(spark, marks):
    docs_df = make_documents(spark, [(1, "river"), (2, None)])
    model = train_toxicity(docs_df, make_documents(spark, marks, LABEL_SCHEMA))
    assert_rows_equal(model.score(docs_df).select("predicted"), [(0,), (0,)])
    assert model.score(make_documents(spark, [])).collect() == []


def test_counts_ngrams_per_text():
    texts = ["Banana  banana", "", "é😀", "a"]
    row_indices, _, values = count_ngrams(pa.array(texts))
    for row_index, text in enumerate(
        f" {' '.join(text.lower().split())} " for text in texts
    ):
        counts = Counter(
            text[i : i + n] for n in NGRAM_SIZES for i in range(len(text) - n + 1)
        )
        expected = sorted(1 + math.log(count) for count in counts.values())
        assert sorted(values[row_indices == row_index]) == pytest.approx(expected)
