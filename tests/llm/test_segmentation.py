import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardrisk.llm import queries, segmentation
from cardrisk.llm.piece_lattice import Vocabulary
from cardrisk.llm.segmentation import decode_pieces, sample_segmentations
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_documents, generate_words, with_conflicting_columns

ALPHA = 0.1


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], segmentation.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary.load(model_path)


@pytest.fixture(scope="module")
def processor(model_path):
    return SentencePieceProcessor(model_file=model_path)


def draw(vocabulary, texts, n_samples):
    rngs = [np.random.default_rng(seed) for seed in range(len(texts))]
    block = pa.array(texts, pa.string())
    return segmentation._sample_block(
        vocabulary, block, rngs, n_samples, ALPHA
    ).to_pylist()


def enumerate_segmentations(vocabulary, processor, text):
    """Enumerate every segmentation of ``text`` and map it to its probability."""

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[end:])
                )

    segmentations = list(iter_segmentations(f" {text}".replace(" ", "▁")))
    weights = np.exp(
        [ALPHA * vocabulary.log_probs[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def test_requesting_too_many_samples_returns_each_segmentation_once(
    vocabulary, processor
):
    expected = enumerate_segmentations(vocabulary, processor, "the cat.")
    [samples] = draw(vocabulary, ["the cat."], len(expected) + 3)
    assert len(samples) == len(expected)
    assert {tuple(s["ids"]): math.exp(s["log_prob"]) for s in samples} == pytest.approx(
        expected
    )
    assert {sample["log_inclusion"] for sample in samples} == {0.0}


def test_unigram_scores_are_used_as_log_probabilities(
    model_path, processor, monkeypatch
):
    # The scores are synthetic; the pieces come from the real model.
    scores = -np.random.default_rng(3).uniform(2, 14, len(processor))
    monkeypatch.setattr(
        SentencePieceProcessor, "get_score", lambda _, ids: scores[ids].tolist()
    )
    unigram_vocabulary = Vocabulary.load(model_path)
    assert unigram_vocabulary.log_probs == pytest.approx(scores)
    expected = enumerate_segmentations(unigram_vocabulary, processor, "to be")
    [samples] = draw(unigram_vocabulary, ["to be"], len(expected))
    assert {tuple(s["ids"]): math.exp(s["log_prob"]) for s in samples} == pytest.approx(
        expected
    )


def test_distribution_matches_sampling_without_replacement(vocabulary, processor):
    probs = enumerate_segmentations(vocabulary, processor, "to be")
    trials = draw(vocabulary, ["to be"] * 20_000, 3)
    for rank in range(3):
        expected, sequence_probs = Counter(), {(): 1.0}
        for _ in range(rank + 1):
            sequence_probs = {
                (*prefix, ids): prefix_prob
                * prob
                / (1 - sum(probs[drawn_ids] for drawn_ids in prefix))
                for prefix, prefix_prob in sequence_probs.items()
                for ids, prob in probs.items()
                if ids not in prefix
            }
        for sequence, sequence_prob in sequence_probs.items():
            expected[sequence[-1]] += sequence_prob
        observed = Counter(tuple(samples[rank]["ids"]) for samples in trials)
        assert {ids: observed[ids] / len(trials) for ids in probs} == pytest.approx(
            expected, abs=0.012
        )


def test_inclusion_probabilities_give_unbiased_estimates(vocabulary, processor):
    probs = enumerate_segmentations(vocabulary, processor, "to be")
    estimates = [
        sum(
            len(s["ids"]) * math.exp(s["log_prob"] - s["log_inclusion"])
            for s in samples
        )
        for samples in draw(vocabulary, ["to be"] * 10_000, 4)
    ]
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.02)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab ▁\r\n<s>梦😀"), min_size=1, max_size=4))
def test_any_text_round_trips_through_sentencepiece_decoder(
    vocabulary, processor, texts
):
    for text, samples in zip(texts, draw(vocabulary, texts, 3)):
        assert len({tuple(sample["ids"]) for sample in samples}) == len(samples) > 0
        assert all(
            s["round_trip"] and processor.decode(s["ids"]) == text for s in samples
        )
        assert samples == sorted(samples, key=lambda sample: -sample["perturbed"])


def test_edge_cases_round_trip_and_depend_only_on_key_and_text(spark):
    sentence = "a sentence with several ways of being cut into smaller pieces " * 5
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(generate_words(150_000, 1))),
        (4, "a" * 5000),
    ]
    rows += [(5, sentence), (5, sentence), (6, sentence), (None, sentence)]
    sampled_df = sample_segmentations(
        with_conflicting_columns(make_documents(spark, rows))
    ).cache()
    exploded_df = sampled_df.select(
        "doc_id", "text", F.explode_outer("samples.ids").alias("ids")
    )
    round_trip_df = exploded_df.select(
        "doc_id", decode_pieces(F.col("ids")).eqNullSafe(F.col("text"))
    )
    assert_rows_equal(round_trip_df, [(doc_id, True) for doc_id, _ in rows + rows[2:]])

    first_run = collect_sorted_rows(
        sampled_df.filter(F.col("text") == sentence).select("doc_id", "samples.ids")
    )
    rerun_df = sample_segmentations(make_documents(spark, rows[4:]).coalesce(1))
    assert collect_sorted_rows(rerun_df.select("doc_id", "samples.ids")) == first_run
    assert first_run[1] == first_run[2] and first_run[2][1] != first_run[3][1]
    sampled_df.unpersist()


def test_decoding_skips_invalid_and_control_ids(spark, processor):
    ids = [
        None,
        -1,
        10**6,
        processor.bos_id(),
        *processor.encode("ok"),
        processor["<0xFF>"],
    ]
    assert spark.range(1).select(decode_pieces(F.lit(ids))).first()[0] == "ok�"


def test_empty_input_returns_no_rows(spark):
    assert sample_segmentations(make_documents(spark, [])).collect() == []


def test_query_round_trips_every_document(spark, small_dir):
    report_df = queries.sampled_segmentations(spark, small_dir)
    n_documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert report_df.filter("round_trip AND n_samples > 0").count() == n_documents
