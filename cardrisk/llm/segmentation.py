"""Sample distinct SentencePiece segmentations of full texts and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k is equivalent
to sampling without replacement (Kool et al., 2019). An A-star search finds the top k without
enumerating the rest: it samples the maximum perturbed score of a set of segmentations, always
expands the best set, and samples each subset's score conditioned on its parent's (Maddison et al.,
2014).
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.llm.blocks import text_blocks
from cardrisk.llm.frames import limit_arrow_batch_size, repartition_small_input
from cardrisk.llm.piece_lattice import END_OF_CHUNK, Lattice, Vocabulary
from cardrisk.operators.arrow_arrays import to_list_array

DEFAULT_MODEL = "piece_bpe_32k.model"
_BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 4096
_SCORE_FIELDS = ("log_prob", "perturbed", "log_inclusion")
_SAMPLES_SCHEMA = (
    "array<struct<ids: array<int>, log_prob: double, perturbed: double, log_inclusion: double,"
    " round_trip: boolean>>"
)
_MIN_PROBABILITY_MASS = 1e-300
# When log(x) is below this value, 1 - exp(-x) equals x to double precision.
_NEGLIGIBLE_LOG_PROB = -40.0
_ANY_OTHER_EDGE = -1


def sample_segmentations(
    docs: DataFrame,
    n_samples: int = 2,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Add a ``samples`` column with up to ``n_samples`` distinct segmentations of each full text.

    Each sample contains its piece ``ids``, its ``log_prob`` over all segmentations, its
    ``perturbed`` score (the sort key), and ``round_trip``, which is true if decoding reproduces
    the text. ``log_inclusion`` is its log inclusion probability, so weighting each sample by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimator. A smaller ``alpha`` samples more
    uniformly. ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Samples depend only on the text, the ``key`` column and ``seed``, so duplicate rows get
    identical samples. Null is a valid key. A text with fewer than ``n_samples`` segmentations
    returns all of them, an empty text returns one sample with no pieces, and a null text returns
    no samples. Empty input produces empty output. Other columns are preserved, but an existing
    ``samples`` column is overwritten.
    """
    if n_samples < 1 or alpha < 0:
        raise ValueError("Need n_samples >= 1 and alpha >= 0.")
    vocabulary = _load(model_path)
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(_SAMPLES_SCHEMA)
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, row_seeds in batches:
            seeds = iter(row_seeds.to_numpy().view(np.uint64).tolist())
            for block in text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
                generators = [
                    np.random.default_rng(next(seeds)) for _ in range(len(block))
                ]
                yield _sample_block(vocabulary, block, generators, n_samples, alpha)

    row_seed = F.xxhash64(F.lit(f"segmentation:{seed}"), F.col(key).cast("string"))
    return repartition_small_input(docs).withColumn("samples", sample("text", row_seed))


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null ids, control pieces and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    vocabulary = _load(model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        pieces = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        in_vocab = (pieces >= 0) & (pieces < len(vocabulary.surfaces))
        lengths = np.bincount(
            pc.list_parent_indices(id_lists).to_numpy()[in_vocab],
            minlength=len(id_lists),
        )
        decoded = vocabulary.decode(pieces[in_vocab], lengths)
        texts = [text.decode(errors="replace") for text in decoded]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return decode(ids)


def _load(model_path: str | None) -> Vocabulary:
    return Vocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


class _Path(NamedTuple):
    """A complete segmentation. ``forks`` holds the indices of steps that have alternative edges."""

    edges: np.ndarray
    forks: np.ndarray
    log_prob: float
    arrival: float


class _Hypothesis(NamedTuple):
    """The set of segmentations that follow a sampled ``path`` up to ``fork``, then take ``edge``.

    If ``edge`` is ``_ANY_OTHER_EDGE``, they deviate from the path at that fork or any later one.
    ``arrival`` is ``exp(-score)`` for the set's maximum perturbed score. It is exponentially
    distributed with a rate equal to the set's probability, so conditioning on the first arrival
    time only shifts the others.
    """

    arrival: float
    path: int
    fork: int
    edge: int
    log_prefix: float


def _sample_block(
    vocabulary: Vocabulary,
    block: pa.Array,
    generators: list[np.random.Generator],
    n_samples: int,
    alpha: float,
) -> pa.Array:
    texts = block.cast(pa.large_binary()).to_pylist()
    prefixed_texts = [b" " + text if text else b"" for text in texts]
    lattice = Lattice(vocabulary, prefixed_texts, alpha)
    # A set's top-scoring path is an ordinary sample from that set, so the long path suffixes can be
    # sampled up front for the whole block.
    suffix_samples = [
        lattice.sample(
            np.concatenate(
                [g.random(len(t)) for g, t in zip(generators, prefixed_texts)]
            )
        )
        for _ in range(n_samples)
    ]

    rows, edges, scores = [], [], []
    for row in np.flatnonzero(block.is_valid()):
        span = slice(*lattice.text_offsets[row : row + 2])
        paths, threshold = _search_top_paths(
            lattice, [sample[span] for sample in suffix_samples], generators[row]
        )
        for path in paths:
            rows.append(row)
            edges.append(path.edges)
            scores.append(
                (
                    path.log_prob,
                    -math.log(path.arrival),
                    _log_inclusion_probability(path, threshold),
                )
            )

    lengths = np.array([len(path) for path in edges], np.int64)
    ids = lattice.piece.take(np.concatenate([np.empty(0, np.int32), *edges]))
    round_trip = [
        text == texts[row] for row, text in zip(rows, vocabulary.decode(ids, lengths))
    ]
    samples = pa.StructArray.from_arrays(
        [
            to_list_array(ids, lengths),
            *np.reshape(scores, (-1, 3)).T,
            pa.array(round_trip, pa.bool_()),
        ],
        ["ids", *_SCORE_FIELDS, "round_trip"],
    )
    return to_list_array(
        samples, np.bincount(np.array(rows, np.int64), minlength=len(texts))
    )


def _search_top_paths(
    lattice: Lattice, suffix_samples: list[np.ndarray], generator: np.random.Generator
) -> tuple[list[_Path], float]:
    """Return the top paths, at most one per suffix sample, and the next-best arrival time."""
    paths = [
        _build_path(
            lattice,
            suffix_samples[0].compress(suffix_samples[0] >= 0),
            generator.exponential(),
        )
    ]
    agenda: list[_Hypothesis] = []
    while True:
        last_path = paths[-1]
        if len(last_path.forks):
            heapq.heappush(
                agenda,
                _build_remainder_hypothesis(
                    lattice, last_path, len(paths) - 1, generator
                ),
            )
        if not agenda or len(paths) == len(suffix_samples):
            return paths, agenda[0].arrival if agenda else math.inf
        best = heapq.heappop(agenda)
        while best.edge == _ANY_OTHER_EDGE:
            for child in _expand_hypothesis(lattice, best, paths[best.path], generator):
                heapq.heappush(agenda, child)
            best = heapq.heappop(agenda)
        paths.append(
            _complete_path(
                lattice, best, paths[best.path], suffix_samples[len(paths)], generator
            )
        )


def _build_path(
    lattice: Lattice, edges: np.ndarray, arrival: float, n_fixed: int = 0
) -> _Path:
    """Build a path, omitting forks in the first ``n_fixed`` steps, which an earlier path covers."""
    log_probs = lattice.log_prob.take(edges)
    return _Path(
        edges,
        n_fixed + np.flatnonzero(log_probs[n_fixed:] < 0),
        float(log_probs.sum()),
        arrival,
    )


def _deviation_probability(
    lattice: Lattice, path: _Path, fork: int, log_prefix: float
) -> float:
    """Return the probability of following ``path`` up to ``fork`` and deviating there or later."""
    log_suffix = min(
        path.log_prob - log_prefix, lattice.log_prob[path.edges[path.forks[fork]]]
    )
    return max(-math.exp(log_prefix) * math.expm1(log_suffix), _MIN_PROBABILITY_MASS)


def _build_remainder_hypothesis(
    lattice: Lattice, path: _Path, number: int, generator: np.random.Generator
) -> _Hypothesis:
    """Build the hypothesis for the rest of the set in which ``path`` had the top score."""
    log_prefix = float(lattice.log_prob.take(path.edges[: path.forks[0]]).sum())
    delay = generator.exponential() / _deviation_probability(
        lattice, path, 0, log_prefix
    )
    return _Hypothesis(path.arrival + delay, number, 0, _ANY_OTHER_EDGE, log_prefix)


def _expand_hypothesis(
    lattice: Lattice, whole: _Hypothesis, path: _Path, generator: np.random.Generator
) -> list[_Hypothesis]:
    """Return one child hypothesis per alternative edge at the fork, plus one for later forks."""
    path_edge = path.edges[path.forks[whole.fork]]
    node = lattice.source[path_edge]
    children, delays = [], []
    for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1]):
        log_prefix = whole.log_prefix + float(lattice.log_prob[edge])
        if edge != path_edge:
            children.append((whole.fork, edge, log_prefix))
            delays.append(
                generator.exponential()
                / max(math.exp(log_prefix), _MIN_PROBABILITY_MASS)
            )
        elif whole.fork + 1 < len(path.forks):
            children.append((whole.fork + 1, _ANY_OTHER_EDGE, log_prefix))
            mass = _deviation_probability(lattice, path, whole.fork + 1, log_prefix)
            delays.append(generator.exponential() / mass)
    min_delay = min(delays)
    return [
        _Hypothesis(whole.arrival + (delay - min_delay), whole.path, *child)
        for child, delay in zip(children, delays)
    ]


def _complete_path(
    lattice: Lattice,
    hypothesis: _Hypothesis,
    path: _Path,
    suffix_sample: np.ndarray,
    generator: np.random.Generator,
) -> _Path:
    """Build a hypothesis's top path: sample to the end of its chunk, then use ``suffix_sample``."""
    step = path.forks[hypothesis.fork]
    branch_edges = [hypothesis.edge]
    while (node := lattice.target[branch_edges[-1]]) != END_OF_CHUNK:
        branch_edges.append(lattice.choose(node, generator.random()))
    prefix = np.concatenate([path.edges[:step], branch_edges], dtype=np.int32)
    suffix = suffix_sample[lattice.n_bytes.take(prefix).sum() :]
    return _build_path(
        lattice,
        np.append(prefix, suffix.compress(suffix >= 0)),
        hypothesis.arrival,
        step + 1,
    )


def _log_inclusion_probability(path: _Path, threshold: float) -> float:
    """Return the log-probability that the path's arrival time precedes the best excluded path's."""
    log_rate = path.log_prob + math.log(threshold)
    return (
        log_rate
        if log_rate < _NEGLIGIBLE_LOG_PROB
        else math.log(-math.expm1(-math.exp(log_rate)))
    )
