"""A SentencePiece vocabulary and the lattice of all segmentations of texts into its pieces.

The lattice is built over UTF-8 bytes. It splits into independent, roughly word-sized chunks
wherever two adjacent bytes never occur together in a piece. Each distinct chunk is built only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
# Rank offset that flattens the head of the Zipf distribution used to map ranks to probabilities.
_ZIPF_SHIFT = 10
END_OF_CHUNK = 0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by ID. The ``trie`` is keyed by nibble to keep its transition table small."""

    surfaces: pa.Array
    n_bytes: np.ndarray
    is_one_char: np.ndarray
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    trie: np.ndarray
    piece_at_state: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a model with byte fallback. Its normalization rules, if any, are not applied.

        A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their
        probabilities are assumed to follow Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        piece_ids = range(len(model))
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(byte_pieces.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_by_piece = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ")
            for piece in piece_ids
            if not any(check(piece) for check in special_checks)
        }
        surfaces = [text_by_piece.get(piece, "").encode() for piece in piece_ids]
        trie, piece_at_state = _build_nibble_trie(surfaces)
        joinable = _build_joinable_byte_table(surfaces)
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        log_probs = np.array(model.get_score(list(piece_ids)))
        if (log_probs == log_probs.round()).all():
            frequencies = 1 / (np.arange(len(model)) + _ZIPF_SHIFT)
            log_probs = np.log(frequencies / frequencies.sum())
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            n_bytes=np.array([len(surface) for surface in surfaces], np.int32),
            is_one_char=np.array(
                [len(text_by_piece.get(piece, "")) == 1 for piece in piece_ids]
            ),
            log_probs=log_probs,
            byte_pieces=byte_pieces,
            trie=trie,
            piece_at_state=piece_at_state,
            joinable=joinable,
        )

    def decode(self, pieces: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Decode concatenated ID sequences to UTF-8, removing the leading space encoding adds."""
        data, offsets = _get_bytes_and_offsets(self.surfaces.take(pieces))
        ends = offsets[np.cumsum(lengths)]
        return [text.tobytes().removeprefix(b" ") for text in np.split(data, ends)[:-1]]


class Lattice:
    """All segmentations of a batch of texts, weighted by probability to the power ``alpha``.

    Texts are concatenated, with boundaries at ``text_offsets``. Each node is a byte position in a
    distinct chunk, and its outgoing edges are ``first_edge[node]:first_edge[node + 1]``. Each edge
    has a ``piece`` of length ``n_bytes``, a ``source``, a ``target`` and a transition ``log_prob``.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: list[bytes], alpha: float
    ) -> None:
        self.text_offsets = np.cumsum([0, *map(len, texts)])
        self._chunk_starts, chunks = _split_into_chunks(
            vocabulary, texts, self.text_offsets
        )
        data, offsets = _get_bytes_and_offsets(chunks.dictionary)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))

        # Number nodes backward from the chunk ends, so each depends only on lower-numbered nodes.
        compact_bytes_left = bytes_left.astype(
            np.min_scalar_type(bytes_left.max(initial=0))
        )
        node_at = np.zeros(len(data) + 1, np.intp)
        node_at[np.argsort(compact_bytes_left, kind="stable")] = np.arange(
            1, len(data) + 1
        )
        self._chunk_nodes = node_at[offsets[:-1]][chunks.indices.to_numpy()]
        self._connect(
            vocabulary,
            _find_pieces(vocabulary, data, compact_bytes_left),
            node_at,
            offsets,
        )
        self._weigh(
            (alpha * vocabulary.log_probs)[self.piece],
            1 + np.cumsum(np.bincount(compact_bytes_left)),
        )

    def _connect(
        self,
        vocabulary: Vocabulary,
        matches_by_length: list[tuple[np.ndarray, np.ndarray]],
        node_at: np.ndarray,
        chunk_offsets: np.ndarray,
    ) -> None:
        """Build the edge arrays, grouped by source node with the longest piece first."""
        target_at = node_at.copy()
        target_at[chunk_offsets] = END_OF_CHUNK
        sources = [node_at[starts] for starts, _ in matches_by_length]
        self._degrees = np.bincount(np.concatenate(sources), minlength=len(node_at))
        self.first_edge = np.append(0, np.cumsum(self._degrees))
        self.source = np.repeat(np.arange(len(node_at), dtype=np.int32), self._degrees)
        self.piece, self.target = np.empty((2, len(self.source)), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for nodes, (starts, pieces) in zip(sources, matches_by_length):
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.piece[edges] = pieces
            self.target[edges] = target_at[starts + vocabulary.n_bytes.take(pieces)]
        self.n_bytes = vocabulary.n_bytes.take(self.piece)

    def _weigh(self, scores: np.ndarray, level_ends: np.ndarray) -> None:
        """Normalize edge scores into transition probabilities using the backward algorithm."""
        log_weight = np.zeros(len(self._degrees))
        for start, end in zip(level_ends[:-1], level_ends[1:]):
            edges = slice(self.first_edge[start], self.first_edge[end])
            scores[edges] += log_weight.take(self.target[edges])
            nodes = self.source[edges] - start
            max_scores = np.full(end - start, -np.inf)
            np.maximum.at(max_scores, nodes, scores[edges])
            exp_scores = np.exp(scores[edges] - max_scores.take(nodes))
            log_weight[start:end] = max_scores + np.log(np.bincount(nodes, exp_scores))
        self.log_prob = scores - log_weight.take(self.source)

        self._cumulative = np.exp(self.log_prob)
        self._cumulative[self.first_edge[2:] - 1] = np.inf
        edges = self.first_edge[:-1][self._degrees > 2] + 1
        while len(edges):
            self._cumulative[edges] += self._cumulative[edges - 1]
            edges = edges[np.isfinite(self._cumulative[edges + 1])] + 1

    def choose(self, node: int, uniform: float) -> int:
        """Select an outgoing edge of ``node`` from a uniform draw by inverse CDF sampling."""
        edge = self.first_edge[node]
        while uniform >= self._cumulative[edge]:
            edge += 1
        return edge

    def sample(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample one segmentation per text, given one uniform draw per byte.

        Return the sampled edge that starts at each byte, or -1 where there is none.
        """
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        positions = self._chunk_starts
        nodes = self._chunk_nodes
        while len(nodes):
            draws = uniforms[positions]
            edges = self.first_edge.take(nodes)
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending.compress(
                    draws[pending] >= self._cumulative[next_edges]
                )
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END_OF_CHUNK)
            positions = positions[active] + self.n_bytes[edges[active]]
            nodes = nodes[active]
        return sampled_edges


def _build_nibble_trie(surfaces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the nibble transition table and each state's piece. State 0 is dead, 1 is the root."""
    transitions, terminal_pieces = {}, {}
    for piece, surface in enumerate(surfaces):
        state = 1
        for nibble in surface.hex():
            state = transitions.setdefault(
                16 * state + int(nibble, 16), len(transitions) + 2
            )
        terminal_pieces[state] = piece
    trie = np.zeros(16 * (len(transitions) + 2), np.int32)
    trie[list(transitions)] = list(transitions.values())
    piece_at_state = np.full(len(transitions) + 2, -1, np.int32)
    piece_at_state[list(terminal_pieces)] = list(terminal_pieces.values())
    return trie, piece_at_state


def _build_joinable_byte_table(surfaces: list[bytes]) -> np.ndarray:
    """Flag byte pairs that can occur in a piece or character, indexed by ``256 * left + right``."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces for pair in zip(surface, surface[1:])}:
        joinable[pair] = True
    return joinable.ravel()


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _split_into_chunks(
    vocabulary: Vocabulary, texts: list[bytes], text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return boundaries[:-1], chunks.dictionary_encode()


def _find_pieces(
    vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the start offsets and IDs of matching pieces, grouped by length.

    The first group holds the byte fallback pieces for out-of-vocabulary characters.
    """
    matches_by_length = []
    has_char_piece = np.zeros(len(data), bool)
    starts = np.arange(len(data))
    states = np.ones(len(data), np.int32)
    while len(starts):
        byte = data[len(matches_by_length) :][starts]
        states = vocabulary.trie.take(16 * states + (byte >> 4))
        states = vocabulary.trie.take(16 * states + (byte & 15))
        pieces = vocabulary.piece_at_state.take(states)
        matched = np.flatnonzero(pieces >= 0)
        match_starts = starts[matched]
        pieces = pieces[matched]
        has_char_piece[match_starts.compress(vocabulary.is_one_char.take(pieces))] = (
            True
        )
        matches_by_length.append((match_starts, pieces))
        active = np.flatnonzero(
            (states > 0) & (bytes_left[starts] > len(matches_by_length))
        )
        starts, states = starts[active], states[active]
    fallback_starts = np.flatnonzero(~has_char_piece)
    return [
        (fallback_starts, vocabulary.byte_pieces[data[fallback_starts]]),
        *matches_by_length,
    ]
