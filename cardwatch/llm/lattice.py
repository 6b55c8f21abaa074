"""Lattice of all possible SentencePiece segmentations for a batch of texts.

If two bytes are never adjacent in any vocabulary piece, no piece can span them. Texts are split at these boundaries
into roughly word-sized segments that are tokenized independently. The lattice is built once per distinct segment
in the batch.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    row_numbers,
    utf8_buffers,
)

SPACE_MARK = "▁"
NO_EDGE = -1


class Vocabulary(NamedTuple):
    """Bytes and log-probability per token id. `ordinary` lists regular piece ids, `byte_ids` the byte fallback ids."""

    surfaces: list[bytes]
    scores: np.ndarray
    ordinary: list[int]
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load the vocabulary from a SentencePiece model with byte fallback.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the merges, so BPE piece
        probabilities are derived from the ids, which follow merge order, using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in regular_ids
        }
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(weights / weights.sum())
        scores[byte_ids] = scores[regular_ids].min()
        return cls(
            [surfaces.get(piece, b"") for piece in ids],
            scores,
            regular_ids,
            np.array(byte_ids),
        )


class PieceTrie:
    """Byte trie: `steps[state, byte]` is the next state, or 0; `pieces[state]` is the piece ending there, or -1."""

    def __init__(self, vocabulary: Vocabulary):
        transitions: dict[int, int] = {}
        piece_by_state = {}
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[0x80:, 0x80:0xC0] = True
        for piece in vocabulary.ordinary:
            state = 0
            for byte in vocabulary.surfaces[piece]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece
        parents, last_bytes = np.divmod(np.array([0, *transitions]), 256)
        self.may_join[last_bytes[parents[parents > 0]], last_bytes[parents > 0]] = True
        self.steps = np.zeros((len(parents), 256), np.min_scalar_type(len(parents)))
        self.steps.flat[list(transitions)] = list(transitions.values())
        self.pieces = np.full(len(parents), -1, np.int32)
        self.pieces[list(piece_by_state)] = list(piece_by_state.values())


class Lattice:
    """Segmentation lattice used to sample tokenizations.

    Each edge has a `piece`, its `size` in bytes, `source` and `target` nodes, and a `log_prob` given the source.
    A node's outgoing edges are `first_edge[node]:first_edge[node + 1]`. Nodes are ordered by distance from the end
    of their segment, terminal nodes first, so each step of the backward pass operates on a contiguous slice.
    A segmentation's probability is proportional to the product of its piece probabilities raised to `alpha`.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: Vocabulary,
        trie: PieceTrie,
        alpha: float,
    ):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~trie.may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        text, segment_offsets = utf8_buffers(segments.dictionary)
        lengths = np.diff(segment_offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        self._levels = lengths_to_offsets(
            np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        )
        entry_nodes = np.empty(len(lengths), np.int32)
        entry_nodes[longest_first] = self._levels[lengths[longest_first]] + np.arange(
            len(lengths)
        )
        self._starts = boundaries[:-1]
        self._entries = entry_nodes[segments.indices.to_numpy()]

        remaining = row_numbers(self._levels)
        rank = np.arange(len(remaining)) - self._levels[remaining]
        self._match(
            text,
            segment_offsets[1:][longest_first][rank] - remaining,
            remaining,
            vocabulary,
            trie,
        )
        self.target = (
            self._levels[remaining[self.source] - self.size] + rank[self.source]
        ).astype(np.int32)
        self._weigh(alpha * vocabulary.scores[self.piece])

    def is_inside_segment(self, node: np.ndarray) -> np.ndarray:
        return node >= self._levels[1]

    def choose(self, node: int, draw: float) -> int:
        """Sample an outgoing edge of `node` using a uniform random draw."""
        edge = self.first_edge[node]
        while draw >= self._thresholds[edge]:
            edge += 1
        return edge

    def walk(self, draws: np.ndarray) -> np.ndarray:
        """Sample a path through every segment, applying a vectorized `choose` with one random draw per byte.

        Returns the edge selected at each byte position, or NO_EDGE.
        """
        sampled_edges = np.full(len(draws), NO_EDGE, np.int32)
        positions, nodes = self._starts, self._entries
        while len(positions):
            edges = self.first_edge.take(nodes)
            node_draws = draws.take(positions)
            pending = np.flatnonzero(node_draws >= self._thresholds.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    node_draws.take(pending) >= self._thresholds.take(next_edges)
                )
            sampled_edges[positions] = edges
            nodes = self.target.take(edges)
            active = np.flatnonzero(self.is_inside_segment(nodes))
            positions = positions.take(active) + self.size.take(edges.take(active))
            nodes = nodes.take(active)
        return sampled_edges

    def _match(
        self,
        text: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
        vocabulary: Vocabulary,
        trie: PieceTrie,
    ) -> None:
        """Find the pieces that start at each node, longest first. Out-of-vocabulary characters use byte fallback."""
        nodes = np.flatnonzero(remaining)
        lead_bytes = np.zeros(len(remaining), np.uint8)
        lead_bytes[nodes] = text[positions[nodes]]
        character_sizes = (
            1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")[lead_bytes]
        )
        matches = []
        needs_fallback = remaining > 0
        states = np.zeros(len(nodes), np.intp)
        while len(nodes):
            size = len(matches) + 1
            states = trie.steps.take(
                states << 8 | text.take(positions.take(nodes) + size - 1)
            ).astype(np.intp)
            pieces = trie.pieces.take(states)
            matched_nodes = nodes.compress(pieces >= 0)
            matches.append((matched_nodes, pieces.compress(pieces >= 0), size))
            needs_fallback[
                matched_nodes.compress(character_sizes.take(matched_nodes) == size)
            ] = False
            active = np.flatnonzero((states > 0) & (remaining.take(nodes) > size))
            nodes, states = nodes.take(active), states.take(active)
        matches.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_ids[lead_bytes[needs_fallback]],
                1,
            ),
        )

        self.first_edge = lengths_to_offsets(
            np.bincount(
                np.concatenate([nodes for nodes, _, _ in matches]),
                minlength=len(remaining),
            )
        )
        self.source = row_numbers(self.first_edge)
        self.piece, self.size = np.empty(len(self.source), np.int32), np.empty(
            len(self.source), np.int16
        )
        next_slot = self.first_edge[:-1].copy()
        for nodes, pieces, size in reversed(matches):
            edges = next_slot.take(nodes)
            self.piece[edges], self.size[edges], next_slot[nodes] = (
                pieces,
                size,
                edges + 1,
            )

    def _weigh(self, scores: np.ndarray) -> None:
        """Run the backward pass, weighting each edge by the total weight of all paths from its target."""
        log_totals = np.zeros(self._levels[-1])
        self.log_prob = scores
        for start, stop in pairwise(self._levels[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            sources = self.source[edges] - start
            weights = scores[edges] + log_totals.take(self.target[edges])
            maxima = np.full(stop - start, -np.inf)
            np.maximum.at(maxima, sources, weights)
            log_totals[start:stop] = maxima + np.log(
                np.bincount(sources, np.exp(weights - maxima.take(sources)))
            )
            self.log_prob[edges] = weights - log_totals[start:stop].take(sources)

        # Accumulate probabilities per node: a global cumulative sum would make rounding depend on the rest of the batch.
        self._thresholds = np.exp(self.log_prob).astype(np.float32)
        self._thresholds[self.first_edge[self._levels[1] + 1 :] - 1] = np.inf
        edges = self.first_edge[self._levels[1] : -1]
        while len(
            edges := edges.compress(np.isfinite(self._thresholds.take(edges))) + 1
        ):
            self._thresholds[edges] += self._thresholds.take(edges - 1)
