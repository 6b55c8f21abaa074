"""Exact Jaccard similarity join of two bounded groups of sets within a single task.

Both skipping techniques are from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
Token ids follow a global order across the corpus. Tokens unique to one set sort first and are not stored: they
only contribute to the set's size and to the positions of its other tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    select_rows,
)

UNKNOWN = -1
FIELD_BITS = 32


class TokenSets(NamedTuple):
    """Each set's stored tokens in ascending order, and its size including omitted tokens."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def tokens_left(self) -> np.ndarray:
        """Return the suffix length from each token to the end of its set, including the token itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.tokens)
        )

    def in_prefix(self, percent: int) -> np.ndarray:
        """Return a mask of prefix tokens: those that could be the first token shared with a similar set."""
        return self.tokens_left() >= np.repeat(
            min_similar_size(self.sizes, percent), np.diff(self.offsets)
        )


def min_similar_size(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum size of a similar set, which is also the minimum overlap with any similar set."""
    return -(-percent * size // 100)


def min_overlap(size: np.ndarray, other_size: np.ndarray, percent: int) -> np.ndarray:
    return -(-percent * (size + other_size) // (100 + percent))


class SkipIndex:
    """Inverted index of prefix tokens, with posting lists split into blocks by set size, each sorted by position.

    Once an entry's position is too large to reach the required overlap, the rest of its block can be skipped.
    A probe finds that cutoff by binary search and never scans past it.
    """

    def __init__(self, sets: TokenSets, is_indexed: np.ndarray, percent: int):
        set_ids = row_numbers(sets.offsets)
        entries = np.flatnonzero(sets.in_prefix(percent) & is_indexed[set_ids])
        sizes = sets.sizes[set_ids[entries]]
        block_keys = sets.tokens[entries] << FIELD_BITS | sizes
        positions = sizes - sets.tokens_left()[entries]
        order = np.lexsort((positions, block_keys))
        self._bounds = run_offsets(block_keys[order])
        self._blocks = block_keys[order][self._bounds[:-1]]
        self._positions = row_numbers(self._bounds) << FIELD_BITS | positions[order]
        self._owners = set_ids[entries[order]]
        self._percent = percent

    def probe(self, tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the set id and token of each entry that passes the length filter and both position filters."""
        min_size = min_similar_size(size, self._percent)
        suffix_lengths = np.arange(len(tokens), min_size - 1, -1)
        token_keys = tokens[: len(suffix_lengths)] << FIELD_BITS
        max_sizes = suffix_lengths * (100 + self._percent) // self._percent - size
        starts = np.searchsorted(self._blocks, token_keys + min_size)
        blocks = concat_ranges(
            starts,
            np.maximum(
                np.searchsorted(self._blocks, token_keys + max_sizes, "right") - starts,
                0,
            ),
        )
        block_tokens, sizes = np.divmod(self._blocks[blocks], 1 << FIELD_BITS)
        max_positions = sizes - min_overlap(size, sizes, self._percent)
        lengths = (
            np.searchsorted(
                self._positions, (blocks << FIELD_BITS) + max_positions, "right"
            )
            - self._bounds[blocks]
        )
        return self._owners[concat_ranges(self._bounds[blocks], lengths)], np.repeat(
            block_tokens, lengths
        )


class OverlapCounter:
    """Counts overlaps with indexed sets, incrementally updating the previous probe's counts when that is cheaper.

    overlap(B, C) = overlap(A, C) + |C & (B - A)| - |C & (A - B)|, so when consecutive probes are highly similar,
    only the few differing tokens are looked up. `derived` counts the overlaps computed this way.
    """

    def __init__(self, sets: TokenSets, is_indexed: np.ndarray):
        set_ids = row_numbers(sets.offsets)
        tokens = sets.tokens[is_indexed[set_ids]]
        self._sets = sets
        self._is_probed = np.zeros(sets.tokens.max() + 1, bool)
        self._holders = set_ids[is_indexed[set_ids]][np.argsort(tokens, kind="stable")]
        self._lists = lengths_to_offsets(
            np.bincount(tokens, minlength=len(self._is_probed))
        )
        self._previous = sets.tokens[:0]
        self._overlaps = np.full(len(sets.sizes), UNKNOWN)
        self.derived = 0

    def overlaps(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        counts = np.full(len(self._overlaps), UNKNOWN)
        cached = candidates[self._overlaps[candidates] != UNKNOWN]
        if len(cached):
            added = np.setdiff1d(tokens, self._previous, True)
            removed = np.setdiff1d(self._previous, tokens, True)
            changed = np.concatenate([added, removed])
            if (
                self._lists[changed + 1] - self._lists[changed]
            ).sum() < self._sets.sizes[cached].sum():
                counts[cached] = (
                    self._overlaps
                    + self._count_holders(added)
                    - self._count_holders(removed)
                )[cached]
                self.derived += len(cached)
        remaining = candidates[counts[candidates] == UNKNOWN]
        token_indices, offsets = select_rows(self._sets.offsets, remaining)
        self._is_probed[self._previous] = False
        self._is_probed[tokens] = True
        counts[remaining] = row_sums(
            self._is_probed[self._sets.tokens[token_indices]], offsets, np.int64
        )
        self._previous, self._overlaps = tokens, counts
        return counts[candidates]

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._holders[select_rows(self._lists, tokens)[0]],
            minlength=len(self._overlaps),
        )


def find_similar_sets(
    sets: TokenSets,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
    assigned_tokens: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set with the indexed sets that are at least `percent` similar to it, without duplicate pairs.

    This task emits a pair only if its first common token is in `assigned_tokens`.
    """
    vocabulary, tokens = np.unique(sets.tokens, return_inverse=True)
    sets = sets._replace(tokens=tokens)
    is_assigned = np.append(np.isin(vocabulary, assigned_tokens), False)
    index = SkipIndex(sets, is_indexed, percent)
    counter = OverlapCounter(sets, is_indexed)
    probes = np.flatnonzero(is_probe)
    is_unprocessed = np.ones(len(sets.sizes), bool)
    # Highly similar sets usually share their median token, so sorting by it tends to probe them consecutively.
    median_tokens = tokens[(sets.offsets[probes] + sets.offsets[probes + 1]) // 2]
    for probe in probes[np.argsort(median_tokens, kind="stable")].tolist():
        is_unprocessed[probe] = False
        first_common_token = np.full(len(sets.sizes), len(vocabulary))
        np.minimum.at(
            first_common_token, *index.probe(sets.of(probe), sets.sizes[probe])
        )
        candidates = np.flatnonzero(is_assigned[first_common_token] & is_unprocessed)
        if len(candidates):
            required_overlaps = min_overlap(
                sets.sizes[probe], sets.sizes[candidates], percent
            )
            yield probe, candidates[
                counter.overlaps(sets.of(probe), candidates) >= required_overlaps
            ]
