"""Sample distinct lattice paths using A* search over Gumbel-perturbed log-probabilities.

Adding independent Gumbel noise to each path's log-probability makes the top k paths a sample without replacement.
Noise is sampled top-down: each set of paths is scored by the maximum over its members, and is split only when it
reaches the front of the priority queue. The lattice gives each set's exact probability, so no expansion is wasted.
See Maddison et al., "A* Sampling" (2014), and Kool et al., "Stochastic Beams and Where to Find Them" (2019).
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

from cardwatch.llm.lattice import NO_EDGE, Lattice


class Walk(NamedTuple):
    """One text's slice of the random draws passed to `Lattice.walk` and of the edges it returned."""

    draws: np.ndarray
    taken: np.ndarray


class Sample(NamedTuple):
    edges: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """All paths that begin with `prefix`."""

    prefix: np.ndarray


class _Deviations(NamedTuple):
    """All paths that share their first `step` edges with a sampled path and then deviate from it.

    `rest[i]` is the total log-probability of `edges[i:]`.
    """

    edges: np.ndarray
    rest: np.ndarray
    step: int


def sample_paths(
    lattice: Lattice, walks: list[Walk], rng: np.random.Generator
) -> list[Sample]:
    """Sample `len(walks)` distinct paths for one text, or all paths if there are fewer, in sampling order."""
    tiebreaker = count()
    heap = [(-rng.gumbel(), next(tiebreaker), _Branch(np.empty(0, np.int32)))]
    paths = []
    while heap and len(paths) < len(walks):
        cost, _, path_set = heapq.heappop(heap)
        if isinstance(path_set, _Branch):
            edges = _complete_path(lattice, path_set.prefix, walks[len(paths)])
            suffix_log_probs = np.zeros(len(edges) + 1)
            np.cumsum(
                lattice.log_prob.take(edges[::-1]),
                out=suffix_log_probs[-2::-1] if len(edges) else None,
            )
            paths.append((edges, float(suffix_log_probs[0])))
            subsets = _find_deviations(edges, suffix_log_probs, len(path_set.prefix))
            scores = [rng.gumbel(log_mass) for log_mass, _ in subsets]
        else:
            subsets = _split_deviations(lattice, path_set)
            scores = [rng.gumbel(log_mass) for log_mass, _ in subsets]
            argmax = scores.index(max(scores))
            scores = [
                math.inf if index == argmax else rng.gumbel(log_mass)
                for index, (log_mass, _) in enumerate(subsets)
            ]
        # Truncate each subset's Gumbel score at its parent's score. The argmax subset inherits that score exactly.
        for score, (_, subset) in zip(scores, subsets):
            heapq.heappush(
                heap, (float(np.logaddexp(cost, -score)), next(tiebreaker), subset)
            )
    threshold = -heap[0][0] if heap else -math.inf
    return [
        Sample(edges, log_prob, _log_inclusion_probability(log_prob - threshold))
        for edges, log_prob in paths
    ]


def _complete_path(lattice: Lattice, prefix: np.ndarray, walk: Walk) -> np.ndarray:
    """Extend `prefix` by sampling edges until it rejoins the precomputed walk.

    A branch's highest-scoring path is distributed as an ordinary sample from that branch.
    """
    position = int(lattice.size.take(prefix).sum())
    edges = prefix[-1:].tolist()
    while edges and lattice.is_inside_segment(node := lattice.target[edges[-1]]):
        edges.append(lattice.choose(node, walk.draws[position]))
        position += int(lattice.size[edges[-1]])
    suffix = walk.taken[position:]
    return np.concatenate(
        [prefix[:-1], np.array(edges, np.int32), suffix.compress(suffix != NO_EDGE)]
    )


def _find_deviations(
    edges: np.ndarray, suffix_log_probs: np.ndarray, step: int
) -> list[tuple[float, _Deviations]]:
    """Return the log-probability and set of paths deviating at or after `step`, or an empty list if none do."""
    if suffix_log_probs[step] >= 0:
        return []
    return [
        (
            suffix_log_probs[0]
            - suffix_log_probs[step]
            + math.log(-math.expm1(suffix_log_probs[step])),
            _Deviations(edges, suffix_log_probs, step),
        )
    ]


def _split_deviations(
    lattice: Lattice, deviations: _Deviations
) -> list[tuple[float, _Branch | _Deviations]]:
    """Split the set into one branch per alternative edge at the next branching node, plus any later deviations."""
    edges, suffix_log_probs, step = deviations
    while True:
        node = lattice.source[edges[step]]
        alternatives = [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge != edges[step]
        ]
        if alternatives:
            break
        step += 1
    branches = [
        (
            suffix_log_probs[0] - suffix_log_probs[step] + lattice.log_prob[edge],
            np.append(edges[:step], edge),
        )
        for edge in alternatives
    ]
    return [
        (log_mass, _Branch(prefix)) for log_mass, prefix in branches
    ] + _find_deviations(edges, suffix_log_probs, step + 1)


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a path's Gumbel-perturbed score exceeds the best unsampled score.

    `margin` is the path's log-probability minus that threshold.
    """
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
