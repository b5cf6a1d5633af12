"""Sample lattice paths without replacement, using A* search on Gumbel-perturbed log-probabilities.

Adding Gumbel noise to the log-probability of every path and taking the top k gives a sample without replacement. The
noise is sampled top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019): each priority queue
entry is a set of paths, and its priority is the maximum perturbed score in that set. That bound is exact, so the
search only expands sets that contain a top-k path.
"""

import heapq
import math
import random
from dataclasses import dataclass, field
from itertools import count

import numpy as np

from clubledger.llm.lattice import Lattice

_MIN_PROBABILITY = 1e-300


@dataclass
class Path:
    """A complete lattice path. ``rest[step]`` is the log-probability of the suffix starting at that step."""

    edges: np.ndarray
    rest: np.ndarray

    @property
    def log_probability(self) -> float:
        return float(self.rest[0]) if len(self.rest) else 0.0


@dataclass
class GumbelSearch:
    """Search state for a single text in a lattice.

    A queue entry (path, step, edge) represents the paths that share a sampled path's prefix up to that step and then
    take the given alternative edge. If the edge is None, it represents all paths that diverge at or after that step.
    """

    lattice: Lattice
    start: int
    noise: random.Random
    paths: list[Path] = field(default_factory=list)
    _agenda: list[tuple] = field(default_factory=list)
    _arrivals: count = field(default_factory=count)

    def advance(self, edges: np.ndarray, starts: np.ndarray) -> None:
        """Append the path with the next highest perturbed score to ``paths``, if there is one.

        The argmax of a set is distributed as an ordinary sample from that set. ``edges`` and ``starts`` describe a
        fresh sample for the whole text, which supplies the suffix that the set leaves unconstrained.
        """
        if not self.paths:
            self._found(edges, 0, self._gumbel())
            return
        while self._agenda:
            neg_score, _, path, step, edge = heapq.heappop(self._agenda)
            if edge is None:
                self._split(path, step, -neg_score)
                continue
            prefix = np.concatenate([path.edges[:step], self._finish_chunk(edge)])
            suffix_start = starts.searchsorted(
                self.start + self.lattice.length.take(prefix).sum()
            )
            self._found(
                np.concatenate([prefix, edges[suffix_start:]]), step + 1, -neg_score
            )
            return

    def log_inclusions(self) -> list[float]:
        """Return, for each path, the log-probability that its perturbed score exceeds the best unsampled score."""
        if not self._agenda:
            return [0.0] * len(self.paths)
        margins = [path.log_probability + self._agenda[0][0] for path in self.paths]
        return [
            margin if margin < -40 else _log_complement(-math.exp(min(margin, 40)))
            for margin in margins
        ]

    def _found(self, edges: np.ndarray, prefix_length: int, score: float) -> None:
        """Record a path and enqueue the rest of its set, with a maximum score truncated at the path's score."""
        path = Path(
            edges, self.lattice.log_probability.take(edges[::-1]).cumsum()[::-1]
        )
        self.paths.append(path)
        for log_mass, step, edge in self._later_departures(path, prefix_length):
            self._queue(-_log_add(-score, -log_mass - self._gumbel()), path, step, edge)

    def _split(self, path: Path, step: int, score: float) -> None:
        """Partition a set into one subset per alternative edge at ``step``, plus one for paths that diverge later."""
        path_edge = int(path.edges[step])
        prefix_log_prob = path.log_probability - float(path.rest[step])
        alternatives = (
            edge
            for edge in self.lattice.edges(self.lattice.source[path_edge])
            if edge != path_edge
        )
        subsets = [
            (prefix_log_prob + float(self.lattice.log_probability[edge]), step, edge)
            for edge in alternatives
        ]
        subsets += self._later_departures(path, step + 1)
        perturbed = [log_mass + self._gumbel() for log_mass, _, _ in subsets]
        max_value = max(perturbed)
        for value, (_, subset_step, edge) in zip(perturbed, subsets):
            # Shift the scores so that their maximum equals the score already sampled for the parent set.
            shifted = (
                score
                if value == max_value
                else -_log_add(-score, _log_complement(value - max_value) - value)
            )
            self._queue(shifted, path, subset_step, edge)

    def _later_departures(
        self, path: Path, first_step: int
    ) -> list[tuple[float, int, None]]:
        """Return the set of paths diverging at or after ``first_step`` with its log-probability, or ``[]`` if empty."""
        for step in range(first_step, len(path.edges)):
            if len(self.lattice.edges(self.lattice.source[path.edges[step]])) > 1:
                suffix_log_prob = float(path.rest[step])
                return [
                    (
                        path.log_probability
                        - suffix_log_prob
                        + _log_complement(suffix_log_prob),
                        step,
                        None,
                    )
                ]
        return []

    def _finish_chunk(self, edge: int) -> list[int]:
        lattice, edges = self.lattice, [edge]
        while (node := lattice.target[edges[-1]]) >= lattice.end_nodes:
            edges.append(
                max(
                    lattice.edges(node),
                    key=lambda e: lattice.log_probability[e] + self._gumbel(),
                )
            )
        return edges

    def _queue(self, score: float, path: Path, step: int, edge: int | None) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), path, step, edge))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.noise.random() or _MIN_PROBABILITY))


def _log_add(log_a: float, log_b: float) -> float:
    return max(log_a, log_b) + math.log1p(math.exp(-abs(log_a - log_b)))


def _log_complement(log_probability: float) -> float:
    return math.log(max(-math.expm1(log_probability), _MIN_PROBABILITY))
