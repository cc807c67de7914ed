"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The emission score for label 1 is the sum of the position's feature weights. The transition score
between adjacent positions depends on both labels and on the kind of edge that joins them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.15


class Chain(NamedTuple):
    """A training sequence with feature names, incoming edge kind and true label per position."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainCrf:
    weights: dict[str, float]
    transitions: list[
        list[list[float]]
    ]  # Indexed by edge kind, previous label and current label.

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        edge_kinds: int,
        l2_penalty: float = 1.0,
        steps: int = 150,
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood with Adam."""
        batch = ChainBatch(chains, edge_kinds)
        params, mean, mean_sq = np.zeros((3, len(batch.names) + 4 * edge_kinds))
        for step in range(1, steps + 1 if chains else 0):
            gradient = batch.gradient(params) - l2_penalty * params
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.95 * mean_sq + 0.05 * gradient**2
            scale = np.sqrt(mean_sq / (1 - 0.95**step)) + 1e-6
            params += (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * mean
                / (1 - 0.9**step)
                / scale
            )
        weights, transitions = batch.split(params)
        return cls(dict(zip(batch.names, weights.tolist())), transitions.tolist())

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties go to label 0."""
        scores = [sum(map(self.weights.get, names, repeat(0.0))) for names in features]
        if not scores:
            return []
        best0, best1, backpointers = 0.0, scores[0], []
        for score, edge in zip(scores[1:], edges[1:]):
            (t00, t01), (t10, t11) = self.transitions[edge]
            backpointers.append((best1 + t10 > best0 + t00, best1 + t11 > best0 + t01))
            best0, best1 = (
                max(best0 + t00, best1 + t10),
                max(best0 + t01, best1 + t11) + score,
            )
        labels = [best1 > best0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class ChainBatch:
    """Labelled chains concatenated for a single vectorised forward-backward pass."""

    def __init__(self, chains: Sequence[Chain], edge_kinds: int):
        features = [names for chain in chains for names in chain.features]
        self.names = sorted({name for names in features for name in names})
        name_to_id = {name: index for index, name in enumerate(self.names)}
        self._feature = np.array(
            [name_to_id[name] for names in features for name in names], int
        )
        self._position = np.repeat(
            np.arange(len(features)), [len(names) for names in features]
        )
        self._edges = np.array([edge for chain in chains for edge in chain.edges], int)
        self._labels = np.array(
            [label for chain in chains for label in chain.labels], int
        )
        self._edge_kinds = edge_kinds
        offsets = np.array(
            [i for chain in chains for i in range(len(chain.labels))], int
        )
        self._inner = np.flatnonzero(offsets)
        self._levels = [
            np.flatnonzero(offsets == i) for i in range(1, offsets.max(initial=0) + 1)
        ]

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: len(self.names)], params[len(self.names) :].reshape(-1, 2, 2)

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected feature counts."""
        weights, transitions = self.split(params)
        scores = np.bincount(self._position, weights[self._feature], len(self._labels))
        emissions = np.column_stack([np.zeros_like(scores), scores])
        log_potentials = transitions[self._edges] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._levels:
            path_scores = forward[idx - 1, :, None] + log_potentials[idx]
            forward[idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(self._levels):
            path_scores = log_potentials[idx] + backward[idx, None, :]
            backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

        label_scores, idx = forward + backward, self._inner
        log_z = np.logaddexp(label_scores[:, 0], label_scores[:, 1])
        residuals = self._labels - np.exp(label_scores[:, 1] - log_z)
        pair_scores = (
            forward[idx - 1, :, None] + log_potentials[idx] + backward[idx, None, :]
        )
        pair_residuals = -np.exp(pair_scores - log_z[idx, None, None])
        pair_residuals[
            np.arange(len(idx)), self._labels[idx - 1], self._labels[idx]
        ] += 1
        transition_grad = [
            pair_residuals[self._edges[idx] == k].sum(axis=0)
            for k in range(self._edge_kinds)
        ]
        weight_grad = np.bincount(
            self._feature, residuals[self._position], len(self.names)
        )
        return np.append(weight_grad, transition_grad)
