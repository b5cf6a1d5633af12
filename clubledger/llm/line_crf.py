"""A linear-chain conditional random field that labels each line of a text as content or boilerplate."""

from dataclasses import dataclass

import numpy as np

from clubledger.llm.gradient import maximise_with_adam
from clubledger.llm.line_features import FEATURES

BOILERPLATE, CONTENT = 0, 1

# Prior feature weights, where positive values favour content. Training is regularised towards these values, so
# types of boilerplate missing from the training data are still recognised.
_PRIOR_WEIGHTS = {
    "bias": -1.5,
    "length": 3.5,
    "ends_sentence": 2.0,
    "symbols": -6.0,
    "exclamations": -4.0,
    "capitals": -5.0,
    "digits": -5.0,
    "long_words": 0.0,
    "stutter": -6.0,
    "repeats": -1.5,
    "duplicate": -2.5,
    "site_words": -5.0,
}
_PRIOR_TRANSITIONS = [[0.5, -0.5], [-0.5, 0.5]]


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores content as ``features @ weights`` and boilerplate as 0, plus transitions between lines."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def prior(cls) -> "LineCrf":
        return cls(
            np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
            np.array(_PRIOR_TRANSITIONS),
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, prior_strength: float = 1.0
    ) -> "LineCrf":
        """Fit by MAP estimation on equal-length sequences. ``features`` has shape (sequence, line, feature)."""
        prior = cls.prior()
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        ).reshape(2, 2)

        def compute_gradients(
            weights: np.ndarray, transitions: np.ndarray
        ) -> list[np.ndarray]:
            content_probs, expected_transitions = cls(weights, transitions).marginals(
                features
            )
            return [
                np.einsum("sl,slf->f", labels - content_probs, features)
                - prior_strength * (weights - prior.weights),
                observed_transitions
                - expected_transitions
                - prior_strength * (transitions - prior.transitions),
            ]

        return cls(
            *maximise_with_adam(
                compute_gradients,
                [prior.weights, prior.transitions],
                steps=120,
                rate=0.1,
            )
        )

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-line content probabilities and expected transition counts with the forward-backward algorithm."""
        scores = (features @ self.weights).T
        emissions = np.exp(np.stack([-scores / 2, scores / 2], axis=2))
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for line in range(1, len(emissions)):
            forward[line] *= _normalise(forward[line - 1]) @ exp_transitions
            backward[-line - 1] = (
                _normalise(emissions[-line] * backward[-line]) @ exp_transitions.T
            )
        joint = (
            forward[:-1, :, :, None]
            * exp_transitions
            * (emissions * backward)[1:, :, None, :]
        )
        expected_transitions = (joint / joint.sum(axis=(2, 3), keepdims=True)).sum(
            axis=(0, 1)
        )
        return _normalise(forward * backward)[:, :, CONTENT].T, expected_transitions

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each text and return a boolean mask of content lines."""
        scores, transitions, offsets = (
            (features @ self.weights).tolist(),
            self.transitions.tolist(),
            offsets.tolist(),
        )
        labels = [
            label
            for start, end in zip(offsets, offsets[1:])
            for label in _viterbi(scores[start:end], transitions)
        ]
        return np.array(labels, bool)


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[int]:
    """Return the highest-scoring label sequence, breaking ties in favour of content."""
    if not scores:
        return []
    best, backpointers = (0.0, scores[0]), []
    for score in scores[1:]:
        path_scores = [
            (
                best[BOILERPLATE] + transitions[BOILERPLATE][to],
                best[CONTENT] + transitions[CONTENT][to],
            )
            for to in range(2)
        ]
        backpointers.append(
            [
                int(incoming[CONTENT] >= incoming[BOILERPLATE])
                for incoming in path_scores
            ]
        )
        best = max(path_scores[BOILERPLATE]), max(path_scores[CONTENT]) + score
    labels = [int(best[CONTENT] >= best[BOILERPLATE])]
    for pointers in reversed(backpointers):
        labels.append(pointers[labels[-1]])
    return labels[::-1]


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
