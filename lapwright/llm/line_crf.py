"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over the lines of a document."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from lapwright.llm.learning import optimize_with_adam
from lapwright.llm.line_counts import Lines

BOILERPLATE, CONTENT = 0, 1

# Default feature weights before training. Features are in [0, 1], and positive weights favour the content label.
RULE_WEIGHTS = {
    "bias": -1.0,
    "length": 4.0,
    "opens_sentence": 0.5,
    "closes_sentence": 2.0,
    "fragment": -2.0,
    "capitals": -7.0,
    "digits": -6.0,
    "symbols": -12.0,
    "exclamations": -4.0,
    "stutters": -9.0,
    "repeats": -1.5,
    "furniture": -6.0,
    "duplicate": -3.0,
}


def extract_line_features(lines: Lines) -> np.ndarray:
    """Return a (lines, features) matrix with columns in ``RULE_WEIGHTS`` order."""
    counts = lines.counts
    word_counts = counts["words"]
    features = {
        "bias": np.ones(len(word_counts)),
        "length": np.log2(word_counts) / 6,
        "opens_sentence": counts["opens"],
        "closes_sentence": counts["closes"],
        "fragment": (word_counts <= 6) & ~counts["closes"],
        "capitals": (counts["upper"] - counts["opens"])
        / np.maximum(counts["upper"] + counts["lower"], 1),
        "digits": counts["digits"] / np.maximum(counts["chars"], 1),
        "symbols": counts["symbols"] / word_counts,
        "exclamations": counts["exclamations"] / word_counts,
        "stutters": counts["stutters"] / word_counts,
        "repeats": counts["repeats"] / word_counts,
        "furniture": 4 * counts["furniture"] / word_counts,
        "duplicate": counts["duplicate"],
    }
    return np.column_stack([features[name] for name in RULE_WEIGHTS]).clip(0, 1)


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores a label sequence as ``features @ weights`` per content line, plus its ``transitions``."""

    weights: np.ndarray = field(
        default_factory=lambda: np.array(list(RULE_WEIGHTS.values()))
    )
    transitions: np.ndarray = field(default_factory=lambda: np.eye(2))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely line labels using batched Viterbi decoding. ``offsets`` delimits the documents."""
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        steps = range(1, lengths.max(initial=0))

        best_scores = self._evidence(features)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for step in steps:
            line_indices = starts[: active_counts[step]] + step
            path_scores = best_scores[line_indices - 1, :, None] + self.transitions
            backpointers[line_indices] = path_scores.argmax(axis=1)
            best_scores[line_indices] += path_scores.max(axis=1)

        labels = best_scores.argmax(axis=1)
        for step in reversed(steps):
            line_indices = starts[: active_counts[step]] + step
            labels[line_indices - 1] = backpointers[line_indices, labels[line_indices]]
        return labels

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Compute pairwise label marginals for adjacent lines by forward-backward. Sequences must have equal length."""
        emissions = self._evidence(features)
        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, emissions.shape[1]):
            forward[:, step] += np.logaddexp.reduce(
                forward[:, step - 1, :, None] + self.transitions, axis=1
            )
            backward[:, -step - 1] += np.logaddexp.reduce(
                backward[:, -step, None, :] + self.transitions, axis=2
            )
        log_normaliser = np.logaddexp.reduce(forward[:, -1], axis=1)[
            :, None, None, None
        ]
        return np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + backward[:, 1:, None, :]
            - log_normaliser
        )

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        prior_strength: float = 2.0,
        num_steps: int = 120,
    ) -> LineCrf:
        """Return the MAP model for equal-length labelled sequences, with a Gaussian prior centred on this model."""
        model = LineCrf(self.weights.copy(), self.transitions.copy())
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        ).reshape(2, 2)

        def compute_gradients() -> dict[str, np.ndarray]:
            pair_probs = model.marginals(features)
            content_probs = np.column_stack(
                [
                    pair_probs[:, 0, CONTENT].sum(axis=1),
                    pair_probs[..., CONTENT].sum(axis=2),
                ]
            )
            return {
                "weights": np.tensordot(content_probs - labels, features)
                + prior_strength * (model.weights - self.weights),
                "transitions": pair_probs.sum(axis=(0, 1))
                - observed_transitions
                + prior_strength * (model.transitions - self.transitions),
            }

        optimize_with_adam(
            {"weights": model.weights, "transitions": model.transitions},
            compute_gradients,
            num_steps,
            rate=0.2,
        )
        return model

    def _evidence(self, features: np.ndarray) -> np.ndarray:
        content_scores = features @ self.weights
        return np.stack([np.zeros_like(content_scores), content_scores], axis=-1)
