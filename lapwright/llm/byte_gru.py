"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte of a sequence.

Batches are time-major byte matrices with one sequence per column, so each step of the recurrence is a few matrix
operations over all sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapwright.llm.learning import optimize_with_adam

# Pads short sequences. This byte never occurs in UTF-8 and leaves the hidden state unchanged.
PADDING = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = slice(None), slice(None, None, -1)


class _StepState(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    hidden: int = 16
    steps: int = 300
    batch: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ByteGru:
    """Weights for each direction: input and recurrent weights for the three gates, and output weights per label."""

    from_byte: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise a network with small random weights and update gates biased towards keeping the hidden state."""
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.from_byte[:, _UPDATE] += 1.5
        network.from_byte[:, _UPDATE, PADDING] = 1e4
        return network

    @classmethod
    def fit(
        cls,
        sequences: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> ByteGru:
        """Train on the rows of ``sequences`` with class-balanced sampling, using a row's label for all its bytes."""
        rng = np.random.default_rng(config.seed)
        label_counts = np.bincount(labels)
        network = cls.untrained(config.hidden, len(label_counts), rng)
        sample_weights = 1 / label_counts[labels]
        batches = iter(
            rng.choice(
                len(labels),
                (config.steps, config.batch),
                p=sample_weights / sample_weights.sum(),
            )
        )

        def compute_batch_gradient() -> dict[str, np.ndarray]:
            row_indices = next(batches)
            return network.gradient(sequences[row_indices].T, labels[row_indices])

        optimize_with_adam(
            vars(network), compute_batch_gradient, config.steps, config.rate
        )
        return network

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (time, label, sequence). Padded positions are zero."""
        logits = np.zeros(
            (len(batch), self.to_label.shape[1], batch.shape[1]), self.to_label.dtype
        )
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, step in zip(
                logits[order], self._sweep(direction, batch[order])
            ):
                step_logits += self.to_label[direction] @ step.after.T
        return _softmax(logits) * (batch != PADDING)[:, None]

    def gradient(self, batch: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy, excluding padding, by backpropagation through time."""
        activations = [
            _StepState(*map(np.stack, zip(*self._sweep(direction, batch[order]))))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        logits = sum(
            (self.to_label[i] @ activations[i].after.mT)[order]
            for i, order in enumerate(_DIRECTIONS)
        )
        logit_grads = _softmax(logits)
        logit_grads[:, labels, np.arange(len(labels))] -= 1
        logit_grads *= (batch != PADDING)[:, None] / np.count_nonzero(batch != PADDING)
        grads = [
            self._backward(i, batch[order], activations[i], logit_grads[order])
            for i, order in enumerate(_DIRECTIONS)
        ]
        return dict(
            zip(("from_byte", "from_state", "to_label"), map(np.stack, zip(*grads)))
        )

    def _sweep(self, direction: int, batch: np.ndarray) -> Iterator[_StepState]:
        input_weights = self.from_byte[direction]
        recurrent_weights = self.from_state[direction]
        state = np.zeros(
            (batch.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
        )
        for step_bytes in batch:
            inputs = input_weights.take(step_bytes, axis=1)
            recurrent = state @ recurrent_weights
            gates = inputs[:_CANDIDATE]
            candidate = inputs[_CANDIDATE]
            gates += recurrent[:_CANDIDATE]
            _logistic_in_place(gates)
            candidate += gates[_RESET] * recurrent[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[_UPDATE]
            next_state += candidate
            yield _StepState(
                state,
                gates[_UPDATE],
                gates[_RESET],
                recurrent[_CANDIDATE],
                candidate,
                next_state,
            )
            state = next_state

    def _backward(
        self,
        direction: int,
        batch: np.ndarray,
        activations: _StepState,
        logit_grads: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of one direction's three weight arrays from its activations and the logit gradients."""
        candidate_deriv = (1 - activations.update) * (1 - activations.candidate**2)
        update_deriv = (
            (activations.before - activations.candidate)
            * activations.update
            * (1 - activations.update)
        )
        reset_deriv = (
            candidate_deriv
            * activations.recalled
            * activations.reset
            * (1 - activations.reset)
        )
        input_derivs = np.stack([update_deriv, reset_deriv, candidate_deriv])
        recurrent_derivs = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * activations.reset]
        )

        state_grads = logit_grads.mT @ self.to_label[direction]
        transposed_weights = np.ascontiguousarray(self.from_state[direction].mT)
        for t in range(len(batch) - 1, 0, -1):
            recurrent_grad = (
                (recurrent_derivs[:, t] * state_grads[t]) @ transposed_weights
            ).sum(axis=0)
            state_grads[t - 1] += (
                recurrent_grad + activations.update[t] * state_grads[t]
            )

        one_hot_bytes = np.zeros((256, batch.size), state_grads.dtype)
        one_hot_bytes[batch.ravel(), np.arange(batch.size)] = 1
        return (
            one_hot_bytes @ (input_derivs * state_grads).reshape(3, batch.size, -1),
            activations.before.reshape(batch.size, -1).T
            @ (recurrent_derivs * state_grads).reshape(3, batch.size, -1),
            (logit_grads @ activations.after).sum(axis=0),
        )


def _logistic_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
