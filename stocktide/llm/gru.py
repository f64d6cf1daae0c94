"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a batch of windows.

Windows are the columns of a (time, window) array of symbols. Both directions are computed together, so hidden
states have shape (direction, window, unit). Gate values add a leading axis for update, reset and candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for window positions past the end of the text.
PAD = 256

_VOCAB_SIZE = PAD + 1
_MAX_GRADIENT_NORM = 1.0


class _StepCache(NamedTuple):
    symbols: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """GRU weights. ``inputs`` is an embedding table per gate, with forward rows followed by backward rows."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize small random weights. Padding zeroes the update gate, preserving state and getting no gradient."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.inputs[0, [PAD, _VOCAB_SIZE + PAD]] = -1e4
        return network

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time, class, window). Padded positions are all zeros."""
        return self._probabilities(windows, self._steps(windows))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy over unpadded positions, by backpropagation through time."""
        steps = list(self._steps(windows))
        valid_mask = windows != PAD
        logit_grads = self._probabilities(windows, steps)
        logit_grads[:, labels, np.arange(len(labels))] -= valid_mask
        logit_grads /= valid_mask.sum()

        grads = Network(
            *map(np.zeros_like, self[:3]), logit_grads.sum(axis=(0, 2))[:, None]
        )
        state_grad = np.zeros_like(steps[0].after)
        gate_grads = []
        for step, logit_grad in zip(
            reversed(steps), np.stack([logit_grads[::-1], logit_grads], axis=1)
        ):
            grads.outputs[:] += logit_grad @ step.after
            state_grad = state_grad + logit_grad.mT @ self.outputs
            candidate_grad = state_grad * step.update * (1 - step.candidate**2)
            update_grad = (
                state_grad
                * (step.candidate - step.before)
                * step.update
                * (1 - step.update)
            )
            reset_grad = candidate_grad * step.recalled * step.reset * (1 - step.reset)
            gate_grads.append((update_grad, reset_grad, candidate_grad))
            hidden_proj_grad = np.stack(
                [update_grad, reset_grad, candidate_grad * step.reset]
            )
            grads.recurrent[:] += step.before.mT @ hidden_proj_grad
            state_grad = state_grad * (1 - step.update) + (
                hidden_proj_grad @ self.recurrent.mT
            ).sum(axis=0)

        hidden_size = self.inputs.shape[-1]
        flat_indices = (
            np.stack([step.symbols for step in reversed(steps)])[..., None]
            * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for embedding_grad, step_grads in zip(grads.inputs, zip(*gate_grads)):
            embedding_grad[:] = np.bincount(
                flat_indices, np.ravel(step_grads), embedding_grad.size
            ).reshape(embedding_grad.shape)
        return grads

    def _steps(self, windows: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for symbols in np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1):
            input_proj = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            yield _StepCache(
                symbols, prev_state, update, reset, hidden_proj[2], candidate, state
            )

    def _probabilities(
        self, windows: np.ndarray, steps: Iterable[_StepCache]
    ) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ step.after.mT for step in steps])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train in place on (windows, labels) batches, taking one Adam step with gradient clipping per learning rate."""
    first_moments = list(map(np.zeros_like, network))
    second_moments = list(map(np.zeros_like, network))
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        grads = network.gradients(*batch)
        norm = sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad = grad / max(1.0, norm / _MAX_GRADIENT_NORM)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
