"""A NumPy bidirectional LSTM for binary sequence labelling.

The input and forget gates are coupled (forget = 1 - input). This bounds the cell state to [-1, 1],
so the model behaves consistently on sequences much longer than those seen in training. Sequences
are packed rather than padded: they are sorted by length, and each time step processes only the
active sequences, in both directions at once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from trueup.llm.texts import expand_counts, counts_to_offsets

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "entering": sample_normal(2, input_size, 3 * hidden_size),
        "recurrent": sample_normal(2, hidden_size, 3 * hidden_size),
        "gate_bias": np.zeros((2, 1, 3 * hidden_size), np.float32),
        "from_states": sample_normal(2, hidden_size, 1),
        "from_inputs": sample_normal(input_size, 1),
    }


class ForwardPass:
    """A forward pass over sequences of the given ``lengths``, concatenated in ``inputs``.

    Attributes:
        logits: The log odds of the positive class for each item.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray):
        self._weights, self._inputs = weights, inputs
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        step, rank = expand_counts(batch_sizes)
        offsets = counts_to_offsets(lengths)
        seq_ids = longest_first[rank]
        self._items = np.stack(
            (offsets[seq_ids] + step, offsets[seq_ids + 1] - 1 - step)
        )
        self._bounds = counts_to_offsets(batch_sizes).tolist()

        hidden_size = weights["recurrent"].shape[1]
        self._gates = inputs[self._items] @ weights["entering"]
        self._gates += weights["gate_bias"]
        self._states, self._cells = np.zeros(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )
        for curr, prev in self._steps():
            gates = self._gates[:, curr]
            if prev:
                gates += self._states[:, prev] @ weights["recurrent"]
            np.tanh(gates, out=gates)
            in_gate, out_gate, candidate = _activate_gates(gates)
            prev_cell = self._cells[:, prev] if prev else 0
            self._cells[:, curr] = prev_cell + in_gate * (candidate - prev_cell)
            self._states[:, curr] = out_gate * np.tanh(self._cells[:, curr])
        self.logits = (inputs @ weights["from_inputs"])[:, 0]
        for indices, scores in zip(
            self._items, self._states @ weights["from_states"], strict=True
        ):
            self.logits[indices] += scores[:, 0]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` and return weight and input gradients."""
        weights = self._weights
        d_scores = d_logits[self._items][:, :, None]
        d_states = d_scores @ weights["from_states"].mT
        d_cells = np.zeros_like(self._cells)
        d_gates = np.empty_like(self._gates)
        d_recurrent = np.zeros_like(weights["recurrent"])
        for curr, prev in reversed(list(self._steps())):
            in_gate, out_gate, candidate = _activate_gates(self._gates[:, curr])
            tanh_cell = np.tanh(self._cells[:, curr])
            prev_cell = self._cells[:, prev] if prev else 0
            d_cell = d_cells[:, curr] + d_states[:, curr] * out_gate * (
                1 - tanh_cell**2
            )
            grads = (
                d_cell * (candidate - prev_cell) / 2,
                d_states[:, curr] * tanh_cell / 2,
                d_cell * in_gate,
            )
            d_gates[:, curr] = np.concatenate(grads, axis=2) * (
                1 - self._gates[:, curr] ** 2
            )
            if prev:
                d_cells[:, prev] = d_cell * (1 - in_gate)
                d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT
                d_recurrent += self._states[:, prev].mT @ d_gates[:, curr]
        d_inputs = d_logits[:, None] @ weights["from_inputs"].T
        for indices, grad in zip(
            self._items, d_gates @ weights["entering"].mT, strict=True
        ):
            d_inputs[indices] += grad
        d_weights = {
            "entering": self._inputs[self._items].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_states": self._states.mT @ d_scores,
            "from_inputs": self._inputs.T @ d_logits[:, None],
        }
        return d_weights, d_inputs

    def _steps(self) -> Iterator[tuple[slice, slice | None]]:
        """Yield row slices for each time step and for the same sequences at the previous step."""
        prev_start = None
        for start, end in pairwise(self._bounds):
            yield slice(start, end), (
                None
                if prev_start is None
                else slice(prev_start, prev_start + end - start)
            )
            prev_start = start


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _activate_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split tanh activations into the input gate, output gate and candidate cell state.

    The two gates are rescaled to [0, 1], which turns tanh into a sigmoid.
    """
    hidden_size = gates.shape[2] // 3
    sigmoid = (gates[:, :, : 2 * hidden_size] + 1) / 2
    return (
        sigmoid[:, :, :hidden_size],
        sigmoid[:, :, hidden_size:],
        gates[:, :, 2 * hidden_size :],
    )
