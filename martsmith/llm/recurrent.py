"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated into one matrix. Each timestep processes all sequences that are still active as a batch, so
there is no padding and a long sequence costs only its own length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from martsmith.llm.arrays import sigmoid


@dataclass(frozen=True)
class BiLstm:
    """``parameters`` holds the input layer, each direction's gates and the output layer, with biases in the last row."""

    parameters: list[np.ndarray]

    @classmethod
    def untrained(
        cls,
        input_size: int,
        embedding_size: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "BiLstm":
        gate_shape = (embedding_size + hidden_size, 4 * hidden_size)
        shapes = [
            (input_size, embedding_size),
            gate_shape,
            gate_shape,
            (embedding_size + 2 * hidden_size, 1),
        ]
        initial_weights = (
            rng.standard_normal((fan_in + 1, fan_out)) / fan_in**0.5
            for fan_in, fan_out in shapes
        )
        return cls([weights.astype(np.float32) for weights in initial_weights])

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(inputs, offsets, ([], []), remember=False)[-1]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        _, *lstm_weights, output_weights = self.parameters
        tapes: tuple[list, list] = ([], [])
        embedded, features, logits = self._forward(
            inputs, offsets, tapes, remember=True
        )
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)[
            :, None
        ]
        embedding_size = embedded.shape[1]
        d_embedded, d_states = np.split(
            d_logits @ output_weights[:-1].T, [embedding_size], axis=1
        )
        d_lstm_weights = []
        for gate_weights, tape, d_hidden in zip(
            lstm_weights, tapes, np.split(d_states, 2, axis=1)
        ):
            d_gates, prev_states = _backprop_through_time(
                gate_weights[embedding_size:-1], tape, d_hidden
            )
            d_lstm_weights.append(
                _affine_gradient(np.hstack([embedded, prev_states]), d_gates)
            )
            d_embedded = d_embedded + d_gates @ gate_weights[:embedding_size].T
        d_input_weights = _affine_gradient(inputs, d_embedded * (embedded > 0))
        return [d_input_weights, *d_lstm_weights, _affine_gradient(features, d_logits)]

    def _forward(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        tapes: tuple[list, list],
        remember: bool,
    ) -> tuple:
        input_weights, *lstm_weights, output_weights = self.parameters
        embedded = np.maximum(inputs @ input_weights[:-1] + input_weights[-1], 0)
        states = [
            _run(
                gate_weights,
                embedded,
                _iter_timesteps(offsets, reverse),
                tape if remember else None,
            )
            for gate_weights, reverse, tape in zip(lstm_weights, (False, True), tapes)
        ]
        features = np.hstack([embedded, *states])
        return (
            embedded,
            features,
            (features @ output_weights[:-1] + output_weights[-1]).ravel(),
        )


def _iter_timesteps(offsets: np.ndarray, reverse: bool) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep, longest sequence first, so active sequences always form a prefix."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows, direction = (
        (offsets[1:][order] - 1, -1) if reverse else (offsets[:-1][order], 1)
    )
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (
        start_rows[:batch_size] + direction * step
        for step, batch_size in enumerate(batch_sizes.tolist())
    )


def _run(
    gate_weights: np.ndarray,
    embedded: np.ndarray,
    timesteps: Iterator[np.ndarray],
    tape: list | None,
) -> np.ndarray:
    hidden_size = gate_weights.shape[1] // 4
    embedding_size = embedded.shape[1]
    input_projection = embedded @ gate_weights[:embedding_size] + gate_weights[-1]
    states = np.zeros((len(embedded), hidden_size), embedded.dtype)
    hidden = cell = np.zeros_like(states)
    for rows in timesteps:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivations = (
            input_projection[rows] + prev_hidden @ gate_weights[embedding_size:-1]
        )
        gate_values = sigmoid(preactivations[:, : 3 * hidden_size])
        candidate = np.tanh(preactivations[:, 3 * hidden_size :])
        cell = (
            gate_values[:, :hidden_size] * prev_cell
            + gate_values[:, hidden_size : 2 * hidden_size] * candidate
        )
        cell_tanh = np.tanh(cell)
        states[rows] = hidden = gate_values[:, 2 * hidden_size :] * cell_tanh
        if tape is not None:
            tape.append(
                (rows, prev_hidden, prev_cell, gate_values, candidate, cell_tanh)
            )
    return states


def _backprop_through_time(
    recurrent_weights: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's gate pre-activation gradients and its previous hidden state."""
    hidden_size = d_states.shape[1]
    d_gates = np.zeros((len(d_states), 4 * hidden_size), d_states.dtype)
    prev_states = np.zeros_like(d_states)
    d_next_hidden, d_next_cell = np.zeros(
        (2, len(tape[0][0]), hidden_size), d_states.dtype
    )
    for rows, prev_hidden, prev_cell, gate_values, candidate, cell_tanh in reversed(
        tape
    ):
        batch_size = len(rows)
        d_hidden = d_states[rows] + d_next_hidden[:batch_size]
        d_cell = d_next_cell[:batch_size] + d_hidden * gate_values[
            :, 2 * hidden_size :
        ] * (1 - cell_tanh**2)
        d_sigmoid_inputs = (
            np.hstack([d_cell * prev_cell, d_cell * candidate, d_hidden * cell_tanh])
            * gate_values
            * (1 - gate_values)
        )
        d_gates[rows] = d_preactivations = np.hstack(
            [
                d_sigmoid_inputs,
                d_cell
                * gate_values[:, hidden_size : 2 * hidden_size]
                * (1 - candidate**2),
            ]
        )
        prev_states[rows] = prev_hidden
        d_next_hidden[:batch_size], d_next_cell[:batch_size] = (
            d_preactivations @ recurrent_weights.T,
            d_cell * gate_values[:, :hidden_size],
        )
    return d_gates, prev_states


def _affine_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])
