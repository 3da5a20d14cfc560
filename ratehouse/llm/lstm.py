"""A NumPy bidirectional LSTM that outputs one logit per timestep for a batch of sequences."""

from dataclasses import dataclass

import numpy as np

from ratehouse.llm.arrays import sigmoid


def _timestep_indices(offsets: np.ndarray) -> list[list[np.ndarray]]:
    """Return row indices per timestep, forward and backward. Sequences are sorted longest first to avoid padding."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    directions = ((offsets[:-1][order], 1), (offsets[1:][order] - 1, -1))
    return [
        [starts[:count] + stride * step for step, count in enumerate(batch_sizes)]
        for starts, stride in directions
    ]


class _DirectionalPass:
    """Runs the LSTM over all rows in one direction and caches activations for backpropagation through time."""

    def __init__(
        self,
        input_proj: np.ndarray,
        recurrent_weights: np.ndarray,
        timestep_rows: list[np.ndarray],
    ):
        hidden_size = len(recurrent_weights)
        self._recurrent = recurrent_weights
        self._schedule = timestep_rows
        self._gates = np.empty_like(input_proj)
        buffers = np.zeros((6, len(input_proj), hidden_size), input_proj.dtype)
        (
            hidden,
            cell,
            self.states,
            self._earlier_states,
            self._earlier_cells,
            self._squashed,
        ) = buffers
        for rows in timestep_rows:
            hidden = hidden[: len(rows)]
            cell = cell[: len(rows)]
            self._earlier_states[rows], self._earlier_cells[rows] = hidden, cell
            gates = input_proj[rows] + hidden @ recurrent_weights
            gates[:, :-hidden_size], gates[:, -hidden_size:] = sigmoid(
                gates[:, :-hidden_size]
            ), np.tanh(gates[:, -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                -1, 4, hidden_size
            ).swapaxes(0, 1)
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            self._gates[rows], self._squashed[rows], self.states[rows] = (
                gates,
                cell_tanh,
                hidden,
            )

    def backward(self, grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate hidden state gradients and return the input projection and recurrent weight gradients."""
        hidden_size = len(self._recurrent)
        grad_proj, (grad_next_hidden, grad_next_cell) = np.zeros_like(
            self._gates
        ), np.zeros((2, *grad_states.shape), grad_states.dtype)
        for rows in reversed(self._schedule):
            input_gate, forget_gate, output_gate, candidate = (
                self._gates[rows].reshape(-1, 4, hidden_size).swapaxes(0, 1)
            )
            cell_tanh = self._squashed[rows]
            grad_hidden = grad_states[rows] + grad_next_hidden[: len(rows)]
            grad_cell = grad_next_cell[: len(rows)] + grad_hidden * output_gate * (
                1 - cell_tanh**2
            )
            grad_proj[rows] = grad_gates = np.hstack(
                [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell
                    * self._earlier_cells[rows]
                    * forget_gate
                    * (1 - forget_gate),
                    grad_hidden * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate**2),
                ]
            )
            grad_next_hidden[: len(rows)], grad_next_cell[: len(rows)] = (
                grad_gates @ self._recurrent.T,
                grad_cell * forget_gate,
            )
        return grad_proj, self._earlier_states.T @ grad_proj


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM with weights stacked by direction. Sequence i is `inputs[offsets[i]:offsets[i + 1]]`."""

    entry: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    readout: np.ndarray

    @classmethod
    def untrained(
        cls,
        input_size: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiLstm":
        shapes = (
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
        )
        input_weights, recurrent_weights, readout = (
            rng.normal(0, shape[1] ** -0.5, shape).astype(dtype) for shape in shapes
        )
        unit_forget_bias = np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1)).astype(
            dtype
        )
        return cls(input_weights, recurrent_weights, unit_forget_bias, readout)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.entry, self.recurrent, self.bias, self.readout]

    def _run(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[_DirectionalPass], np.ndarray]:
        input_projs = (
            inputs @ input_weights + bias
            for input_weights, bias in zip(self.entry, self.bias)
        )
        passes = list(
            map(
                _DirectionalPass,
                input_projs,
                self.recurrent,
                _timestep_indices(offsets),
            )
        )
        return passes, sum(
            lstm_pass.states @ readout
            for lstm_pass, readout in zip(passes, self.readout)
        )

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._run(inputs, offsets)[1]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the gradients of the mean log loss with respect to `parameters` and `inputs`."""
        passes, logits = self._run(inputs, offsets)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_states = grad_logits[:, None] * self.readout[:, None]
        grad_proj, grad_recurrent = map(
            np.stack, zip(*map(_DirectionalPass.backward, passes, grad_states))
        )
        grad_readout = np.stack(
            [grad_logits @ lstm_pass.states for lstm_pass in passes]
        )
        grad_inputs = (grad_proj @ self.entry.swapaxes(1, 2)).sum(axis=0)
        return [
            inputs.T @ grad_proj,
            grad_recurrent,
            grad_proj.sum(axis=1),
            grad_readout,
        ], grad_inputs
