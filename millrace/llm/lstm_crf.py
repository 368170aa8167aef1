"""A small bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015), in NumPy.

The model runs on every character of a corpus, so it uses the softsign activation,
``x / (1 + |x|)``, which is much cheaper than ``tanh``. Arrays are time-major with the batch axis
last; the two directions are stacked and computed together.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

_HIDDEN_DIM = 12
_EMBEDDING_DIM = 7
_LEARNING_RATE = 0.04
_FORBIDDEN_SCORE = -1e4


class _Step(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class Network(NamedTuple):
    """The model weights, or their gradients. Tag 0 is the background (outside) tag."""

    embedding: np.ndarray
    # Rows: the input, forget and output gates, then the candidate. Columns: hidden, symbol, bias.
    recurrent: np.ndarray
    output: np.ndarray
    # Indexed by ``[previous tag, next tag]``.
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, groups: np.ndarray, allowed: np.ndarray, rng: np.random.Generator
    ) -> Self:
        """Create a randomly initialized network that permits only ``allowed`` transitions.

        Symbols with the same value in ``groups`` share an initial embedding.
        """
        recurrent = rng.normal(
            0, 0.3, (2, 4 * _HIDDEN_DIM, _HIDDEN_DIM + _EMBEDDING_DIM + 1)
        )
        # Spread the forget gate biases so that the cells start with different memory timescales.
        recurrent[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM, -1] = np.geomspace(
            0.5, 16, _HIDDEN_DIM
        )
        weights = (
            rng.normal(0, 1, (_EMBEDDING_DIM, groups.max() + 1))[:, groups],
            recurrent,
            rng.normal(0, 0.3, (2, len(allowed), _HIDDEN_DIM)),
            np.where(allowed, 0, _FORBIDDEN_SCORE),
        )
        return cls(*(np.ascontiguousarray(weight, np.float32) for weight in weights))

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
    ) -> Self:
        """Return a copy trained with Adam for ``num_steps`` steps on (symbols, tags) batches."""
        network = type(self)(*(weight.copy() for weight in self))
        first_moments, second_moments = (
            [np.zeros_like(w) for w in self] for _ in range(2)
        )
        for step, batch in zip(range(1, num_steps + 1), batches):
            lr = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
            lr *= (1 - 0.95**step) ** 0.5 / (1 - 0.9**step)
            grads = network.gradient(*batch)
            for weight, grad, m, v in zip(
                network, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.05 * (grad**2 - v)
                weight -= lr * m / (np.sqrt(v) + 1e-3)
        return network

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position, shaped ``[time, tag, batch]``."""
        embedded = [self.embedding.take(row, axis=1, mode="clip") for row in symbols]
        shape = len(symbols), len(self.transitions), symbols.shape[1]
        emissions = np.zeros(shape, self.output.dtype)
        for direction, stride in enumerate((1, -1)):
            self._add_emissions(direction, embedded[::stride], emissions[::stride])
        return emissions

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each sequence; provably all-background ones skip decoding."""
        needs_decoding = self._may_leave_background(emissions)
        scores = emissions.compress(needs_decoding, axis=2)
        for prev_scores, next_scores in zip(scores, scores[1:]):
            next_scores += (prev_scores[:, None] + self.transitions[:, :, None]).max(
                axis=0
            )

        path = [scores[-1].argmax(axis=0)]
        for prev_scores in scores[-2::-1]:
            path.append((prev_scores + self.transitions[:, path[-1]]).argmax(axis=0))
        tags = np.zeros(emissions[:, 0].shape, np.int16)
        tags[:, needs_decoding] = path[::-1]
        return tags

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> Self:
        """Compute the batch-averaged gradient of the negative log-likelihood of ``tags``."""
        steps = list(self._unroll(symbols))
        grad_emission, grad_transition = self._crf_gradient(
            self._emit(steps, *symbols.shape), tags
        )
        grad_emission = np.stack([grad_emission, grad_emission[::-1]], axis=1)
        cache = _Step(*map(np.stack, zip(*steps)))
        grad_gates = self._back_through_time(cache, self.output.mT @ grad_emission)

        grad_input = self.recurrent[:, :, _HIDDEN_DIM:-1].mT @ grad_gates
        grad_input = (grad_input[:, 0] + grad_input[::-1, 1]).swapaxes(0, 1)
        vocab_size = self.embedding.shape[1]
        grads = (
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in grad_input
                ]
            ),
            (grad_gates @ cache.inputs.mT).sum(axis=0),
            (grad_emission @ cache.hidden.mT).sum(axis=0),
            grad_transition,
        )
        return type(self)(*(grad / symbols.shape[1] for grad in grads))

    def _add_emissions(
        self, direction: int, embedded: Iterable[np.ndarray], emissions: np.ndarray
    ) -> None:
        """Add one direction's scores to ``emissions`` in place.

        This fuses ``_unroll`` and ``_emit``, reusing a few buffers that stay in the CPU cache.
        Gates, cell and hidden state are stored at twice their values to avoid halving them.
        """
        recurrent = self.recurrent[direction].copy()
        output = self.output[direction] / 2
        recurrent[:, :_HIDDEN_DIM] /= 2
        dims = recurrent.shape[1], len(recurrent), len(recurrent), _HIDDEN_DIM
        batch_size = emissions.shape[2]
        inputs, gates, scratch, cell = (
            np.zeros((dim, batch_size), output.dtype) for dim in dims
        )
        hidden, symbol_input, inputs[-1] = (
            inputs[:_HIDDEN_DIM],
            inputs[_HIDDEN_DIM:-1],
            1,
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        for step_embedding, step_scores in zip(embedded, emissions):
            symbol_input[:] = step_embedding
            np.matmul(recurrent, inputs, out=gates)
            gates /= np.add(np.abs(gates, out=scratch), 1, out=scratch)
            gates[:-_HIDDEN_DIM] += 1
            cell *= forget_gate
            cell *= 0.5
            cell += np.multiply(input_gate, candidate, out=input_gate)
            np.divide(cell, np.add(np.abs(cell, out=hidden), 2, out=hidden), out=hidden)
            hidden *= output_gate
            step_scores += np.matmul(output, hidden, out=scratch[: len(output)])

    def _may_leave_background(self, emissions: np.ndarray) -> np.ndarray:
        """Return False for each sequence in which no path can outscore the all-background path.

        All other tags are collapsed into one state with their maximum score, giving an upper bound.
        """
        trans = self.transitions
        enter = trans[0, 1:, None]
        stay = trans[1:, 1:, None].max(axis=0)
        leave = trans[1:, 0].max()
        background = outside = emissions[0, 0]
        inside = emissions[0, 1:].max(axis=0)
        for step_scores in emissions[1:]:
            incoming = np.maximum(outside + enter, inside + stay)
            outside = step_scores[0] + np.maximum(outside + trans[0, 0], inside + leave)
            inside = (step_scores[1:] + incoming).max(axis=0)
            background = step_scores[0] + (background + trans[0, 0])
        return np.maximum(outside, inside) > background

    def _unroll(self, symbols: np.ndarray) -> Iterator[_Step]:
        embedded = self.embedding.take(symbols, axis=1)
        hidden = cell = np.zeros((2, _HIDDEN_DIM, symbols.shape[1]), embedded.dtype)
        for t in range(len(symbols)):
            inputs = np.empty(
                (2, self.recurrent.shape[2], symbols.shape[1]), embedded.dtype
            )
            inputs[:, :_HIDDEN_DIM], inputs[:, -1] = hidden, 1
            inputs[0, _HIDDEN_DIM:-1], inputs[1, _HIDDEN_DIM:-1] = (
                embedded[:, t],
                embedded[:, -1 - t],
            )
            gates = _softsign(self.recurrent @ inputs).reshape(2, 4, _HIDDEN_DIM, -1)
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            prev_cell, cell = cell, gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            cell_activation = _softsign(cell)
            hidden = gates[:, 2] * cell_activation
            yield _Step(inputs, gates, prev_cell, cell_activation, hidden)

    def _emit(
        self, steps: Iterable[_Step], seq_len: int, batch_size: int
    ) -> np.ndarray:
        emissions = np.zeros(
            (seq_len, len(self.transitions), batch_size), self.output.dtype
        )
        for t, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            emissions[t] += forward
            emissions[-1 - t] += backward
        return emissions

    def _crf_gradient(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute expected minus observed tag and transition counts by scaled forward-backward."""
        trans = np.exp(self.transitions.astype(np.float64))
        potentials = np.exp(
            (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
        )
        forward = np.empty_like(potentials)
        backward = np.ones_like(potentials)
        for t in range(len(potentials)):
            incoming = trans.T @ forward[t - 1] if t else 1
            potentials[t] /= (potentials[t] * incoming).sum(axis=0)
            forward[t] = potentials[t] * incoming
        for t in range(len(potentials) - 1, 0, -1):
            backward[t - 1] = trans @ (potentials[t] * backward[t])
        observed = np.eye(len(trans))[tags].mT
        grad_transition = trans * (forward[:-1] @ (potentials * backward)[1:].mT).sum(
            axis=0
        )
        grad_transition -= (observed[:-1] @ observed[1:].mT).sum(axis=0)
        return (forward * backward - observed).astype(emissions.dtype), grad_transition

    def _back_through_time(self, cache: _Step, grad_output: np.ndarray) -> np.ndarray:
        """Backpropagate through time to get the gradient of each step's gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(cache.gates, 2, 0)
        dhidden_dcell = output_gate * _softsign_derivative(cache.squashed_cell)
        grad_gates = np.stack(
            [
                candidate * _softsign_derivative(2 * input_gate - 1) / 2,
                cache.previous_cell * _softsign_derivative(2 * forget_gate - 1) / 2,
                cache.squashed_cell * _softsign_derivative(2 * output_gate - 1) / 2,
                input_gate * _softsign_derivative(candidate),
            ],
            axis=2,
        )
        grad_gates_flat = grad_gates.reshape(len(grad_gates), 2, 4 * _HIDDEN_DIM, -1)
        hidden_weights = np.ascontiguousarray(self.recurrent[:, :, :_HIDDEN_DIM].mT)
        grad_hidden = grad_cell = 0
        for t in reversed(range(len(grad_gates))):
            grad_hidden = grad_hidden + grad_output[t]
            grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
            for gate, grad in enumerate((grad_cell, grad_cell, grad_hidden, grad_cell)):
                grad_gates[t, :, gate] *= grad
            grad_hidden = hidden_weights @ grad_gates_flat[t]
            grad_cell = grad_cell * forget_gate[t]
        return grad_gates_flat


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activation))
