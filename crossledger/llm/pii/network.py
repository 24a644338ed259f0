"""A small bidirectional LSTM that computes tag scores for each character, trained with a CRF loss.

Both directions run in one loop, stacked on the first axis of every array. Sequences are the last axis, so
all arithmetic runs over contiguous memory. Softsign replaces tanh and sigmoid at a quarter of their cost.
This is a hot path: it runs on every character in the corpus.
"""

from dataclasses import dataclass

import numpy as np

from crossledger.llm.pii import crf


@dataclass
class Network:
    """BiLSTM-CRF weights. The gate weights multiply the embedding, the hidden state and a constant 1 for the bias."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        num_tags: int,
        embedding_dim: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Initialize random weights, with forget gates biased to start between half and fully open."""
        gates = rng.normal(
            0,
            (embedding_dim + hidden_size) ** -0.5,
            (2, 4 * hidden_size, embedding_dim + hidden_size + 1),
        )
        gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 4, hidden_size)
        embedding = rng.normal(0, 1, (embedding_dim, vocab_size))
        output = rng.normal(0, 0.5, (2, num_tags, hidden_size))
        weights = (
            embedding,
            gates,
            output,
            np.zeros((num_tags, 1)),
            4 * np.eye(num_tags),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute scores of shape (position, tag, sequence) for symbols of shape (position, sequence)."""
        embedding_dim = len(self.embedding)
        hidden_size = self.output.shape[2]
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.zeros(
            (2, embedding_dim + hidden_size + 1, symbols.shape[1]), embedded.dtype
        )
        inputs[:, -1] = 1
        cell = np.zeros_like(inputs[:, :hidden_size])
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for t in range(len(symbols)):
            inputs[0, :embedding_dim], inputs[1, :embedding_dim] = (
                embedded[:, t],
                embedded[:, ~t],
            )
            gates = _softsign(self.gates @ inputs)
            gates[:, : 3 * hidden_size] += 1
            gates[:, : 3 * hidden_size] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, hidden_size, -1
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_activation = _softsign(cell)
            if tape is not None:
                tape.append((inputs.copy(), gates, prev_cell, cell_activation))
            forward, backward = self.output @ np.multiply(
                output_gate, cell_activation, out=inputs[:, embedding_dim:-1]
            )
            scores[t] += forward
            scores[~t] += backward
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log-likelihood of ``tags`` and its gradients, using backpropagation through time."""
        embedding_dim = len(self.embedding)
        hidden_size = self.output.shape[2]
        tape: list = []
        loss, d_scores, d_transitions = crf.gradients(
            self.emissions(symbols, tape), self.transitions, tags
        )
        inputs, gates, prev_cell, cell_activation = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        gate_derivatives = (
            0.5
            * _softsign_derivative(2 * gates[:, :, : 3 * hidden_size] - 1)
            * np.concatenate([candidate, prev_cell, cell_activation], axis=2)
        )
        d_gates = np.concatenate(
            [gate_derivatives, _softsign_derivative(candidate) * input_gate], axis=2
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_from_scores = self.output.mT @ d_direction_scores
        cell_derivative = output_gate * _softsign_derivative(cell_activation)

        d_inputs = np.zeros((len(symbols) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = np.zeros_like(prev_cell[0])
        for t in reversed(range(len(symbols))):
            d_hidden = d_hidden_from_scores[t] + d_inputs[t + 1, :, embedding_dim:-1]
            d_cell += d_hidden * cell_derivative[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[t] = self.gates.mT @ d_gates[t]
            d_cell *= forget_gate[t]

        d_embedded = (
            d_inputs[:-1, 0, :embedding_dim] + d_inputs[-2::-1, 1, :embedding_dim]
        ).swapaxes(0, 1)
        d_embedding = [
            np.bincount(symbols.ravel(), grad.ravel(), self.embedding.shape[1])
            for grad in d_embedded
        ]
        d_weights = (d_gates @ inputs.mT).sum(axis=0)
        d_output = (d_direction_scores @ (output_gate * cell_activation).mT).sum(axis=0)
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return loss, Network(
            np.array(d_embedding), d_weights, d_output, d_bias, d_transitions
        )

    def train(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        batch_size: int = 48,
    ) -> None:
        """Train the weights in place with Adam, using a learning rate that decays to zero."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(symbols.shape[1], size=batch_size)
            grads = vars(
                self.gradients(symbols[:, batch_indices], tags[:, batch_indices])[1]
            ).values()
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-9
            learning_rate = 0.06 * min(1.0, 2 * (1 - (step - 1) / steps))
            for weight, grad, first_moment, second_moment in zip(
                weights, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad / grad_norm - first_moment)
                second_moment += 0.02 * ((grad / grad_norm) ** 2 - second_moment)
                weight -= (
                    learning_rate
                    * (first_moment / (1 - 0.9**step))
                    / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
                )


def _softsign(values: np.ndarray) -> np.ndarray:
    divisors = np.abs(values)
    divisors += 1
    return np.divide(values, divisors, out=divisors)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activation))
