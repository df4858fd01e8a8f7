"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into one array without padding: timestep ``t`` only processes those that have a
``t``-th element.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, sigmoid

DIRECTIONS = ("forward", "backward")


class BiLstm:
    """An embedding layer, one LSTM per direction, and an output layer over all three concatenated."""

    def __init__(
        self, input_size: int, embedded: int = 32, hidden: int = 24, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = weights = {
            "embed": rng.normal(0, 0.02, (input_size, embedded)),
            "output": rng.normal(0, 0.1, embedded + 2 * hidden),
        }
        for direction in DIRECTIONS:
            # Gate order is input, forget, output, candidate. A bias of 1 starts the forget gate open.
            weights[f"{direction}_gates"] = rng.normal(
                0, 0.15, (embedded + hidden, 4 * hidden)
            )
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.tanh(vectors @ self.weights["embed"])

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per element for concatenated sequences of the given ``lengths``."""
        states = [self._run(direction, embedded, lengths) for direction in DIRECTIONS]
        return np.hstack([*states, embedded]) @ self.weights["output"]

    def fit(
        self,
        vectors: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int = 8,
        batch_size: int = 48,
        learning_rate: float = 0.015,
        weight_decay: float = 0.1,
    ) -> None:
        """Minimize the log loss with AdamW, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        steps_per_epoch = max(len(vectors) // batch_size, 1)
        permutations = [rng.permutation(len(vectors)) for _ in range(epochs)]
        batches = [
            batch
            for order in permutations
            for batch in np.array_split(order, steps_per_epoch)
        ]
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            lengths = np.array([len(labels[index]) for index in batch])
            inputs = np.concatenate([vectors[index] for index in batch])
            targets = np.concatenate([labels[index] for index in batch])
            current_lr = learning_rate * (1 - (step - 1) / len(batches))
            for name, gradient in self.gradients(inputs, targets, lengths).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= current_lr * (
                    update + weight_decay * self.weights[name]
                )

    def gradients(
        self, vectors: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> dict:
        """Compute the gradient of the mean log loss for each weight, using backpropagation through time."""
        embedded = self.embed(vectors)
        caches = {direction: [] for direction in DIRECTIONS}
        lstm_outputs = [
            self._run(direction, embedded, lengths, cache)
            for direction, cache in caches.items()
        ]
        states = np.hstack([*lstm_outputs, embedded])
        d_logits = (sigmoid(states @ self.weights["output"]) - labels) / len(labels)
        gradients = {"output": d_logits @ states}
        d_outputs = np.outer(d_logits, self.weights["output"])
        *d_states, d_embedded = np.split(
            d_outputs, [self.hidden, 2 * self.hidden], axis=1
        )
        for (direction, cache), d_state in zip(caches.items(), d_states):
            gradients |= self._run_back(direction, cache, d_state, d_embedded)
        return gradients | {"embed": vectors.T @ (d_embedded * (1 - embedded**2))}

    def _run(
        self,
        direction: str,
        embedded: np.ndarray,
        lengths: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        size = self.hidden
        states = np.zeros((len(embedded), size), embedded.dtype)
        state = cell = np.zeros((len(lengths), size), embedded.dtype)
        for rows in _steps(direction, lengths):
            inputs = np.concatenate([embedded[rows], state[: len(rows)]], axis=1)
            prev_cell = cell[: len(rows)]
            preact = (
                inputs @ self.weights[f"{direction}_gates"]
                + self.weights[f"{direction}_bias"]
            )
            gates = sigmoid(preact[:, :-size])
            candidate = np.tanh(preact[:, -size:])
            cell = gates[:, :size] * candidate + gates[:, size:-size] * prev_cell
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, -size:] * tanh_cell
            if cache is not None:
                cache.append((rows, inputs, gates, candidate, prev_cell, tanh_cell))
        return states

    def _run_back(
        self, direction: str, cache: list, d_states: np.ndarray, d_embedded: np.ndarray
    ) -> dict:
        """Return one direction's weight gradients and add its input gradients to ``d_embedded`` in place."""
        size = self.hidden
        weights = self.weights[f"{direction}_gates"]
        d_weights = np.zeros_like(weights)
        d_bias = np.zeros_like(weights[0])
        d_next_state, d_next_cell = np.zeros((2, len(cache[0][0]), size), weights.dtype)
        for rows, inputs, gates, candidate, prev_cell, tanh_cell in reversed(cache):
            d_state = d_states[rows] + d_next_state[: len(rows)]
            d_cell = (
                d_state * gates[:, -size:] * (1 - tanh_cell**2)
                + d_next_cell[: len(rows)]
            )
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
            )
            d_preact = np.hstack(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * gates[:, :size] * (1 - candidate**2),
                ]
            )
            d_weights += inputs.T @ d_preact
            d_bias += d_preact.sum(axis=0)
            d_inputs = d_preact @ weights.T
            d_embedded[rows] += d_inputs[:, :-size]
            d_next_state[: len(rows)] = d_inputs[:, -size:]
            d_next_cell[: len(rows)] = d_cell * gates[:, size:-size]
        return {f"{direction}_gates": d_weights, f"{direction}_bias": d_bias}


def _steps(direction: str, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices, longest sequence first, so batch positions stay stable."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    start_rows, stride = (
        (offsets[:-1], 1) if direction == "forward" else (offsets[1:] - 1, -1)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[order[:num_active]] + stride * step
