"""A bidirectional GRU that classifies every byte of a text, in fixed-size windows.

Arrays are laid out as (direction, feature, window), so one time step for both directions over a
batch of windows takes two matrix multiplications and a few passes over contiguous memory. Gates and
candidate states use the softsign activation x / (1 + |x|), which is much cheaper than tanh.
"""

from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 0xFF

# Long texts are split into segments of this many windows, which are processed in parallel.
# Hidden states within the tolerance are treated as converged.
_SEGMENT_WINDOWS = 32
_STATE_TOLERANCE = 1e-4


class Network(NamedTuple):
    """GRU weights. A leading axis of size 2 indexes the direction (forward, backward)."""

    embedding: np.ndarray  # (features, 256)
    gates: np.ndarray  # (2, reset and update gates, state + features + 1)
    proposal: np.ndarray  # (2, state, features + 1 + reset state)
    output: np.ndarray  # (2, classes, state)
    bias: np.ndarray  # (classes, 1)

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Network":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

        input_size = hidden_size + embedding_dim + 1
        return cls(
            rng.normal(0, 0.3, (embedding_dim, 256)).astype(np.float32),
            init_weights(2, 2 * hidden_size, input_size),
            init_weights(2, hidden_size, input_size),
            init_weights(2, num_classes, hidden_size),
            np.zeros((num_classes, 1), np.float32),
        )

    def blank_states(self, batch_size: int) -> np.ndarray:
        """Return zero initial hidden states with shape (direction, feature, window)."""
        return np.zeros((2, self.proposal.shape[1], batch_size), self.gates.dtype)

    def label_texts(self, windows: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Map consecutive windows (window, position) to probabilities (window, class, position).

        Each window starts from the final hidden state of the previous one. To avoid one sequential
        step per byte, the segments of a long text start in parallel from zero states. A window is
        recomputed whenever its initial state changes, which converges quickly because the effect
        of earlier inputs decays. The result matches a single sequential pass over each text.
        """
        direction = np.arange(2)[:, None]
        index = np.arange(len(windows))
        sequences = np.stack([windows, windows[::-1, ::-1]])
        is_start = np.stack([is_first, np.roll(is_first, -1)[::-1]])
        pending = (
            index - np.maximum.accumulate(index * is_start, axis=1)
        ) % _SEGMENT_WINDOWS == 0
        initial = np.ascontiguousarray(self.blank_states(len(windows)).mT)
        initial[~pending] = np.inf
        logits = np.empty(
            (2, len(windows), len(self.bias), windows.shape[1]), initial.dtype
        )
        while pending.any():
            batch_size = pending.sum(axis=1).max()
            batch_idx = np.stack(
                [np.resize(np.flatnonzero(mask), batch_size) for mask in pending]
            )
            states = initial[direction, batch_idx]
            next_idx = (batch_idx + 1) % len(windows)
            batch_logits = self._read(
                sequences[direction, batch_idx].transpose(2, 0, 1), states.mT
            )
            logits[direction, batch_idx] = batch_logits.transpose(1, 3, 2, 0)
            differs = (
                np.abs(initial[direction, next_idx] - states).max(axis=2)
                > _STATE_TOLERANCE
            )
            changed = np.nonzero(differs & ~is_start[direction, next_idx])
            pending[...] = False
            pending[changed[0], next_idx[changed]] = True
            initial[changed[0], next_idx[changed]] = states[changed]
        return self._normalized(logits[0] + logits[1, ::-1, :, ::-1])

    def probabilities(
        self, windows: np.ndarray, states: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Map independent windows (position, window) to probabilities (position, class, window).

        ``states`` is updated in place. ``cache`` collects the activations for backpropagation.
        """
        logits = self._read(np.stack([windows, windows[::-1]], axis=1), states, cache)
        return self._normalized(logits[:, 0] + logits[::-1, 1])

    def _read(
        self, batch: np.ndarray, states: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Map bytes (step, direction, window) to logits (step, direction, class, window)."""
        dim = self.proposal.shape[1]
        dtype = self.gates.dtype
        steps, _, count = batch.shape
        # Rows: hidden state, byte embedding, constant 1, reset state. Each matmul reads one slice.
        inputs = np.zeros((2, self.gates.shape[2] + dim, count), dtype)
        inputs[:, :dim], inputs[:, -dim - 1] = states, 1
        state = inputs[:, :dim]
        features = inputs[:, dim : -dim - 1]
        gates = np.empty((2, 2 * dim, count), dtype)
        candidate = np.empty((2, dim, count), dtype)
        logits = np.empty((steps, 2, len(self.bias), count), dtype)
        buffer = np.empty_like(gates)
        for step, (forward, backward) in enumerate(batch.astype(np.intp, order="C")):
            self.embedding.take(forward, 1, features[0], "wrap")
            self.embedding.take(backward, 1, features[1], "wrap")
            _activate_in_place(
                np.matmul(self.gates, inputs[:, :-dim], out=gates), buffer
            )
            gates += 1
            gates *= 0.5
            np.multiply(gates[:, :dim], state, out=inputs[:, -dim:])
            _activate_in_place(
                np.matmul(self.proposal, inputs[:, dim:], out=candidate),
                buffer[:, :dim],
            )
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), candidate.copy()))
            candidate -= state
            candidate *= gates[:, dim:]
            state += candidate
            np.matmul(self.output, state, out=logits[step])
        states[...] = state
        return logits

    def _normalized(self, logits: np.ndarray) -> np.ndarray:
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, states: np.ndarray
    ) -> "Network":
        """Backpropagate the mean per-byte cross-entropy through time, with one label per window."""
        dim = self.proposal.shape[1]
        cache: list = []
        error = self.probabilities(windows, states, cache)
        error[:, labels, np.arange(len(labels))] -= 1
        is_text = windows != PADDING
        error *= is_text[:, None] / is_text.sum()
        d_logits = np.stack([error, error[::-1]], axis=1)

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = error.sum(axis=(0, 2))
        d_features = np.empty(
            (len(self.embedding), len(windows), 2, len(labels)), error.dtype
        )
        d_state = np.zeros((2, dim, len(labels)), error.dtype)
        for step in reversed(range(len(windows))):
            inputs, gates, candidate = cache[step]
            prev_state = inputs[:, :dim]
            reset = gates[:, :dim]
            update = gates[:, dim:]
            delta = candidate - prev_state
            d_state += self.output.mT @ d_logits[step]
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_candidate_inputs = self.proposal.mT @ d_candidate
            d_reset_state = d_candidate_inputs[:, -dim:]
            d_gates = np.concatenate(
                [d_reset_state * prev_state, d_state * delta], axis=1
            )
            d_gates *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_gate_inputs = self.gates.mT @ d_gates

            grads.output[...] += d_logits[step] @ (prev_state + update * delta).mT
            grads.proposal[...] += d_candidate @ inputs[:, dim:].mT
            grads.gates[...] += d_gates @ inputs[:, :-dim].mT
            d_step_features = (
                d_gate_inputs[:, dim:-1] + d_candidate_inputs[:, : -dim - 1]
            )
            d_features[:, step] = d_step_features.swapaxes(0, 1)
            d_state = (
                d_state * (1 - update) + d_reset_state * reset + d_gate_inputs[:, :dim]
            )

        byte_ids = np.stack([windows, windows[::-1]], axis=1).ravel()
        grads.embedding[...] = [
            np.bincount(byte_ids, row.ravel(), 256) for row in d_features
        ]
        return grads


def _activate_in_place(values: np.ndarray, buffer: np.ndarray) -> None:
    np.abs(values, out=buffer)
    buffer += 1
    values /= buffer
