"""A bidirectional GRU for byte-level sequence labelling, implemented in NumPy.

Sequences are processed in batches. Inputs are ``[position, batch]`` arrays of byte values padded with ``PAD``,
and hidden states are ``[direction, unit, batch]``. Both directions are computed in the same step.
"""

from collections.abc import Iterable, Iterator

import numpy as np

PAD = 256
# Drives the update gate to zero, so that padding leaves the hidden state unchanged.
_CLOSED_GATE_LOGIT = -30.0


class ByteGru:
    """Bidirectional byte-level GRU.

    ``inputs[direction, byte]`` and ``recurrent[direction]`` each hold the weights for the update gate, reset gate
    and candidate state.
    """

    def __init__(
        self,
        classes: int,
        units: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        self.units = units
        self.weights = {
            "inputs": rng.normal(0, 0.3, (2, PAD + 1, 3 * units)).astype(dtype),
            "recurrent": rng.normal(
                0, 0.5 / np.sqrt(units), (2, 3 * units, units)
            ).astype(dtype),
            "output": rng.normal(0, 0.1, (2, classes, units)).astype(dtype),
            "bias": np.zeros((classes, 1), dtype),
        }
        # Initialize the update gates mostly closed, so that the state retains a few words of context from the start.
        self.weights["inputs"][:, :, :units] -= 0.7
        self.weights["inputs"][:, PAD, :units] = _CLOSED_GATE_LOGIT

    def _steps(self, batch: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new hidden state, gates, recurrent term of the candidate, and candidate state."""
        units = self.units
        input_weights = self.weights["inputs"]
        recurrent_weights = self.weights["recurrent"]
        embeddings = input_weights.reshape(-1, 3 * units)
        indices = _input_indices(batch)
        state = np.zeros((2, units, batch.shape[1]), input_weights.dtype)
        for step in indices:
            input_proj = embeddings.take(step, axis=0).transpose(0, 2, 1)
            hidden_proj = recurrent_weights @ state
            # Compute the sigmoid via tanh, which is several times faster in NumPy than exp and a division.
            gates = hidden_proj[:, : 2 * units]
            gates += input_proj[:, : 2 * units]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = gates[:, units:] * hidden_proj[:, 2 * units :]
            candidate += input_proj[:, 2 * units :]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[:, :units]
            state = np.add(state, delta, out=delta)
            yield state, gates, hidden_proj[:, 2 * units :], candidate

    def _label(self, states: Iterable[np.ndarray]) -> np.ndarray:
        scores = np.stack([self.weights["output"] @ state for state in states])
        logits = scores[:, 0] + scores[::-1, 1] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``[position, class, batch]``, conditioned on each full sequence."""
        return self._label(step[0] for step in self._steps(batch))

    def gradients(
        self, batch: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the mean cross-entropy, excluding padding, and its gradients by backpropagation through time."""
        units = self.units
        steps = list(self._steps(batch))
        states = np.stack([step[0] for step in steps])
        probs = self._label(states)
        one_hot = labels[:, None] == np.arange(probs.shape[1])[:, None]
        loss_weights = ((batch != PAD) / max((batch != PAD).sum(), 1)).astype(
            states.dtype
        )[:, None]
        loss = -(np.log(probs + 1e-30) * one_hot * loss_weights).sum()
        d_logits = (probs - one_hot) * loss_weights
        d_scores = np.stack([d_logits, d_logits[::-1]], 1)
        d_states = self.weights["output"].transpose(0, 2, 1) @ d_scores

        d_input_proj = np.empty(
            (len(steps), 2, 3 * units, batch.shape[1]), states.dtype
        )
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            _, gates, hidden_proj, candidate = steps[t]
            update, reset = gates[:, :units], gates[:, units:]
            prev_state = states[t - 1] if t else np.zeros_like(d_state)
            d_state = d_state + d_states[t]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_gates = (
                np.concatenate(
                    [d_state * (candidate - prev_state), d_candidate * hidden_proj], 1
                )
                * 2
                * gates
                * (1 - gates)
            )
            d_input_proj[t] = np.concatenate([d_gates, d_candidate], 1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], 1)
            d_recurrent += d_hidden_proj @ prev_state.transpose(0, 2, 1)
            d_state = (
                d_state * (1 - update)
                + self.weights["recurrent"].transpose(0, 2, 1) @ d_hidden_proj
            )

        indices = _input_indices(batch).ravel()
        d_inputs = [
            np.bincount(indices, d_input_proj[:, :, col].ravel(), 2 * (PAD + 1))
            for col in range(3 * units)
        ]
        return float(loss), {
            "inputs": np.stack(d_inputs, 1).reshape(2, PAD + 1, -1),
            "recurrent": d_recurrent,
            "output": (d_scores @ states.transpose(0, 1, 3, 2)).sum(0),
            "bias": d_logits.sum((0, 2))[:, None],
        }

    def fit(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train on ``(batch, labels)`` pairs for ``steps`` Adam steps, with linear learning rate decay to zero."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step, (batch, labels) in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, labels)[1].items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (
                    gradient * gradient - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )


def _input_indices(batch: np.ndarray) -> np.ndarray:
    """Return ``[step, direction, batch]`` row indices into the stacked embedding tables of both directions."""
    return np.stack([batch, batch[::-1] + (PAD + 1)], 1).astype(np.intp)


def to_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a padded ``[position, batch]`` array from non-empty slices of ``data``."""
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths, data.take(starts + positions, mode="clip"), np.int16(PAD)
    )
