"""A neural network that predicts a masked token's class from a context window on both sides of it."""

from typing import NamedTuple

import numpy as np


class WindowNetwork(NamedTuple):
    """A feed-forward network: concatenated context embeddings, a tanh hidden layer and a softmax output."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        window_size: int,
        embed_dim: int,
        hidden_units: int,
        class_priors: np.ndarray,
        seed: int,
    ) -> "WindowNetwork":
        """Initialize a network that predicts ``class_priors`` regardless of context."""
        rng = np.random.default_rng(seed)
        params = (
            rng.normal(0, 0.3, (vocab_size, embed_dim)),
            rng.normal(
                0,
                (window_size * embed_dim) ** -0.5,
                (window_size * embed_dim, hidden_units),
            ),
            np.zeros(hidden_units),
            np.zeros((hidden_units, len(class_priors))),
            np.log(class_priors),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flattened(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_parameters(self, flat_params: np.ndarray) -> "WindowNetwork":
        chunks = np.split(
            flat_params.astype(np.float32),
            np.cumsum([param.size for param in self])[:-1],
        )
        return WindowNetwork(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log probability of each label. ``contexts`` has one row of input ids per label."""
        _, _, exp_logits, normalizers = self._forward(contexts)
        return np.log(exp_logits[np.arange(len(labels)), labels]) - np.log(normalizers)

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> "WindowNetwork":
        """Compute the gradient of the negative log-likelihood, summed over the batch."""
        inputs, hidden, output_grad, normalizers = self._forward(contexts)
        output_grad /= normalizers[:, None]
        output_grad[np.arange(len(labels)), labels] -= 1
        hidden_grad = (output_grad @ self.output_weights.T) * (1 - hidden * hidden)

        embed_dim = self.embeddings.shape[1]
        flat_idx = (contexts.reshape(-1, 1) * embed_dim + np.arange(embed_dim)).ravel()
        embedding_grad = np.zeros_like(self.embeddings)
        np.add.at(
            embedding_grad.ravel(),
            flat_idx,
            (hidden_grad @ self.hidden_weights.T).ravel(),
        )
        ones = np.ones(len(labels), output_grad.dtype)
        layer_grads = (
            inputs.T @ hidden_grad,
            ones @ hidden_grad,
            hidden.T @ output_grad,
            ones @ output_grad,
        )
        return WindowNetwork(embedding_grad, *layer_grads)

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(self.hidden_weights)
        )
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        scores = hidden @ self.output_weights
        scores += self.output_bias
        np.exp(scores.clip(-60, 60, out=scores), out=scores)
        return inputs, hidden, scores, scores @ np.ones(scores.shape[1], scores.dtype)


class Adagrad:
    """Adagrad optimizer that trains a copy of the given network."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(*map(np.copy, network))
        self._rate = learning_rate
        self._squares = [np.ones_like(param) for param in network]

    def step(self, contexts: np.ndarray, labels: np.ndarray) -> None:
        for param, sum_squares, grad in zip(
            self.network, self._squares, self.network.gradient(contexts, labels)
        ):
            sum_squares += grad * grad
            param -= self._rate * grad / np.sqrt(sum_squares)
