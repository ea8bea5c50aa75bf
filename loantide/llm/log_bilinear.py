"""A log-bilinear next-token model, trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the two preceding tokens' embeddings, each multiplied by its position matrix.
A token's logit is the dot product of its embedding with that vector, plus its bias and its log unigram
probability (Mnih and Teh 2012, "A fast and simple algorithm for training neural probabilistic language models").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Groups per minibatch. Examples in a group share noise samples, so the noise logits are a matrix product.
GROUPS = 32
GROUP_SIZE = 64
NOISE_TOKENS = 12
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with all weights in one matrix, so that models can be averaged row by row.

    Token ids are in descending frequency order. Ids from ``contexts - 1`` upwards share one context embedding.
    """

    unigram: np.ndarray
    contexts: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, contexts: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model whose predictions approximate the unigram distribution."""
        n_rows = len(unigram) + contexts + 2 * dimensions
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.05, (n_rows, dimensions))
            .astype(np.float32)
        )
        model = cls(unigram, contexts, weights)
        model.target_vectors[:, -1] = 0
        model.position_matrices[:] = np.eye(dimensions)
        model.position_matrices[:, :, -1] = 0
        return model

    @property
    def target_vectors(self) -> np.ndarray:
        """Target embeddings. The last component is the token's bias, since predicted vectors always end in 1."""
        return self.weights[: len(self.unigram)]

    @property
    def context_vectors(self) -> np.ndarray:
        return self.weights[len(self.unigram) :][: self.contexts]

    @property
    def position_matrices(self) -> np.ndarray:
        return self.weights[len(self.unigram) + self.contexts :].reshape(
            2, -1, self.weights.shape[1]
        )

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vector for each pair of token ids."""
        dimensions = self.weights.shape[1]
        inputs = self.context_vectors.take(context, axis=0, mode="clip").reshape(
            -1, 2 * dimensions
        )
        predicted = inputs @ self.position_matrices.reshape(-1, dimensions)
        predicted[:, -1] = 1
        return inputs, predicted

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log-sum-exp of all token logits for every pair of context tokens.

        exp(logit) factorises into one term per context token, so the sums can be computed as a
        matrix product. This avoids a pass over the vocabulary at scoring time.
        """
        projections = (self.context_vectors @ self.position_matrices).astype(np.float64)
        projections[:, :, -1] = 0
        sums = np.zeros((self.contexts, self.contexts))
        for start in range(0, len(self.unigram), 1024):
            targets = self.target_vectors[start : start + 1024]
            unigram = self.unigram[start : start + 1024]
            first_factors, second_factors = np.exp(projections @ targets.T)
            sums += (
                first_factors * (unigram * np.exp(targets[:, -1]))
            ) @ second_factors.T
        return np.log(sums).astype(np.float32)

    def log_probabilities(
        self, context: np.ndarray, tokens: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log probability of each token given its context."""
        logits = np.einsum(
            "ij,ij->i",
            self.predict(context)[1],
            self.target_vectors.take(tokens, axis=0),
        )
        first_ids, second_ids = np.minimum(context, self.contexts - 1).T
        return (
            np.log(self.unigram)[tokens]
            + logits
            - log_normalisers[first_ids, second_ids]
        )


class Trainer:
    """Trains a copy of a model to distinguish observed next tokens from unigram noise samples."""

    def __init__(self, model: LogBilinear, rng: np.random.Generator):
        self.model = LogBilinear(model.unigram, model.contexts, model.weights.copy())
        self.examples = 0
        self._random = rng
        self._cumulative = np.cumsum(model.unigram)[:-1]
        self._squares = np.full(len(model.weights), 0.1, np.float32)

    def learn(self, context: np.ndarray, tokens: np.ndarray) -> None:
        """Train for one pass over the shuffled examples, repeating some to pad the last group."""
        order = self._random.permutation(len(tokens))
        groups = np.resize(order, (-(-len(order) // GROUP_SIZE), GROUP_SIZE))
        for start in range(0, len(groups), GROUPS):
            batch_indices = groups[start : start + GROUPS].ravel()
            noise = np.searchsorted(
                self._cumulative,
                self._random.random((len(batch_indices) // GROUP_SIZE, NOISE_TOKENS)),
            )
            self._ascend(
                *gradient(
                    self.model, context[batch_indices], tokens[batch_indices], noise
                )
            )
        self.examples += len(tokens)

    def _ascend(self, rows: np.ndarray, grads: np.ndarray) -> None:
        """Apply a row-wise AdaGrad ascent step. Per-row learning rates limit the step size for frequent tokens."""
        dimensions = grads.shape[1]
        has_grad = np.bincount(rows, minlength=len(self._squares)) > 0
        flat_indices = ((np.cumsum(has_grad) - 1)[rows] * dimensions)[
            :, None
        ] + np.arange(dimensions)
        row_grads = (
            np.bincount(flat_indices.ravel(), grads.ravel())
            .astype(np.float32)
            .reshape(-1, dimensions)
        )
        active_rows = np.flatnonzero(has_grad)
        self._squares[active_rows] += (
            np.einsum("ij,ij->i", row_grads, row_grads) / dimensions
        )
        self.model.weights[active_rows] += (
            row_grads * (LEARNING_RATE / np.sqrt(self._squares[active_rows]))[:, None]
        )


def gradient(
    model: LogBilinear, context: np.ndarray, tokens: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse NCE gradient as row indices into ``weights`` (possibly repeated) and their contributions.

    ``noise`` has one row of token ids per group of consecutive examples. Since noise is sampled from the
    unigram distribution, the logit's unigram term cancels in the log-odds of observed versus noise tokens.
    """
    dimensions = model.weights.shape[1]
    log_n_noise = np.float32(np.log(noise.shape[1]))
    inputs, predicted = model.predict(context)
    grouped = predicted.reshape(len(noise), -1, dimensions)
    target_vectors = model.target_vectors.take(tokens, axis=0)
    noise_vectors = model.target_vectors[noise]
    grad_target_logits = _sigmoid(
        log_n_noise - np.einsum("ij,ij->i", predicted, target_vectors)
    )[:, None]
    grad_noise_logits = -_sigmoid(
        grouped @ noise_vectors.transpose(0, 2, 1) - log_n_noise
    )

    grad_predicted = grad_target_logits * target_vectors + (
        grad_noise_logits @ noise_vectors
    ).reshape(-1, dimensions)
    grad_predicted[:, -1] = 0
    context_rows = len(model.unigram) + np.minimum(context, model.contexts - 1)
    matrix_rows = np.arange(len(model.weights) - 2 * dimensions, len(model.weights))
    terms = (
        (tokens, grad_target_logits * predicted),
        (noise, grad_noise_logits.transpose(0, 2, 1) @ grouped),
        (
            context_rows,
            grad_predicted @ model.position_matrices.reshape(-1, dimensions).T,
        ),
        (matrix_rows, inputs.T @ grad_predicted),
    )
    rows, grads = zip(
        *((ids.ravel(), grad.reshape(-1, dimensions)) for ids, grad in terms)
    )
    return np.concatenate(rows), np.concatenate(grads)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 60)))
