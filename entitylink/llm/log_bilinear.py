"""A log-bilinear language model that predicts a token from the previous two (Mnih and Hinton 2007).

The two context embeddings are each multiplied by a position-specific matrix and summed into a predicted vector. Its dot
product with a token's target embedding is the token's score (see `gains`): the log ratio of its probability in this
context to its unigram probability.

Training uses noise-contrastive estimation (NCE, Mnih and Teh 2012): the model distinguishes the true token from tokens
sampled from the corpus, which avoids summing over the vocabulary. Scoring computes that sum exactly. The exponentiated
score factorises by position, so the normalisers for all pairs of context tokens are a single matrix product.
"""

from dataclasses import dataclass

import numpy as np

CONTEXT_SIZE = 2
_SYMBOLS_PER_MATMUL = 2048


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters: embedding size, noise samples per true token, and AdaGrad settings."""

    dimensions: int = 16
    noise: int = 15
    batch_size: int = 4096
    learning_rate: float = 0.2
    seed: int = 0


class LogBilinear:
    """A log-bilinear model with all parameters stored as rows of one `table`, so averaging tables averages models.

    The last column is each row's AdaGrad accumulator (sum of squared gradients). The first dimension of every predicted
    vector is fixed at 1, so the first dimension of a target embedding acts as its bias.
    """

    def __init__(self, table: np.ndarray, context_symbols: int):
        self.table = table
        self.context_symbols = context_symbols
        dimensions = table.shape[1] - 1
        self._first_target = context_symbols + CONTEXT_SIZE * dimensions
        self._contexts, position_weights, self._targets = np.split(
            table[:, :-1], [context_symbols, self._first_target]
        )
        self._positions = position_weights.reshape(CONTEXT_SIZE, dimensions, dimensions)

    @classmethod
    def untrained(
        cls, vocab_size: int, context_symbols: int, params: TrainingParams
    ) -> "LogBilinear":
        """Initialise a model in which every score is 0."""
        dim = params.dimensions
        rng = np.random.default_rng(params.seed)
        table = np.zeros(
            (context_symbols + CONTEXT_SIZE * dim + vocab_size, dim + 1),
            dtype=np.float32,
        )
        table[:-vocab_size] = rng.normal(0, dim**-0.5, table[:-vocab_size].shape)
        table[:, -1] = 1
        return cls(table, context_symbols)

    def __reduce__(self):
        return type(self), (self.table, self.context_symbols)

    def gains(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the score of each token given its context, the corresponding column of `contexts`."""
        projections = self._contributions()
        scores = np.empty(len(tokens), dtype=self.table.dtype)
        for start in range(0, len(tokens), _SYMBOLS_PER_MATMUL):
            block = slice(start, start + _SYMBOLS_PER_MATMUL)
            predictions = _predict_vectors(projections, contexts[:, block])
            scores[block] = np.einsum(
                "nd,nd->n", predictions, self._targets[tokens[block]]
            )
        return scores

    def log_normalisers(self, unigram_probs: np.ndarray) -> np.ndarray:
        """Return log(sum(unigram probability * exp(score))) over the vocabulary for every pair of context tokens.

        If `unigram_probs` sums to less than 1, the remaining mass is assigned to an event whose score is always 0.
        """
        projections = self._contributions().astype(float)
        sums = max(1 - unigram_probs.sum(), 0)
        for start in range(0, len(unigram_probs), _SYMBOLS_PER_MATMUL):
            block = slice(start, start + _SYMBOLS_PER_MATMUL)
            prev1_factors, prev2_factors = np.exp(projections @ self._targets[block].T)
            sums += (prev1_factors * unigram_probs[block]) @ prev2_factors.T
        return np.log(sums).astype(np.float32)

    def learn(
        self, contexts: np.ndarray, tokens: np.ndarray, params: TrainingParams
    ) -> None:
        """Train for one shuffled epoch. Examples are grouped and serve as noise samples for the rest of their group."""
        group_size = params.noise + 1
        order = np.random.default_rng(params.seed).permutation(len(tokens))
        groups = np.resize(order, (-(-len(order) // group_size), group_size))
        for batch in np.array_split(
            groups, -(-groups.size // max(params.batch_size, group_size))
        ):
            self._step(contexts[:, batch.ravel()], tokens[batch.ravel()], params)

    def gradients(
        self, contexts: np.ndarray, tokens: np.ndarray, num_noise: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the table rows that a batch's NCE loss depends on, and the gradient for each row."""
        shape = -1, num_noise + 1, self._targets.shape[1]
        predictions = _predict_vectors(self._contributions(), contexts).reshape(shape)
        targets = self._targets[tokens].reshape(shape)
        errors = _logistic_in_place(predictions @ targets.mT, -np.log(num_noise))
        errors -= np.eye(num_noise + 1, dtype=np.float32)

        target_ids, target_grad = _sum_by_label(
            tokens, (errors.mT @ predictions).reshape(len(tokens), -1)
        )
        prediction_grad = (errors @ targets).reshape(len(tokens), -1)
        prediction_grad[:, 0] = 0
        proj_grad = np.zeros((CONTEXT_SIZE, *self._contexts.shape), dtype=np.float32)
        for grad, context_ids in zip(proj_grad, contexts):
            indices, values = _sum_by_label(context_ids, prediction_grad)
            grad[indices] = values
        context_grad = (proj_grad @ self._positions.mT).sum(axis=0)
        position_grad = self._contexts.T @ proj_grad
        indices = np.append(
            np.arange(self._first_target),
            target_ids.astype(np.int64) + self._first_target,
        )
        return indices, np.vstack([context_grad, *position_grad, target_grad])

    def _step(
        self, contexts: np.ndarray, tokens: np.ndarray, params: TrainingParams
    ) -> None:
        indices, gradients = self.gradients(contexts, tokens, params.noise)
        updated_rows = self.table.take(indices, axis=0)
        updated_rows[:, -1] += (
            np.einsum("nd,nd->n", gradients, gradients) / gradients.shape[1]
        )
        updated_rows[:, :-1] -= gradients * (
            params.learning_rate / np.sqrt(updated_rows[:, -1:])
        )
        self.table[indices] = updated_rows

    def _contributions(self) -> np.ndarray:
        """Project each context embedding through each position matrix, giving its term in the predicted vector."""
        projections = self._contexts @ self._positions
        projections[..., 0] = 1 / CONTEXT_SIZE
        return projections


def _predict_vectors(projections: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return projections[0].take(contexts[0], axis=0) + projections[1].take(
        contexts[1], axis=0
    )


def _logistic_in_place(values: np.ndarray, offset: float) -> np.ndarray:
    """Compute sigmoid(`values` + `offset`) in place, overwriting `values`."""
    values += np.float32(offset)
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _sum_by_label(
    labels: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and the sum of the rows for each, computed by differencing cumulative sums."""
    order = np.argsort(labels, kind="stable")
    labels = labels[order]
    is_last = np.append(labels[1:] != labels[:-1], True)
    return labels[is_last], np.diff(
        np.cumsum(rows.take(order, axis=0), axis=0)[is_last],
        axis=0,
        prepend=np.float32(0),
    )
