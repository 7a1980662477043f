"""The log-bilinear network of Mnih and Hinton (ICML 2007), trained with noise-contrastive estimation (NCE).

One matrix per context position projects the embeddings of the preceding symbols to a predicted vector. An output
symbol's logit is its log prior plus the dot product of its embedding with the prediction, whose last component is fixed
at 1 to provide a bias term. Training discriminates each target from noise sampled from the prior (Mnih and Teh, ICML
2012), which avoids summing over the vocabulary. Scoring computes the full softmax, so its probabilities are normalised.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Marks a position whose symbol is context only.
NO_TARGET = -1

# A minibatch holds _RUNS sequences of _RUN_LENGTH consecutive positions. Noise samples are shared within a sequence.
_RUNS, _RUN_LENGTH, _NOISE_SAMPLES = 32, 64, 16
_LEARNING_RATE = 0.1
_SCORING_BATCH_ROWS = 256
_LOGIT_LIMIT = 80.0


@dataclass(frozen=True)
class LogBilinearNetwork:
    """Parameters and optimiser state of a log-bilinear network.

    Attributes:
        table: the input embeddings, output embeddings and position matrices, stacked by row in that order.
        squares: the AdaGrad accumulator of squared gradients, which scales down each row's learning rate.
        prior: the unigram probability of each output symbol.
    """

    table: np.ndarray
    squares: np.ndarray
    prior: np.ndarray
    n_inputs: int
    context: int

    @classmethod
    def untrained(
        cls, n_inputs: int, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinearNetwork:
        """Initialise a network with zero input embeddings and biases, so that it predicts the prior."""
        output_embeddings = np.random.default_rng(seed).normal(
            0, 0.3, (len(prior), dimensions)
        )
        output_embeddings[:, -1] = 0
        position_weights = np.tile(np.eye(dimensions), (context, 1)) / context**0.5
        table = np.vstack(
            [np.zeros((n_inputs, dimensions)), output_embeddings, position_weights]
        ).astype(np.float32)
        return cls(
            table, np.full(len(table), 0.01, np.float32), prior, n_inputs, context
        )

    def flat(self) -> np.ndarray:
        """Flatten the parameters and optimiser state into one vector."""
        return np.append(self.table, self.squares)

    def with_flat(self, values: np.ndarray) -> LogBilinearNetwork:
        """Return a copy with its state loaded from a vector in the layout of :meth:`flat`."""
        table, squares = np.split(values.astype(np.float32), [self.table.size])
        return replace(self, table=table.reshape(self.table.shape), squares=squares)

    @property
    def _first_position_row(self) -> int:
        return self.n_inputs + len(self.prior)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings and the predicted vector for each context."""
        context_embeddings = self.table.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = context_embeddings @ self.table[self._first_position_row :]
        predicted[:, -1] = 1
        return context_embeddings, predicted

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given the preceding inputs."""
        positions = np.flatnonzero(targets != NO_TARGET)
        output_embeddings = self.table[self.n_inputs : self._first_position_row]
        projection = output_embeddings.T.copy()
        prior = self.prior.astype(np.float32)
        max_norm = np.linalg.norm(output_embeddings, axis=1).max()
        result = np.empty(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_ROWS * 32):
            batch = positions[start : start + _SCORING_BATCH_ROWS * 32]
            _, predicted = self._predict(
                inputs[batch[:, None] + np.arange(-self.context, 0)]
            )
            # Clip the prediction's norm so that exp() cannot overflow.
            predicted /= np.maximum(
                np.linalg.norm(predicted, axis=1, keepdims=True)
                * max_norm
                / _LOGIT_LIMIT,
                1,
            )
            logit_blocks = (
                predicted[row : row + _SCORING_BATCH_ROWS] @ projection
                for row in range(0, len(batch), _SCORING_BATCH_ROWS)
            )
            normalisers = np.concatenate(
                [np.exp(logits, out=logits) @ prior for logits in logit_blocks]
            )
            target_logits = np.einsum(
                "ij,ij->i", predicted, output_embeddings.take(targets[batch], axis=0)
            )
            result[start : start + len(batch)] = target_logits - np.log(normalisers)
        return result + np.log(self.prior)[targets[positions]]

    def train(
        self, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train in place for one epoch, on minibatches of shuffled fixed-length sequences."""
        padding = -len(targets) % _RUN_LENGTH
        targets = np.pad(targets, (0, padding), constant_values=NO_TARGET).reshape(
            -1, _RUN_LENGTH
        )
        sequences = sliding_window_view(
            np.pad(inputs, (self.context, padding)), _RUN_LENGTH + self.context - 1
        )
        sequences = sequences[::_RUN_LENGTH]
        noise = rng.choice(
            len(self.prior), (len(targets), _NOISE_SAMPLES), p=self.prior
        )
        order = rng.permutation(len(targets))
        for start in range(0, len(order), _RUNS):
            batch_idx = order[start : start + _RUNS]
            self._step(sequences[batch_idx], targets[batch_idx], noise[batch_idx])

    def _step(self, inputs: np.ndarray, targets: np.ndarray, noise: np.ndarray) -> None:
        dimensions = self.table.shape[1]
        context_embeddings, predicted = self._predict(
            sliding_window_view(inputs, self.context, axis=1).reshape(-1, self.context)
        )
        predicted = predicted.reshape(*targets.shape, dimensions)
        target_mask = (targets != NO_TARGET)[..., None]
        target_rows = self.n_inputs + np.maximum(targets, 0)
        noise_rows = self.n_inputs + noise
        target_embeddings = self.table.take(target_rows, axis=0)
        noise_embeddings = self.table.take(noise_rows, axis=0)

        pos_weights = (
            1
            - _nce_probability(
                np.einsum("rpd,rpd->rp", predicted, target_embeddings)[..., None]
            )
        ) * target_mask
        neg_weights = (
            _nce_probability(predicted @ noise_embeddings.transpose(0, 2, 1))
            * target_mask
        )
        grad_predicted = (
            pos_weights * target_embeddings - neg_weights @ noise_embeddings
        ).reshape(-1, dimensions)
        grad_predicted[:, -1] = 0
        grad_inputs = np.zeros((*inputs.shape, dimensions), np.float32)
        for position, matrix in enumerate(
            np.split(self.table[self._first_position_row :], self.context)
        ):
            grad_inputs[:, position : position + _RUN_LENGTH] += (
                grad_predicted @ matrix.T
            ).reshape(predicted.shape)

        rows = (
            inputs,
            target_rows,
            noise_rows,
            np.arange(self._first_position_row, len(self.table)),
        )
        gradients = (
            grad_inputs,
            pos_weights * predicted,
            -(neg_weights.transpose(0, 2, 1) @ predicted),
            context_embeddings.T @ grad_predicted,
        )
        self._ascend(
            np.concatenate(rows, axis=None), np.concatenate(gradients, axis=None)
        )

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the gradients per row and apply one AdaGrad ascent step."""
        n_rows, dimensions = self.table.shape
        active_rows = np.flatnonzero(np.bincount(rows, minlength=n_rows) > 0)
        row_offsets = np.empty(n_rows, np.intp)
        row_offsets[active_rows] = np.arange(len(active_rows)) * dimensions
        flat_idx = row_offsets[rows, None] + np.arange(dimensions)
        row_gradients = (
            np.bincount(flat_idx.ravel(), gradients)
            .reshape(-1, dimensions)
            .astype(np.float32)
        )
        self.squares[active_rows] += (
            np.einsum("ij,ij->i", row_gradients, row_gradients) / dimensions
        )
        self.table[active_rows] += (
            row_gradients
            * (_LEARNING_RATE / np.sqrt(self.squares[active_rows]))[:, None]
        )


def _nce_probability(logits: np.ndarray) -> np.ndarray:
    """Return the posterior probability that a symbol is data rather than noise, given its logit relative to the prior."""
    return 1 / (1 + _NOISE_SAMPLES * np.exp(np.minimum(-logits, _LOGIT_LIMIT)))
