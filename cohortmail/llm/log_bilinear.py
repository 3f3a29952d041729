"""A log-bilinear language model, trained by noise-contrastive estimation (NCE).

The context token embeddings are linearly projected to a predicted vector, and a token's score is
the dot product of that vector with its output embedding (Mnih and Teh, "A fast and simple algorithm
for training neural probabilistic language models", 2012). The output layer is a class-factored
softmax (Baltescu and Blunsom, "Pragmatic neural language modelling in machine translation", 2015),
so exact normalisation costs O(sqrt(V)) for a vocabulary of size V.
"""

import math
from dataclasses import dataclass

import numpy as np

from cohortmail.llm.arrays import lengths_to_offsets, concat_ranges

_GROUP = 32
_SCORING_ROWS = 2048


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Token t is in class t % n_classes; id `n_tokens` pads a text's start."""

    n_tokens: int
    dimension: int
    context: int

    @property
    def n_classes(self) -> int:
        return math.isqrt(self.n_tokens)

    @property
    def tables(self) -> list[tuple[int, int]]:
        """Shapes of the input, position and output tables. Output rows are tokens, then classes."""
        return [
            (self.n_tokens + 1, self.dimension),
            (self.context * self.dimension, self.dimension),
            (self.n_tokens + self.n_classes, self.dimension + 1),
        ]

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat parameter array into one view per table."""
        ends = np.cumsum([rows * columns for rows, columns in self.tables])
        return list(map(np.reshape, np.split(values, ends[:-1]), self.tables))

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's preceding context, padded at the text boundaries in `offsets`."""
        position = concat_ranges(0, np.diff(offsets))
        lags = range(1, self.context + 1)
        lagged = [
            np.where(position >= n, np.roll(tokens, n), self.n_tokens) for n in lags
        ]
        return np.column_stack(lagged)


class NoiseDistribution:
    """The unigram noise distribution, factored into P(token | class) and P(class)."""

    def __init__(self, shape: ModelShape, counts: np.ndarray) -> None:
        classes = np.arange(shape.n_tokens) % shape.n_classes
        totals = np.bincount(classes, counts)
        probs = np.append(counts / totals[classes], totals / totals.sum())
        self.log_chances = np.log(probs).astype(np.float32)
        # In this order, the cumulative probability of the tokens in class c runs from c to c + 1.
        # The distribution over classes comes last.
        segments = np.append(classes, np.full(shape.n_classes, shape.n_classes))
        self._outputs = np.argsort(segments, kind="stable")
        self._cumulative = np.cumsum(probs[self._outputs])[:-1]
        self._n_classes = shape.n_classes

    def draw(self, classes: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
        """Sample `n` in-class tokens and `n` classes per given class, as output row indices."""
        segments = np.column_stack(
            [classes, np.full(len(classes), self._n_classes)]
        ).repeat(n, 1)
        points = segments + rng.random(segments.shape)
        return self._outputs[np.searchsorted(self._cumulative, points)]


def _log_softmax_at(
    vectors: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each prediction's log-softmax over `vectors`, evaluated at its target index."""
    result = np.empty(len(targets))
    for start in range(0, len(targets), _SCORING_ROWS):
        rows = slice(start, start + _SCORING_ROWS)
        logits = vectors @ predicted[rows].T
        logits -= logits.max(axis=0)
        result[rows] = logits[targets[rows], np.arange(logits.shape[1])]
        result[rows] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return result


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    # `np.add.at` is 30x slower with an unpickled dtype than with NumPy's canonical instance.
    dtype = table.dtype.type
    np.add.at(
        table.reshape(-1).view(dtype), indices.ravel(), values.ravel().view(dtype)
    )


class Model:
    """A model backed by the flat parameter array `values`. The last output column is the bias."""

    def __init__(self, shape: ModelShape, values: np.ndarray) -> None:
        self.shape, self.values = shape, values

    @classmethod
    def untrained(cls, shape: ModelShape, noise: NoiseDistribution) -> "Model":
        """Initialise a model that predicts the unigram distribution."""
        values = np.zeros(
            sum(rows * columns for rows, columns in shape.tables), np.float32
        )
        inputs, positions, outputs = shape.split(values)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        positions[:] = (
            np.tile(np.eye(shape.dimension), (shape.context, 1)) / shape.context
        )
        outputs[:, -1] = noise.log_chances
        return cls(shape, values)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions ending in a 1 for the bias."""
        inputs, positions, _ = self.shape.split(self.values)
        embedded = inputs.take(contexts, axis=0).reshape(len(contexts), len(positions))
        predicted = np.ones(
            (len(contexts), self.shape.dimension + 1), self.values.dtype
        )
        np.matmul(embedded, positions, out=predicted[:, :-1])
        return embedded, predicted

    def _by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort tokens by class, and the token count per class."""
        classes = (tokens % self.shape.n_classes).astype(np.uint16)
        return np.argsort(classes, kind="stable"), np.bincount(classes)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability, normalised over the full vocabulary."""
        n_tokens = self.shape.n_tokens
        n_classes = self.shape.n_classes
        outputs = self.shape.split(self.values)[2]
        order, class_counts = self._by_class(tokens)
        index_in_class, classes = np.divmod(tokens[order], n_classes)
        _, predicted = self._predict(contexts.take(order, axis=0))
        log_probs = _log_softmax_at(outputs[n_tokens:], predicted, classes)
        offsets = lengths_to_offsets(class_counts)
        for c in np.flatnonzero(class_counts):
            rows = slice(*offsets[c : c + 2])
            token_vectors = outputs[c:n_tokens:n_classes]
            log_probs[rows] += _log_softmax_at(
                token_vectors, predicted[rows], index_in_class[rows]
            )
        result = np.empty(len(tokens))
        result[order] = log_probs
        return result

    def gradient(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        noise: NoiseDistribution,
        n_noise: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the NCE loss gradient, with `n_noise` samples for each token and for its class.

        Tokens of the same class share noise samples in fixed-size groups, padded with zero-weight
        examples, so that the samples can be scored by batched matrix multiplication.
        """
        shape = self.shape
        order, class_counts = self._by_class(tokens)
        n_groups = -(-class_counts // _GROUP)
        slots = concat_ranges(lengths_to_offsets(n_groups)[:-1] * _GROUP, class_counts)
        examples = np.zeros(n_groups.sum() * _GROUP, np.int64)
        weights = np.zeros((len(examples), 1), self.values.dtype)
        examples[slots], weights[slots] = order, 1
        contexts = contexts.take(examples, axis=0)
        tokens = tokens[examples]

        _, positions, outputs = shape.split(self.values)
        gradient = np.zeros_like(self.values)
        grad_inputs, grad_positions, grad_outputs = shape.split(gradient)
        embedded, predicted = self._predict(contexts)
        log_noise = noise.log_chances + math.log(n_noise)

        samples = noise.draw(
            np.repeat(np.arange(len(class_counts)), n_groups), n_noise, rng
        )
        grouped = predicted.reshape(len(samples), _GROUP, -1)
        vectors = outputs.take(samples, axis=0)
        errors = _sigmoid(
            grouped @ vectors.transpose(0, 2, 1) - log_noise[samples][:, None, :]
        )
        errors *= weights.reshape(-1, _GROUP, 1)
        _scatter_add_rows(grad_outputs, samples, errors.transpose(0, 2, 1) @ grouped)
        grad_predicted = (errors @ vectors).reshape(predicted.shape)

        for targets in (tokens, shape.n_tokens + tokens % shape.n_classes):
            vectors = outputs.take(targets, axis=0)
            logits = np.einsum("ij,ij->i", predicted, vectors) - log_noise[targets]
            errors = (_sigmoid(logits) - 1)[:, None] * weights
            _scatter_add_rows(grad_outputs, targets, errors * predicted)
            grad_predicted += errors * vectors

        grad_positions[:] = embedded.T @ grad_predicted[:, :-1]
        _scatter_add_rows(grad_inputs, contexts, grad_predicted[:, :-1] @ positions.T)
        return gradient


class Adagrad:
    """In-place optimiser that scales each parameter's step by its accumulated squared gradients."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self._values, self._rate = values, learning_rate
        self._squares = np.ones_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += np.square(gradient)
        self._values -= self._rate * gradient / np.sqrt(self._squares)
