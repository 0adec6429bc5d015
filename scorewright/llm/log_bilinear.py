"""A log-bilinear next-symbol model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific
weight matrix. A symbol's logit is the dot product of its output embedding and the predicted
embedding, plus its bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scorewright.llm.ragged import parent_indices

BATCH_SIZE = 1024
LEARNING_RATE = 0.1
NOISE_SAMPLES = 16

# Examples in a group share noise samples so they can be scored with one matrix multiplication.
_GROUP_SIZE = 32
_LOGITS_PER_MATMUL = 2**17
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class ModelShape:
    """The model's vocabulary size, context length and embedding dimension."""

    n_symbols: int
    context: int
    dimensions: int

    def parts(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position weights, output embeddings and biases."""
        ends = np.cumsum([math.prod(shape) for shape in self._part_shapes])
        chunks = np.split(parameters, ends[:-1])
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self._part_shapes)]

    def initial_parameters(self, unigram: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize parameters to predict the unigram distribution in every context."""
        parameters = np.zeros(sum(map(math.prod, self._part_shapes)), np.float32)
        input_emb, position_weights, _, biases = self.parts(parameters)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        position_weights[:] = (
            np.tile(np.eye(self.dimensions), (self.context, 1)) / self.context
        )
        biases[:] = np.log(unigram)
        return parameters

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's preceding context, left-padding texts with the ID ``n_symbols``."""
        padded = np.insert(
            symbols, np.repeat(offsets[:-1], self.context), self.n_symbols
        )
        starts = np.arange(len(symbols)) + self.context * parent_indices(
            np.diff(offsets)
        )
        return sliding_window_view(padded, self.context)[starts]

    @property
    def _part_shapes(self) -> list[tuple[int, ...]]:
        vocab_size, dim = self.n_symbols, self.dimensions
        return [
            (vocab_size + 1, dim),
            (self.context * dim, dim),
            (vocab_size, dim),
            (vocab_size,),
        ]


def log_probabilities(
    shape: ModelShape, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each target, normalized over the full vocabulary."""
    input_emb, position_weights, output_emb, biases = shape.parts(parameters)
    output_emb_t = np.ascontiguousarray(output_emb.T)
    priors = np.exp(biases)
    log_probs = np.empty(len(targets))
    step = max(1, _LOGITS_PER_MATMUL // shape.n_symbols)
    for start in range(0, len(targets), step):
        target_ids = targets[start : start + step]
        context_emb = input_emb.take(contexts[start : start + step], axis=0).reshape(
            len(target_ids), -1
        )
        logits = context_emb @ position_weights @ output_emb_t
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
        target_logits = (
            logits[np.arange(len(target_ids)), target_ids] + biases[target_ids]
        )
        log_probs[start : start + step] = target_logits - np.log(
            np.exp(logits, out=logits) @ priors
        )
    return log_probs


def nce_gradient(
    shape: ModelShape,
    parameters: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
    unigram: np.ndarray,
) -> np.ndarray:
    """Compute the logistic loss gradient for classifying targets against ``unigram`` noise samples.

    Examples are split into equal-sized groups, one per row of ``noise``.
    """
    input_emb, position_weights, output_emb, biases = shape.parts(parameters)
    nce_biases = biases - np.log(noise.shape[1] * unigram, dtype=parameters.dtype)
    context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
    predicted = context_emb @ position_weights
    grouped = predicted.reshape(len(noise), -1, shape.dimensions)
    target_emb = output_emb.take(targets, axis=0)
    noise_emb = output_emb.take(noise, axis=0)
    target_errors = (
        _sigmoid(np.einsum("ed,ed->e", predicted, target_emb) + nce_biases[targets]) - 1
    )
    noise_errors = _sigmoid(grouped @ noise_emb.mT + nce_biases[noise][:, np.newaxis])
    grad_predicted = target_errors[:, np.newaxis] * target_emb + (
        noise_errors @ noise_emb
    ).reshape(target_emb.shape)

    gradient = np.zeros_like(parameters)
    grad_input, grad_position, grad_output, grad_bias = shape.parts(gradient)
    grad_position += context_emb.T @ grad_predicted
    _scatter_add_rows(grad_input, contexts, grad_predicted @ position_weights.T)
    _scatter_add_rows(grad_output, targets, target_errors[:, np.newaxis] * predicted)
    _scatter_add_rows(grad_output, noise, noise_errors.mT @ grouped)
    _scatter_add_rows(grad_bias[:, np.newaxis], targets, target_errors)
    _scatter_add_rows(grad_bias[:, np.newaxis], noise, noise_errors.sum(axis=1))
    return gradient


def train(
    shape: ModelShape,
    state: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
    unigram: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run one AdaGrad epoch over shuffled examples.

    ``state`` holds the parameters and their accumulated squared gradients, and is updated in place.
    """
    parameters, grad_sq_sum = state
    order = rng.permutation(len(targets))
    n_grouped = len(order) - len(order) % _GROUP_SIZE
    noise = rng.choice(
        len(unigram), (len(order) // _GROUP_SIZE + 1, NOISE_SAMPLES), p=unigram
    )
    batch_starts = [*range(0, n_grouped, BATCH_SIZE), n_grouped]
    for start, batch in zip(batch_starts, np.split(order, batch_starts[1:])):
        if len(batch):
            batch_noise = noise[start // _GROUP_SIZE :][
                : max(1, len(batch) // _GROUP_SIZE)
            ]
            batch_contexts = contexts.take(batch, axis=0)
            gradient = nce_gradient(
                shape, parameters, batch_contexts, targets[batch], batch_noise, unigram
            )
            grad_sq_sum += gradient**2
            parameters -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
