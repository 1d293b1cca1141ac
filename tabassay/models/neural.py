"""Feed-forward neural networks for regression and classification, trained by model averaging.

Spark ML has no MLP regressor, and its MLP classifier supports neither ReLU nor early stopping. Here each epoch
runs Adam on every block of rows, starting from the shared weights, and then averages the results (local SGD).
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np

from tabassay.functions.blocks import create_block_rng
from tabassay.functions.matrices import chunk_slices, matrix_udf, product
from tabassay.models.examples import Examples, MatrixModel, Model, with_scores
from tabassay.settings import SEED

BATCH_SIZE = 128
LEARNING_RATE = 0.003
# Each block holds out one in this many rows for validation. Training stops early when the validation loss plateaus.
VALIDATION_INTERVAL = 10
EARLY_STOPPING_PATIENCE = 8
MIN_IMPROVEMENT = 1e-4
# Number of epochs used to fine-tune the best weights on all rows, including the validation rows.
FINAL_PASSES = 2


def fit_network(
    examples: Examples, hidden: Sequence[int] = (100, 50), max_epochs: int = 500
) -> Model:
    """Train an MLP on squared error or cross-entropy with early stopping, then fine-tune it on all rows."""
    mean = examples.moments.mean
    std = examples.moments.spread
    n_classes = len(examples.classes or ())
    layer_sizes = [len(examples.names), *hidden, n_classes or 1]

    def standardize(features):
        return (features - mean[:-1]) / std[:-1]

    def activate_output(logits):
        return _softmax(logits) if n_classes else logits

    def train_epoch(epoch, state, row_ids, features, labels, validate=True):
        x = standardize(features)
        y = (
            np.eye(n_classes)[labels.astype(int)]
            if n_classes
            else (labels[:, None] - mean[-1]) / std[-1]
        )
        n_val = len(y) // VALIDATION_INTERVAL if validate else 0
        val_rows = slice(n_val or len(y))
        y_pred = activate_output(_forward(state[0], layer_sizes, x[val_rows])[-1])
        loss = (
            -np.sum(y[val_rows] * np.log(y_pred + 1e-12))
            if n_classes
            else np.sum((y_pred - y[val_rows]) ** 2)
        )

        state = state.copy()
        order = n_val + create_block_rng(row_ids, SEED, epoch).permutation(
            len(y) - n_val
        )
        for batch in chunk_slices(len(order), BATCH_SIZE):
            activations = _forward(state[0], layer_sizes, x[order[batch]])
            _adam_step(
                state,
                _backward(
                    state[0],
                    layer_sizes,
                    activations,
                    activate_output(activations[-1]) - y[order[batch]],
                ),
            )
        return len(y) * state, loss, len(y_pred)

    # The state's three rows hold the weights and Adam's first and second moment estimates.
    state = np.zeros(
        (3, sum((n_in + 1) * n_out for n_in, n_out in pairwise(layer_sizes)))
    )
    rng = np.random.default_rng(SEED)
    for layer in _unflatten_weights(state[0], layer_sizes)[:-1]:
        layer[:-1] = rng.normal(0, np.sqrt(2 / sum(layer.shape)), layer[:-1].shape)

    best_state, best_loss, best_epoch = state, np.inf, 0
    for epoch in range(max_epochs - FINAL_PASSES):
        state_sum, loss, n_val = examples.blocks.reduce(
            partial(train_epoch, epoch, state)
        )
        if loss / n_val < best_loss - MIN_IMPROVEMENT:
            best_state, best_loss, best_epoch = state, loss / n_val, epoch
        if epoch - best_epoch >= EARLY_STOPPING_PATIENCE:
            break
        state = state_sum / examples.size
    for epoch in range(best_epoch, best_epoch + FINAL_PASSES):
        best_state = (
            examples.blocks.reduce(
                partial(train_epoch, epoch, best_state, validate=False)
            )[0]
            / examples.size
        )

    def predict(features):
        y_pred = activate_output(
            _forward(best_state[0], layer_sizes, standardize(features), product)[-1]
        )
        return y_pred if n_classes else y_pred[:, 0] * std[-1] + mean[-1]

    if n_classes:
        return lambda df: with_scores(df, matrix_udf(predict, "array<double>"))
    return MatrixModel(predict)


def _unflatten_weights(
    weights: np.ndarray, layer_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return views of a flat weight vector as one matrix per layer, with the biases in each matrix's last row."""
    shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(layer_sizes)]
    parts = np.split(
        weights, np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _forward(
    weights: np.ndarray,
    layer_sizes: Sequence[int],
    inputs: np.ndarray,
    matmul=np.matmul,
) -> list[np.ndarray]:
    activations = [inputs]
    for layer in _unflatten_weights(weights, layer_sizes):
        pre_activation = matmul(activations[-1], layer[:-1]) + layer[-1]
        activations.append(
            np.maximum(pre_activation, 0)
            if len(activations) < len(layer_sizes) - 1
            else pre_activation
        )
    return activations


def _backward(
    weights: np.ndarray,
    layer_sizes: Sequence[int],
    activations: list[np.ndarray],
    errors: np.ndarray,
) -> np.ndarray:
    gradient = np.empty_like(weights)
    errors = errors / len(errors)
    for layer, layer_grad, layer_input in reversed(
        list(
            zip(
                _unflatten_weights(weights, layer_sizes),
                _unflatten_weights(gradient, layer_sizes),
                activations,
            )
        )
    ):
        layer_grad[:-1], layer_grad[-1] = layer_input.T @ errors, errors.sum(axis=0)
        errors = (errors @ layer[:-1].T) * (layer_input > 0)
    return gradient


def _adam_step(state: np.ndarray, gradient: np.ndarray) -> None:
    state[1] += 0.1 * (gradient - state[1])
    state[2] += 0.01 * (gradient**2 - state[2])
    state[0] -= LEARNING_RATE * state[1] / (np.sqrt(state[2]) + 1e-8)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
