"""Online linear learners, distributed by iterative parameter mixing (McDonald, Hall and Mann, 2010).

In each epoch, every block of rows trains from the shared weights, and the blocks' averaged weights are then mixed.
An update rule maps a mini-batch's scores, targets and squared norms (`lengths`), plus the current learning rate,
to a signed step size for each row.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from tabassay.functions.blocks import create_block_rng
from tabassay.functions.iteration import iterate_with_limit
from tabassay.functions.matrices import chunk_slices
from tabassay.models.examples import Examples, Model
from tabassay.models.linear import LinearModel, OneVsRestModel
from tabassay.settings import SEED

MAX_PASSES = 1000
# Weights never converge on noisy labels, so stop after PATIENCE epochs without this much improvement in mean error.
LEAST_PROGRESS, PATIENCE = 1e-3, 5
BATCH_SIZE = 16
WEIGHT_DECAY = 1e-4
# Errors below this fraction of the target's standard deviation incur no loss.
EPSILON = 0.01

UpdateRule = Callable[[np.ndarray, np.ndarray, np.ndarray, float], np.ndarray]


def perceptron(scores, targets, lengths, rate):
    return rate * targets * (targets * scores <= 0)


def hinge(scores, targets, lengths, rate):
    return rate * targets * (targets * scores < 1)


def passive_aggressive_classes(scores, targets, lengths, rate):
    return targets * np.clip((1 - targets * scores) / lengths, 0, 1)


def passive_aggressive_values(scores, targets, lengths, rate):
    errors = targets - scores
    return np.sign(errors) * np.clip((np.abs(errors) - EPSILON) / lengths, 0, 1)


def epsilon_insensitive(scores, targets, lengths, rate):
    errors = targets - scores
    return rate * np.sign(errors) * (np.abs(errors) > EPSILON)


def fit_online(examples: Examples, rule: UpdateRule) -> Model:
    """Train on standardised data until the error stops improving. Classification uses one-vs-rest."""
    mean = examples.moments.mean
    std = examples.moments.spread
    n_classes = len(examples.classes or ())

    def train_epoch(epoch, initial_weights, row_ids, features, labels):
        order = create_block_rng(row_ids, SEED, epoch).permutation(len(labels))
        design_matrix = np.column_stack(
            [(features[order] - mean[:-1]) / std[:-1], np.ones(len(order))]
        )
        labels = labels[order, None]
        targets = (
            np.where(labels == np.arange(n_classes), 1.0, -1.0)
            if n_classes
            else (labels - mean[-1]) / std[-1]
        )
        squared_norms = (design_matrix**2).sum(axis=1, keepdims=True)
        learning_rate = 0.1 / (1 + epoch)
        weights = initial_weights.copy()
        weights_sum = np.zeros_like(initial_weights)
        for rows in chunk_slices(len(order), BATCH_SIZE):
            batch = design_matrix[rows]
            step_sizes = rule(
                batch @ weights, targets[rows], squared_norms[rows], learning_rate
            )
            weights += (
                batch.T @ step_sizes / len(batch)
                - learning_rate * WEIGHT_DECAY * weights
            )
            weights_sum += len(batch) * weights
        scores = design_matrix @ initial_weights
        return weights_sum, np.sum(
            targets * scores <= 0 if n_classes else np.abs(targets - scores)
        )

    mixed_weights = best_weights = np.zeros((len(mean), n_classes or 1))
    best_error, last_improved_epoch = np.inf, 0
    for epoch in iterate_with_limit("an online learner", MAX_PASSES):
        next_weights, error = (
            total / examples.size
            for total in examples.blocks.reduce(
                partial(train_epoch, epoch, mixed_weights)
            )
        )
        if error < best_error - LEAST_PROGRESS:
            last_improved_epoch = epoch
        if error < best_error:
            best_weights, best_error = mixed_weights, error
        if epoch - last_improved_epoch >= PATIENCE:
            break
        mixed_weights = next_weights

    if not n_classes:
        best_weights = best_weights * std[-1]
        best_weights[-1] += mean[-1]
    coefs = best_weights[:-1].T / std[:-1]
    models = [
        LinearModel(row, float(bias - row @ mean[:-1]))
        for row, bias in zip(coefs, best_weights[-1])
    ]
    return OneVsRestModel(models) if n_classes else models[0]
