"""Soft-margin linear classifiers, many at once.

A pass over the rows gives the gradients of all classifiers together, so tuning
over penalties, folds and feature sets takes as many passes as one fit.  The loss
is the squared hinge; training is Nesterov's accelerated gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from atelier.operators import linalg as LA

ROUNDS = 50


@dataclass(frozen=True)
class Task:
    """One classifier: its penalty, the fold it does not train on, and the features it may use.

    `basis` has orthonormal columns that span the allowed weights; None allows all.
    """

    penalty: float
    left_out: int = -1
    basis: np.ndarray | None = None


def _design(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = LA.to_matrix(batch["vec"])
    return np.column_stack([x, np.ones(len(x))]), batch["label"].to_numpy(np.float64), batch["part"].to_numpy()


def fit_margins(rows: DataFrame, tasks: list[Task], rounds: int = ROUNDS) -> np.ndarray:
    """One row per task: weights, then the intercept.

    `rows` has vec (array<double>), label (1 or -1) and part: the fold, or a
    negative number for rows that train nothing.  Persist it before.
    """
    d = LA.dim_of(rows, "vec")
    left_out = np.array([task.left_out for task in tasks])
    size = len(tasks) * (d + 2)

    def trains(part: np.ndarray) -> np.ndarray:
        return (part[:, None] >= 0) & (part[:, None] != left_out[None, :])

    count, total, square = LA.moments(rows, "vec", d)
    second = np.block([[square, total[:, None]], [total[None, :], np.array([[count]])]]) / count
    weights = momentum = np.zeros((len(tasks), d + 1))
    speed, steepest = 1.0, 3 * float(np.linalg.eigvalsh(second)[-1])  # a fold's moments differ from those of all rows

    for _ in range(rounds):
        def gradient(batch, at=momentum):
            x, y, part = _design(batch)
            use = trains(part)
            short = np.maximum(0, 1 - y[:, None] * (x @ at.T)) * use
            return np.column_stack([-2 * (short * y[:, None]).T @ x, use.sum(axis=0)])

        found = LA.partition_sums(rows, gradient, size).reshape(len(tasks), d + 2)
        n = np.maximum(found[:, -1:], 1)
        ridge = 1 / (np.array([[task.penalty] for task in tasks]) * n)
        slope = found[:, :-1] / n
        slope[:, :-1] += ridge * momentum[:, :-1]
        for i, task in enumerate(tasks):
            if task.basis is not None:
                slope[i, :-1] = task.basis @ (task.basis.T @ slope[i, :-1])
        following = momentum - slope / (steepest + ridge)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        momentum = following + (speed - 1) / faster * (following - weights)
        weights, speed = following, faster
    return weights


def hits(rows: DataFrame, weights: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(right, n): rows per part that each classifier gets right, and all rows; the last part holds the negative ones."""
    def count(batch) -> np.ndarray:
        x, y, part = _design(batch)
        place = np.where(part < 0, parts, part)
        right = (x @ weights.T > 0) == (y[:, None] > 0)
        return np.array([np.append(right[place == p].sum(axis=0), (place == p).sum()) for p in range(parts + 1)])

    found = LA.partition_sums(rows, count, (parts + 1) * (len(weights) + 1)).reshape(parts + 1, len(weights) + 1)
    return found[:, :-1].T, found[:, -1]
