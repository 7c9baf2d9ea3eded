"""Row-by-row reference implementations of the learners. Vectors are feature-to-weight dicts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Vector = dict[int, float]


def labelled(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["sentiment"] in (0, 4)]


def group_by_batch(rows: list[dict]) -> list[tuple[int, list[dict]]]:
    batches = defaultdict(list)
    for row in rows:
        batches[row["batch_id"]].append(row)
    return sorted(batches.items())


def dot(left: Vector, right: Vector) -> float:
    return sum(weight * right.get(feature, 0) for feature, weight in left.items())


def linear_combination(terms: Iterable[tuple[float, Vector]]) -> Vector:
    total = defaultdict(float)
    for factor, vector in terms:
        for feature, weight in vector.items():
            total[feature] += factor * weight
    return dict(total)


def sum_vectors(rows: list[dict]) -> Vector:
    return linear_combination((1, row["vector"]) for row in rows)


def mean(rows: list[dict]) -> Vector:
    return linear_combination((1 / len(rows), row["vector"]) for row in rows)


def distance(one: Vector, other: Vector) -> float:
    return math.hypot(*linear_combination([(1, one), (-1, other)]).values())


def squared_distances(rows: list[dict], centre: Vector) -> np.ndarray:
    row_terms = [
        dot(row["vector"], row["vector"]) - 2 * dot(row["vector"], centre)
        for row in rows
    ]
    return np.array(row_terms) + dot(centre, centre)


def split(rows: list[dict], centres: list[Vector]) -> list[list[dict]]:
    diffs = squared_distances(rows, centres[0]) - squared_distances(rows, centres[1])
    return [
        [row for row, diff in zip(rows, diffs) if (round(diff, 9) > 0) == cluster]
        for cluster in (0, 1)
    ]


def kmeans_step(rows: list[dict], centres: list[Vector], counts: list[int]):
    """Return the updated centres and counts after one mini-batch."""
    new_centres, new_counts = [], []
    for members, centre, count in zip(split(rows, centres), centres, counts):
        total = count + len(members)
        terms = (
            [(count / total, centre), (1 / total, sum_vectors(members))]
            if members
            else None
        )
        new_centres.append(linear_combination(terms) if members else centre)
        new_counts.append(total)
    return new_centres, new_counts


def build_centre_rows(centres: list[Vector], counts: list[int]) -> list[dict]:
    features = {
        feature for centre in centres for feature, weight in centre.items() if weight
    }
    return [
        {"feature": feature, "rows_0": counts[0], "rows_1": counts[1]}
        | {
            f"centre_{cluster}": centres[cluster].get(feature, 0.0)
            for cluster in (0, 1)
        }
        for feature in features
    ]


def margins(rows: list[dict], model: Vector) -> np.ndarray:
    """Return ``y * (w.x + b)`` for each labelled row. The intercept is stored as feature -1."""
    return np.array(
        [
            (row["sentiment"] / 2 - 1) * dot(row["vector"] | {-1: 1}, model)
            for row in rows
        ]
    )


def accuracy(rows: list[dict], model: Vector) -> float:
    is_negative = np.array([row["sentiment"] == 0 for row in rows])
    z = margins(rows, model)
    return float(np.mean((z > 0) | ((z == 0) & is_negative)))


def naive_bayes_accuracy(train_rows: list[dict], test_rows: list[dict]) -> float:
    classes = [
        [row for row in train_rows if row["sentiment"] == label] for label in (0, 4)
    ]
    totals = [sum_vectors(members) for members in classes]
    denominators = [sum(total.values()) + 0.1 * 2**20 for total in totals]
    model = {-1: math.log(len(classes[1]) / len(classes[0]))}
    for feature in sum_vectors(test_rows):
        negative, positive = (
            (t.get(feature, 0) + 0.1) / denom for t, denom in zip(totals, denominators)
        )
        model[feature] = math.log(positive / negative)
    return accuracy(test_rows, model)


def train_minibatch_model(rows: list[dict], algorithm: str) -> Vector:
    """Train the named linear model with one averaged update per batch."""
    model = {-1: 0.0}
    for step, (_, batch) in enumerate(group_by_batch(rows), 1):
        learning_rate, updates = 10000 / (999 + step), []
        for row, z in zip(batch, margins(batch, model).round(9)):
            step_sizes = {
                "sgd": learning_rate * min(4, 2 * max(0, 1 - z)),
                "perceptron": float(z <= 0),
                "pa": max(0, 1 - z) / (dot(row["vector"], row["vector"]) + 1 / 0.006),
            }
            factor = (row["sentiment"] / 2 - 1) * step_sizes[algorithm] / len(batch)
            updates.append((factor, row["vector"] | {-1: 0.01}))
        intercept = {-1: model.pop(-1)}
        model = linear_combination(
            [
                (1 - 0.0001 * learning_rate * (algorithm == "sgd"), model),
                (1, intercept),
                *updates,
            ]
        )
    return model


def to_dense_matrix(rows: list[dict]) -> tuple[list[int], np.ndarray]:
    features = sorted(sum_vectors(rows))
    values = [[row["vector"].get(feature, 0.0) for feature in features] for row in rows]
    return features, np.array(values).reshape(len(rows), len(features))


def assert_leading_projection(
    rows: list[dict], points: list[tuple[float, float]]
) -> None:
    """Assert that the points are the rows projected onto the top two components of a full SVD."""
    _, matrix = to_dense_matrix(rows)
    singular_values = np.append(np.linalg.svd(matrix, compute_uv=False), [0, 0])
    columns = np.array(points).T
    for column, value in zip(columns, singular_values):
        if value < 1e-7:
            assert np.abs(column).max() < 1e-6
            continue
        assert abs(column @ column - value**2) <= 0.005 * value**2
        assert (
            np.linalg.norm(matrix @ (matrix.T @ column) - value**2 * column)
            <= 0.03 * value**3
        )
    assert abs(columns[0] @ columns[1]) <= 1e-6 * (
        1 + singular_values[0] * singular_values[1]
    )


def count_by_class(rows: list[dict]) -> list[int]:
    counts = Counter(row["sentiment"] for row in rows)
    return [counts[0], counts[4]]
