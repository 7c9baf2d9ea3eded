"""Sparse matrix types used within tasks, for batches of tweet vectors and for model vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from moodmill.domain import FEATURE_COUNT


@dataclass(frozen=True, eq=False)
class FeatureMatrix:
    """A few column vectors over the hash space, with one row per feature present in any of them.

    Size is bounded by the hash space at 8 MiB per vector, regardless of the number of tweets.
    """

    features: np.ndarray
    values: np.ndarray

    @classmethod
    def zeros(cls, width: int) -> FeatureMatrix:
        return cls(np.empty(0, np.int32), np.empty((0, width)))

    @classmethod
    def from_entries(cls, features: np.ndarray, values: np.ndarray) -> FeatureMatrix:
        """Build a matrix from unordered rows, summing rows with the same feature."""
        unique_features, indices = _factorize_features(features)
        return cls(unique_features, _sum_by(indices, values.T, len(unique_features)))

    @classmethod
    def total(cls, matrices: Sequence[FeatureMatrix]) -> FeatureMatrix:
        """Sum one or more matrices of equal width."""
        if len(matrices) == 1:
            return matrices[0]
        return cls.from_entries(
            np.concatenate([matrix.features for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    @classmethod
    def side_by_side(cls, matrices: Sequence[FeatureMatrix]) -> FeatureMatrix:
        """Stack matrices horizontally, aligning rows by feature."""
        if not matrices:
            return cls.zeros(0)
        features, _ = _factorize_features(
            np.concatenate([matrix.features for matrix in matrices])
        )
        return cls(features, np.hstack([matrix.at(features) for matrix in matrices]))

    @property
    def width(self) -> int:
        return self.values.shape[1]

    def __add__(self, other: FeatureMatrix) -> FeatureMatrix:
        return FeatureMatrix.total([self, other])

    def __sub__(self, other: FeatureMatrix) -> FeatureMatrix:
        return self + other * -1.0

    def __mul__(self, factors: float | np.ndarray) -> FeatureMatrix:
        """Scale the vectors by a scalar or by one factor per vector."""
        return FeatureMatrix(self.features, self.values * factors)

    def columns(self, *indices: int) -> FeatureMatrix:
        return FeatureMatrix(self.features, self.values[:, list(indices)])

    def without_zero_rows(self) -> FeatureMatrix:
        nonzero_mask = self.values.any(axis=1)
        return FeatureMatrix(self.features[nonzero_mask], self.values[nonzero_mask])

    @cached_property
    def squared_norms(self) -> np.ndarray:
        return np.square(self.values).sum(axis=0)

    def at(self, features: np.ndarray) -> np.ndarray:
        """Look up the rows for the given features, returning zeros for missing features."""
        if len(self.features) == 0:
            return np.zeros((len(features), self.width))
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        return np.where(
            (self.features[indices] == features)[:, None], self.values[indices], 0.0
        )


@dataclass(frozen=True, eq=False)
class SparseRows:
    """One Arrow batch of tweet vectors in sparse coordinate (COO) format.

    Entry ``i`` has value ``weights[i]`` at row ``rows[i]`` and feature ``features[places[i]]``.
    Entries are ordered by row, and ``features`` is unique and sorted in ascending order.
    """

    count: int
    rows: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    features: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        feature_lists = vectors.field("features")
        features, col_indices = _factorize_features(feature_lists.flatten().to_numpy())
        row_indices = np.repeat(
            np.arange(len(vectors)), feature_lists.value_lengths().to_numpy()
        )
        weights = vectors.field("weights").flatten().to_numpy()
        return cls(len(vectors), row_indices, col_indices, weights, features)

    def only(self, row_mask: np.ndarray) -> SparseRows:
        """Keep only the entries of rows selected by ``row_mask``, preserving the row count."""
        entry_mask = row_mask[self.rows]
        return replace(
            self,
            rows=self.rows[entry_mask],
            places=self.places[entry_mask],
            weights=self.weights[entry_mask],
        )

    def sums(self) -> np.ndarray:
        """Return the sum of weights for each row."""
        return np.bincount(self.rows, self.weights, self.count)

    @cached_property
    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.rows, np.square(self.weights), self.count)

    def dot(self, matrix: FeatureMatrix) -> np.ndarray:
        """Compute the dot product of each row with each vector in ``matrix``."""
        return self._product(
            matrix.at(self.features), self.places, self.rows, self.count
        )

    def weighted_sums(self, row_weights: np.ndarray) -> FeatureMatrix:
        """Compute a weighted sum of the rows for each column of ``row_weights``."""
        sums = self._product(row_weights, self.rows, self.places, len(self.features))
        return FeatureMatrix(self.features, sums)

    def _product(
        self,
        dense: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        """Multiply by ``dense`` column by column, so memory per entry is independent of width."""
        sums = np.empty((num_rows, dense.shape[1]))
        products = np.empty(len(source_indices))
        for col_index, column in enumerate(dense.T):
            np.multiply(column.take(source_indices), self.weights, out=products)
            sums[:, col_index] = np.bincount(target_indices, products, num_rows)
        return sums


def _factorize_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique features in ascending order and the inverse indices, without sorting."""
    is_present = np.zeros(FEATURE_COUNT, bool)
    is_present[features] = True
    unique_features = np.flatnonzero(is_present)
    index_by_feature = np.empty(FEATURE_COUNT, np.int32)
    index_by_feature[unique_features] = np.arange(len(unique_features))
    return unique_features.astype(np.int32), index_by_feature[features].astype(np.intp)


def _sum_by(group_ids: np.ndarray, series: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum each series by group, returning one row per group and one column per series."""
    sums = np.empty((num_groups, len(series)))
    for col_index, values in enumerate(series):
        sums[:, col_index] = np.bincount(group_ids, values, num_groups)
    return sums
