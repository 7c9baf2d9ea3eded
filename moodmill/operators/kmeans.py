"""K-means (k=2) over hashed vectors: initialization, assignment and three training strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.domain import KMEANS, MIN_POSITIVE_SCORE
from moodmill.functions.arrow import score_vectors
from moodmill.functions.sparse import FeatureMatrix, SparseRows
from moodmill.operators.features import with_vectors
from moodmill.operators.staging import Block, StagedVectors, Sums, staged_batches
from moodmill.sources.models import Model, ModelSource

# The fit has converged once centres 0 and 1 each move less than their respective threshold.
DRIFT_THRESHOLDS = (0.0005, 0.0009)
MAX_ITERATIONS = 100

# Upper bound on the squared distance between equal unit vectors due to floating-point error.
_SAME_POINT_TOLERANCE = 1e-12
# Upper bound on the relative rounding residue after all tweets with a feature leave a cluster.
_ROUNDOFF_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Seed:
    """Two tweets chosen as initial centres, and the squared distance between them."""

    tweets: tuple[Row, Row]
    dist2: float

    @property
    def model(self) -> Model:
        """The initial model, with these two centres and cluster sizes of 0."""
        return Model(KMEANS, weights=_as_centres(self.tweets))


def assign_clusters(tweets: DataFrame, centres: FeatureMatrix) -> DataFrame:
    """Add the nearest ``cluster`` and its squared distance ``dist2``. Ties go to cluster 0."""
    return assign_by_split(tweets, centres, centres)


def assign_to_current(tweets: DataFrame, model_source: ModelSource) -> DataFrame:
    """Assign clusters using the source's current centres, or return no rows if it has none."""
    model = model_source.current(KMEANS).get(KMEANS)
    if model is None:
        return assign_clusters(tweets.limit(0), FeatureMatrix.zeros(2))
    return assign_clusters(tweets, model.weights)


def assign_by_split(
    tweets: DataFrame, split: FeatureMatrix, centres: FeatureMatrix
) -> DataFrame:
    """Assign ``cluster`` by the nearest centre in ``split``; compute ``dist2`` from ``centres``."""
    return (
        with_vectors(tweets)
        .withColumn(
            "nearest",
            score_vectors(
                _find_nearest_centres, (_DecisionBoundaries.between([split]), centres)
            ),
        )
        .selectExpr(
            "* EXCEPT (nearest)", "int(nearest[0]) AS cluster", "nearest[1] AS dist2"
        )
    )


def compute_drift(old_centres: FeatureMatrix, new_centres: FeatureMatrix) -> np.ndarray:
    """Return the Euclidean distance that each centre moved."""
    return np.sqrt((new_centres - old_centres).squared_norms)


def sample_seeds(vectors: DataFrame, count: int = 1, seed: int = 0) -> list[Seed]:
    """Sample ``count`` independent k-means++ initializations (Arthur and Vassilvitskii 2007).

    Takes two scans. Sampling uses row hashes, so it is deterministic regardless of storage order
    and retries. If all vectors are equal, both centres are the same tweet. Returns an empty list
    for empty input.
    """
    first_centres = _sample_weighted(
        vectors.selectExpr("*", f"array_repeat(1D, {count}) AS odds"), count, 2 * seed
    )
    if first_centres[0] is None:
        return []
    distances = score_vectors(_squared_distances, _as_centres(first_centres))
    second_centres = _sample_weighted(
        vectors.withColumn("odds", distances), count, 2 * seed + 1
    )
    return [
        (
            Seed((first, first), 0.0)
            if second is None
            else Seed((first, second), second.odds[index])
        )
        for index, (first, second) in enumerate(zip(first_centres, second_centres))
    ]


def learn_batch(batch: StagedVectors, model: Model, new_batches: int = 1) -> Model:
    """Assign the whole batch, then update each centre to the running mean of all its tweets.

    This is the mini-batch update of Sculley (2010). A centre with no new tweets is unchanged.
    """
    sums = batch.sum_blocks(
        _cluster_sums, _DecisionBoundaries.between([model.weights]), 2
    )
    return _update_centres(model, sums, new_batches)


def learn_batches(tweets: DataFrame, model: Model) -> Model:
    """Apply ``learn_batch`` to each batch of tweets in ascending order."""
    with staged_batches(tweets, one_pass=True) as batches:
        for _, batch in batches:
            model = learn_batch(batch, model)
    return model


def refit(
    vectors: StagedVectors,
    model: Model,
    thresholds: Sequence[float] = DRIFT_THRESHOLDS,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Model, int]:
    """Iterate from the model's centres until convergence; return the model and iteration count.

    Each iteration assigns every tweet, but aggregates only those that change cluster. Each cluster
    tracks a tweet count alongside each feature sum, to detect when the sum returns to exactly 0.
    """
    cluster_stats = FeatureMatrix.zeros(4)
    previous_splits = []
    for iteration in range(1, max_iterations + 1):
        centres = model.weights
        boundaries = _DecisionBoundaries.between([centres, *previous_splits])
        deltas = vectors.sum_blocks(
            _cluster_deltas, boundaries, cluster_stats.width, sparse=True
        )
        cluster_stats = cluster_stats + deltas.by_feature
        previous_splits = [centres]
        sums, doc_freqs = np.hsplit(cluster_stats.values, 2)
        cluster_sums = Sums(
            FeatureMatrix(cluster_stats.features, np.where(doc_freqs, sums, 0.0)),
            deltas.totals,
        )
        model = _update_centres(
            replace(model, rows_0=0, rows_1=0), cluster_sums, new_batches=0
        )
        if np.all(compute_drift(centres, model.weights) < thresholds):
            break
    return model, iteration


@dataclass(frozen=True)
class KMeansFit:
    """Two clusters assigned by the centres in ``split``; ``model`` holds their means and sizes."""

    split: FeatureMatrix
    model: Model

    @property
    def explained(self) -> float:
        """The tweets' total squared norm minus the within-cluster sum of squares."""
        return float(
            self.model.weights.squared_norms @ [self.model.rows_0, self.model.rows_1]
        )


def fit_with_restarts(
    vectors: StagedVectors, starts: int = 10, seed: int = 0, tolerance: float = 0.01
) -> KMeansFit:
    """Run k-means from several random initializations and return the fit with the lowest inertia.

    All active runs share each pass. A run has converged when its means would reassign at most a
    ``tolerance`` fraction of the tweets. Every pass that reassigns a tweet reduces inertia, so
    every run converges. After the first pass, only reassigned tweets are aggregated, so
    progressively less data is fetched.
    """
    centres = [
        init.model.weights for init in sample_seeds(vectors.rows(), starts, seed)
    ]
    if not centres:
        return KMeansFit(FeatureMatrix.zeros(2), Model.untrained(KMEANS))
    active = _initialize_fits(vectors, centres)
    converged: list[KMeansFit] = []
    while active:
        updated, reassignment_rates = _run_lloyd_iteration(vectors, active)
        converged += [
            fit for fit, rate in zip(active, reassignment_rates) if rate <= tolerance
        ]
        active = [
            fit for fit, rate in zip(updated, reassignment_rates) if rate > tolerance
        ]
    return max(converged, key=lambda fit: fit.explained)


@dataclass(frozen=True)
class _DecisionBoundaries:
    """Hyperplanes bisecting pairs of centres. Assigning a tweet takes one dot product per pair."""

    normals: FeatureMatrix
    offsets: np.ndarray

    @classmethod
    def between(cls, pairs: Sequence[FeatureMatrix]) -> _DecisionBoundaries:
        normals = [
            FeatureMatrix(pair.features, 2 * np.diff(pair.values)) for pair in pairs
        ]
        offsets = [pair.squared_norms[0] - pair.squared_norms[1] for pair in pairs]
        return cls(FeatureMatrix.side_by_side(normals), np.array(offsets))

    def clusters(self, rows: SparseRows) -> np.ndarray:
        """Return each row's cluster (0 or 1) for each pair of centres."""
        return (rows.dot(self.normals) + self.offsets >= MIN_POSITIVE_SCORE).astype(int)


def _squared_distances(rows: SparseRows, centres: FeatureMatrix) -> np.ndarray:
    dist2 = rows.squared_norms[:, None] - 2 * rows.dot(centres) + centres.squared_norms
    return np.maximum(dist2, 0)


def _find_nearest_centres(
    rows: SparseRows, model: tuple[_DecisionBoundaries, FeatureMatrix]
) -> np.ndarray:
    boundary, centres = model
    clusters = boundary.clusters(rows)
    return np.hstack(
        [clusters, np.take_along_axis(_squared_distances(rows, centres), clusters, 1)]
    )


def _cluster_sums(block: Block, boundary: _DecisionBoundaries) -> Sums:
    membership = (boundary.clusters(block.vectors) == [0, 1]).astype(float)
    return Sums(
        block.vectors.weighted_sums(membership), {"rows": membership.sum(axis=0)}
    )


def _cluster_deltas(block: Block, boundaries: _DecisionBoundaries) -> Sums:
    """Compute each cluster's feature sum and count deltas from the previous boundary, if any."""
    new, *old = (
        np.eye(2)[clusters] for clusters in boundaries.clusters(block.vectors).T
    )
    membership_deltas = new - sum(old)
    reassigned = block.vectors.only(membership_deltas.any(axis=1))
    indicators = replace(reassigned, weights=np.ones(len(reassigned.weights)))
    deltas = np.hstack(
        [
            rows.weighted_sums(membership_deltas).values
            for rows in (reassigned, indicators)
        ]
    )
    by_feature = FeatureMatrix(reassigned.features, deltas).without_zero_rows()
    return Sums(by_feature, {"rows": new.sum(axis=0)})


def _update_centres(model: Model, sums: Sums, new_batches: int) -> Model:
    """Return the model with the per-cluster ``sums`` merged into each centre's running mean."""
    prior_counts = np.array([model.rows_0, model.rows_1])
    added_counts = sums.totals.get("rows", np.zeros(2))
    counts = np.maximum(prior_counts + added_counts, 1)
    prior_fractions = np.where(added_counts > 0, prior_counts / counts, 1.0)
    centres = model.weights * prior_fractions + sums.by_feature * (1 / counts)
    return model.advanced(added_counts, new_batches, weights=centres)


def _second_cluster_sums(block: Block, boundaries: _DecisionBoundaries) -> Sums:
    """Sum cluster 1 for each boundary, then all tweets. Cluster 0 is derived by subtraction."""
    membership = np.column_stack(
        [boundaries.clusters(block.vectors), np.ones(block.vectors.count)]
    )
    return Sums(
        block.vectors.weighted_sums(membership), {"rows": membership.sum(axis=0)}
    )


def _second_cluster_deltas(block: Block, boundaries: _DecisionBoundaries) -> Sums:
    """Compute the net change in cluster 1's sums between each old and new boundary."""
    new, old = np.hsplit(boundaries.clusters(block.vectors), 2)
    totals = {"rows": (new - old).sum(axis=0), "moved": (new != old).sum(axis=0)}
    reassigned = block.vectors.only((new != old).any(axis=1))
    return Sums(reassigned.weighted_sums(new - old).without_zero_rows(), totals)


def _initialize_fits(
    vectors: StagedVectors, splits: Sequence[FeatureMatrix]
) -> list[KMeansFit]:
    """Compute the initial fit for each pair of centres in ``splits``."""
    boundaries = _DecisionBoundaries.between(splits)
    sums = vectors.sum_blocks(
        _second_cluster_sums, boundaries, len(splits) + 1, sparse=True
    )
    counts = sums.totals["rows"]
    values = sums.by_feature.values
    fits = []
    for index, split in enumerate(splits):
        sizes = np.array([counts[-1] - counts[index], counts[index]])
        totals = np.column_stack([values[:, -1] - values[:, index], values[:, index]])
        fits.append(
            _build_fit(split, FeatureMatrix(sums.by_feature.features, totals), sizes)
        )
    return fits


def _run_lloyd_iteration(
    vectors: StagedVectors, fits: Sequence[KMeansFit]
) -> tuple[list[KMeansFit], list[float]]:
    """Run one Lloyd iteration per fit; return the new fits and fractions of tweets reassigned."""
    splits = [fit.model.weights for fit in fits] + [fit.split for fit in fits]
    boundaries = _DecisionBoundaries.between(splits)
    deltas = vectors.sum_blocks(
        _second_cluster_deltas, boundaries, len(fits), sparse=True
    )
    updated = []
    reassignment_rates = []
    signs = np.array([-1, 1])
    for index, fit in enumerate(fits):
        means = fit.model.weights
        sizes = np.array([fit.model.rows_0, fit.model.rows_1])
        totals = means * sizes + deltas.by_feature.columns(index) * signs
        updated.append(
            _build_fit(means, totals, sizes + deltas.totals["rows"][index] * signs)
        )
        reassignment_rates.append(deltas.totals["moved"][index] / sizes.sum())
    return updated, reassignment_rates


def _build_fit(
    split: FeatureMatrix, totals: FeatureMatrix, sizes: np.ndarray
) -> KMeansFit:
    exceeds_roundoff = totals.values > _ROUNDOFF_TOLERANCE * totals.values.sum(
        axis=1, keepdims=True
    )
    means = np.where(
        exceeds_roundoff & (sizes > 0), totals.values / np.maximum(sizes, 1), 0.0
    )
    weights = FeatureMatrix(totals.features, means)
    return KMeansFit(split, Model.untrained(KMEANS).advanced(sizes, weights=weights))


def _sample_weighted(candidates: DataFrame, count: int, salt: int) -> list[Row | None]:
    """Sample one row per index, with probability proportional to its ``odds`` at that index.

    Selects the row with the smallest exponentially distributed key, so each task shuffles only its
    local minima.
    """
    hash_columns = ", ".join(name for name in candidates.columns if name != "odds")
    sample_exprs = []
    for index in range(count):
        uniform = (
            f"(shiftrightunsigned(xxhash64(ticket, {index}), 12) + 0.5D) / {1 << 52}"
        )
        sort_key = f"IF(odds[{index}] > {_SAME_POINT_TOLERANCE}, -ln({uniform}) / odds[{index}], NULL)"
        sample_exprs.append(F.expr(f"min_by(candidate, {sort_key})"))
    hashed_candidates = candidates.selectExpr(
        "struct(*) AS candidate", "odds", f"xxhash64({salt}, {hash_columns}) AS ticket"
    )
    return list(hashed_candidates.agg(*sample_exprs).first())


def _as_centres(tweets: Sequence[Row]) -> FeatureMatrix:
    return FeatureMatrix.side_by_side(
        [
            FeatureMatrix(
                np.array(features, np.int32), np.array(weights, float)[:, None]
            )
            for features, weights in (tweet.vector for tweet in tweets)
        ]
    )
