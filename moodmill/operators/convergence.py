"""Convergence detection for mini-batch k-means, based on centroid drift."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.domain import KMEANS
from moodmill.functions.arrow import create_local_df
from moodmill.operators import kmeans
from moodmill.operators.staging import StagedVectors, staged_batches
from moodmill.sources.models import Model, ModelStore, StoredVersion

_log = logging.getLogger(__name__)

SNAPSHOT = "kmeans_snapshot"
DRIFT_SCHEMA = (
    "batch_number BIGINT, batch_id BIGINT, drift_0 DOUBLE, drift_1 DOUBLE, rows_0 BIGINT,"
    " rows_1 BIGINT, converged BOOLEAN"
)


@dataclass(frozen=True)
class StopRule:
    """The snapshot interval in batches, and the drift each centroid must fall below to converge."""

    snapshot_every: int = 1520
    thresholds: tuple[float, float] = kmeans.DRIFT_THRESHOLDS


@dataclass(frozen=True)
class ClusterRun:
    """The state of a training run: its model, latest snapshot and drift history."""

    model: Model
    snapshot: Model | None = None
    batch_number: int = 0
    drifts: tuple[dict[str, Any], ...] = ()

    @classmethod
    def restore(cls, version: StoredVersion) -> ClusterRun | None:
        """Restore the run stored by ``save``, if any. Centroids from other jobs start a new run."""
        models = version.load(KMEANS, SNAPSHOT)
        if KMEANS not in models:
            return None
        if "batch_number" not in version.progress:
            return cls(models[KMEANS])
        batch_number = version.progress["batch_number"]
        drifts = tuple(version.progress["drifts"])
        return cls(models[KMEANS], models.get(SNAPSHOT), batch_number, drifts)

    @property
    def converged(self) -> bool:
        return bool(self.drifts) and self.drifts[-1]["converged"]

    def learn(
        self,
        batch_id: int,
        batch: StagedVectors,
        criteria: StopRule,
        *,
        is_new: bool = True,
    ) -> ClusterRun:
        """Train on one batch.

        Late-arriving tweets for an already counted batch do not advance the snapshot schedule.
        """
        model = kmeans.learn_batch(batch, self.model, int(is_new))
        run = replace(self, model=model, batch_number=self.batch_number + is_new)
        is_snapshot_due = is_new and run.batch_number % criteria.snapshot_every == 0
        return run._with_snapshot(batch_id, criteria) if is_snapshot_due else run

    def save(self, store: ModelStore, progress: dict[str, Any]) -> None:
        """Save the full run state and the caller's ``progress`` as a single version."""
        models = [model for model in (self.model, self.snapshot) if model]
        run_state = {
            name: getattr(self, name)
            for name in ("batch_number", "drifts", "converged")
        }
        store.save(models, progress | run_state)

    def _with_snapshot(self, batch_id: int, criteria: StopRule) -> ClusterRun:
        snapshot = replace(self.model, model=SNAPSHOT)
        if self.snapshot is None:
            return replace(self, snapshot=snapshot)
        drift = kmeans.compute_drift(self.snapshot.weights, snapshot.weights)
        entry = {
            "batch_number": self.batch_number,
            "batch_id": batch_id,
            "drift_0": float(drift[0]),
            "drift_1": float(drift[1]),
            "rows_0": snapshot.rows_0,
            "rows_1": snapshot.rows_1,
            "converged": bool(np.all(drift < criteria.thresholds)),
        }
        _log.info("centre drift: %s", entry)
        return replace(self, snapshot=snapshot, drifts=(*self.drifts, entry))


def train_until_converged(
    tweets: DataFrame, initial_model: Model, criteria: StopRule, store: ModelStore
) -> None:
    """Train batch by batch until convergence or the end of the input, then save the run.

    A stored run resumes after its last batch, unless it has already converged.
    """
    version = store.latest()
    run = ClusterRun.restore(version) or ClusterRun(initial_model)
    batch_id = version.progress.get("batch_id")
    if run.converged:
        return
    pending_df = tweets if batch_id is None else tweets.filter(f"batch_id > {batch_id}")
    with staged_batches(pending_df) as batches:
        for batch_id, batch in batches:
            run = run.learn(batch_id, batch, criteria)
            if run.converged:
                break
    run.save(store, {"batch_id": batch_id})


def read_drift_log(spark: SparkSession, version: StoredVersion) -> DataFrame:
    """Return the drift history of a stored run."""
    return create_local_df(spark, version.progress.get("drifts", []), DRIFT_SCHEMA)


def drift_between_saves(
    saves: DataFrame,
    weights: DataFrame,
    thresholds: tuple[float, float] = kmeans.DRIFT_THRESHOLDS,
) -> DataFrame:
    """Compute each centroid's drift between consecutive k-means saves and flag convergence."""
    previous_id_sql = (
        "lag(save_id) OVER (PARTITION BY model ORDER BY saved_at, save_id)"
    )
    signed_saves = (
        saves.selectExpr(
            "save_id AS later_save_id", f"{previous_id_sql} AS previous_save_id"
        )
        .filter("previous_save_id IS NOT NULL")
        .selectExpr(
            "*", "stack(2, later_save_id, 1, previous_save_id, -1) AS (save_id, sign)"
        )
    )
    drift_exprs = [
        F.expr(f"sqrt(sum(IF(slot = {slot}, gap * gap, 0))) AS drift_{slot}")
        for slot in (0, 1)
    ]
    return (
        signed_saves.join(weights, "save_id", "left")
        .groupBy("later_save_id", "previous_save_id", "slot", "feature")
        .agg(F.expr("sum(sign * weight) AS gap"))
        .groupBy(F.expr("later_save_id AS save_id"), "previous_save_id")
        .agg(*drift_exprs)
        .selectExpr(
            "*",
            f"drift_0 < {thresholds[0]}D AND drift_1 < {thresholds[1]}D AS converged",
        )
    )
