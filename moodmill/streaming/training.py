"""Streaming jobs that incrementally train and save models from a raw feed.

Each job's output directory is a ``ModelStore``. Every saved version records which rows it was
trained on, so a restart neither skips nor reprocesses any.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from moodmill.domain import BATCH_SECONDS, CLASSIFIERS, KMEANS, NAIVE_BAYES
from moodmill.operators import kmeans, linear, naive_bayes
from moodmill.operators.convergence import ClusterRun, StopRule
from moodmill.operators.staging import StagedVectors, staged_batches
from moodmill.sources.models import Model, ModelSource, ModelStore
from moodmill.streaming.background import background
from moodmill.streaming.intake import LineJob
from moodmill.streaming.progress import Progress

_log = logging.getLogger(__name__)


class ClassifierTraining(LineJob):
    """Trains classifiers incrementally and saves them all after each non-empty batch.

    Training resumes from ``model_dir`` if it has saved models. Otherwise it warm-starts from
    ``start_from``, or starts from scratch. See ``linear.learn_online`` for ``group_rows``.
    """

    classes_only = True

    def __init__(
        self,
        source: DataFrame,
        model_dir: str,
        batch_seconds: int = BATCH_SECONDS,
        *,
        names: Sequence[str] = CLASSIFIERS,
        rules: Mapping[str, linear.UpdateRule] = linear.DEFAULT_RULES,
        start_from: ModelSource | None = None,
        group_rows: int = linear.GROUP_ROWS,
    ) -> None:
        super().__init__(source, model_dir, batch_seconds)
        self.store = ModelStore(self.spark, model_dir)
        self._names = names
        self._rules = rules
        self._group_rows = group_rows
        self._start_from = start_from
        self._models: list[Model] = []
        self._progress = Progress()

    def restore(self) -> None:
        stored = self.store.latest(*self._names)
        warm_start = self._start_from is not None and not stored.saves
        loaded = (
            self._start_from.current(*self._names)
            if warm_start
            else stored.load(*self._names)
        )
        self._models = [loaded.get(name, Model.untrained(name)) for name in self._names]
        self._progress = Progress.restore(stored.progress)
        if warm_start:
            self.store.save(self._models)

    def process_records(self, records: DataFrame, epoch: int) -> None:
        staging = staged_batches(
            records, "sentiment", group_rows=self._group_rows, one_pass=True
        )
        with staging as batches, background(self.spark) as submit:
            for batch_id, batch in batches:
                if self._progress.covers(epoch, batch_id):
                    continue
                self._models = self._learn(batch, int(self._progress.is_new(batch_id)))
                self._progress = self._progress.after(epoch, batch_id)
                submit(self.store.save, self._models, self._progress.notes())
                _log.info(
                    "learned batch %d; %d so far",
                    batch_id,
                    self._models[0].batches_seen,
                )

    def _learn(self, batch: StagedVectors, new_batches: int) -> list[Model]:
        linear_models = [model for model in self._models if model.model != NAIVE_BAYES]
        rules = [self._rules[model.model] for model in linear_models]
        updated, stats = linear.learn_online_with_totals(
            batch, linear_models, rules, new_batches
        )
        return updated + [
            model.advanced(
                stats.totals["rows"],
                new_batches,
                weights=model.weights + stats.by_feature,
            )
            for model in self._models
            if model.model == NAIVE_BAYES
        ]


class NaiveBayesTraining(LineJob):
    """Incrementally trains a naive Bayes model, keeping its weights in a table throughout.

    The sums are order-independent, so all batches of an epoch are merged and saved at once.
    """

    classes_only = True

    def __init__(
        self,
        source: DataFrame,
        model_dir: str,
        batch_seconds: int = BATCH_SECONDS,
        *,
        start_from: ModelSource | None = None,
    ) -> None:
        super().__init__(source, model_dir, batch_seconds)
        self.store = ModelStore(self.spark, model_dir)
        self._start_from = start_from

    def restore(self) -> None:
        if self._start_from is not None and not self.store.latest(NAIVE_BAYES).saves:
            self.store.adopt(self._start_from, NAIVE_BAYES)

    def process_records(self, records: DataFrame, epoch: int) -> None:
        stored = self.store.latest()
        progress = Progress.restore(stored.progress)
        with naive_bayes.addition_of(records) as delta:
            if delta.batch_ids and not progress.covers(epoch, delta.batch_ids[-1]):
                saves, weights = delta.merged(
                    stored, sum(map(progress.is_new, delta.batch_ids))
                )
                self.store.save_table(
                    saves, weights, progress.after(epoch, *delta.batch_ids).notes()
                )


class ClusterTraining(LineJob):
    """Fits two k-means centroids to all records, regardless of label, until convergence.

    Training resumes from ``model_dir`` if any job has saved centroids there. Otherwise it
    warm-starts from ``start_from``, or seeds the centroids from the first batch. After each batch,
    the model is saved with its latest snapshot and drift log. ``run`` returns on convergence, even
    on a live feed.
    """

    def __init__(
        self,
        source: DataFrame,
        model_dir: str,
        snapshot_every: int = StopRule.snapshot_every,
        thresholds: tuple[float, float] = StopRule.thresholds,
        batch_seconds: int = BATCH_SECONDS,
        *,
        start_from: ModelSource | None = None,
    ) -> None:
        super().__init__(source, model_dir, batch_seconds)
        self.store = ModelStore(self.spark, model_dir)
        self._start_from = start_from
        self._rule = StopRule(snapshot_every, thresholds)
        self._run: ClusterRun | None = None
        self._progress = Progress()

    @property
    def converged(self) -> bool:
        return self._run is not None and self._run.converged

    def restore(self) -> None:
        if self._start_from is not None and not self.store.latest(KMEANS).saves:
            self.store.adopt(self._start_from, KMEANS)
        stored = self.store.latest()
        self._run = ClusterRun.restore(stored)
        self._progress = Progress.restore(stored.progress)
        self.finished = self.converged

    def process(self, df: DataFrame, epoch: int) -> None:
        if not self.finished:
            super().process(df, epoch)
            # This flag stops ``run``, so set it only after the last save has completed.
            self.finished = self.converged

    def process_records(self, records: DataFrame, epoch: int) -> None:
        is_seeded = self._run is not None
        staging = staged_batches(
            records, "line_id", "piece", "record_key", one_pass=is_seeded
        )
        with staging as batches, background(self.spark) as submit:
            for batch_id, batch in batches:
                if self._progress.covers(epoch, batch_id):
                    continue
                run = self._run or ClusterRun(
                    kmeans.sample_seeds(batch.rows())[0].model
                )
                is_new = self._progress.is_new(batch_id)
                self._run = run.learn(batch_id, batch, self._rule, is_new=is_new)
                self._progress = self._progress.after(epoch, batch_id)
                submit(self._run.save, self.store, self._progress.notes())
                if self.converged:
                    break
