"""Stream scoring that hot-reloads models updated or first saved while the stream is running."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.arrow import releasing_broadcasts
from moodmill.operators.batches import count_rows_per_batch
from moodmill.sources.models import Model, ModelSource
from moodmill.sources.storage import SharedPath, materialize, scratch_folder
from moodmill.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

# Scan size multipliers while the models are unchanged: fast initially, slow after the first change.
_FAST_GROWTH_FACTOR = 128
_SLOW_GROWTH_FACTOR = 2

# DataFrames paired with the models that still need to score them.
ScoringTasks = list[tuple[DataFrame, dict[str, Model]]]
# Scores a DataFrame with the given models. The result must preserve ``batch_id``.
ScoreFn = Callable[[DataFrame, dict[str, Model]], DataFrame]
# Builds the rows to log from all results, their batch ids, the next version and a scratch dir.
FinalizeFn = Callable[[DataFrame, set[int], int, SharedPath], DataFrame]


def score_by_batch(
    df: DataFrame,
    batch_ids: Sequence[int],
    models: dict[str, Model],
    reload: Callable[[], dict[str, Model]],
    score: ScoreFn,
    scratch: SharedPath,
) -> DataFrame:
    """Score batches in ascending order, each with the latest model versions at that point.

    ``models`` holds the current versions. While they are unchanged, each scan covers more batches
    than the last. Models are reloaded after each scan; if they changed, only the scan's first batch
    is kept, and the next batch is scored on its own with the new versions. ``df`` should be stored
    sorted by batch.
    """
    if len(batch_ids) < 2:
        return score(df, models)
    results = []
    offset = 0
    scan_size = 1
    growth_factor = _FAST_GROWTH_FACTOR
    while scan_ids := batch_ids[offset : offset + scan_size]:
        with releasing_broadcasts():
            scan_df = df.filter(F.col("batch_id").between(scan_ids[0], scan_ids[-1]))
            scored_df = materialize(score(scan_df, models), scratch)
        previous_models, models = models, reload()
        if models == previous_models:
            scan_size *= growth_factor
        else:
            scan_ids = scan_ids[:1]
            scan_size = 1
            growth_factor = _SLOW_GROWTH_FACTOR
        results.append(scored_df.filter(F.col("batch_id") <= scan_ids[-1]))
        offset += len(scan_ids)
    return reduce(DataFrame.unionByName, results)


class ScoreLog:
    """Scores every row with every named model and logs the results exactly once.

    While a model has no saved version, rows are also buffered in ``waiting``. The first ``add``
    that finds the model backfills their scores. Each version of ``results`` records the last epoch
    it covers and the models still pending, so a crash at any point causes no loss or duplicates.
    """

    def __init__(
        self,
        results: VersionedTable,
        waiting: VersionedTable,
        source: ModelSource,
        names: Sequence[str],
        score: ScoreFn,
        finalize: FinalizeFn = lambda df, *_: df,
    ) -> None:
        self._results = results
        self._waiting = waiting
        self._source = source
        self._names = names
        self._score = score
        self._finish = finalize

    def add(self, df: DataFrame, epoch: int) -> None:
        """Score an epoch's rows, unless the epoch has already been processed."""
        last_epoch, pending = self._position()
        if epoch <= last_epoch:
            return
        models = self._source.current(*self._names)
        if missing := set(self._names) - models.keys():
            _log.warning(
                "epoch %d waits for a first save of %s", epoch, sorted(missing)
            )
            self._waiting.publish(epoch, df)
        self._publish(
            [(df, models)] if models else [], models, epoch, last_epoch, pending
        )

    def catch_up(self) -> None:
        """Backfill scores for buffered rows using any newly available models."""
        last_epoch, pending = self._position()
        if last_epoch >= 0 and pending:
            models = self._source.current(*self._names)
            if pending & models.keys():
                self._publish([], models, last_epoch, last_epoch, pending)

    def versions_after(self, state_table: VersionedTable) -> range:
        """Return the log versions not yet applied to a derived table with matching versioning."""
        return range(state_table.next_version(), self._results.next_version())

    def _position(self) -> tuple[int, set[str]]:
        version = self._results.latest_version()
        if version is None:
            return -1, set(self._names)
        metadata = self._results.notes(version)
        return metadata["epoch"], set(metadata["awaited"])

    def _publish(
        self,
        tasks: ScoringTasks,
        models: dict[str, Model],
        epoch: int,
        last_epoch: int,
        pending: set[str],
    ) -> None:
        if missing := set(self._names) - pending - models.keys():
            raise LookupError(f"the saves of {sorted(missing)} have disappeared")
        new_models = {name: model for name, model in models.items() if name in pending}
        if new_models and last_epoch >= 0:
            tasks = [(self._waiting.read(range(last_epoch + 1)), new_models), *tasks]
        version = self._results.next_version()
        with scratch_folder(self._results.folder.spark) as scratch:
            results = (
                self._results_of(tasks, version, scratch)
                if tasks
                else self._results.read([])
            )
            metadata = {"epoch": epoch, "awaited": sorted(pending - models.keys())}
            self._results.publish(version, results, metadata)

    def _results_of(
        self, tasks: ScoringTasks, version: int, scratch: SharedPath
    ) -> DataFrame:
        scored_dfs, all_ids = [], set()
        for df, models in tasks:
            batch_ids = list(count_rows_per_batch(df))
            reload = partial(self._current, list(models))
            scored_dfs.append(
                score_by_batch(df, batch_ids, models, reload, self._score, scratch)
            )
            all_ids.update(batch_ids)
        return self._finish(
            reduce(DataFrame.unionByName, scored_dfs), all_ids, version, scratch
        )

    def _current(self, names: list[str]) -> dict[str, Model]:
        models = self._source.current(*self._names)
        return {name: models[name] for name in names}
