"""Model persistence: the read-only model tables and the versioned model store.

A model is one or two sparse vectors over the hashed feature space, indexed by *slot*: the class
totals for naive Bayes, the two centroids for k-means, or a linear model's coefficients in slot 0.
It never exceeds 2 x 2^20 weights, so it is safe to collect and broadcast at any training set size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, fields, replace
from datetime import UTC, datetime
from functools import lru_cache
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.domain import FEATURE_COUNT, LINEAR_MODELS
from moodmill.functions.arrow import create_local_df, create_lookup_df
from moodmill.functions.sparse import FeatureMatrix
from moodmill.sources.storage import SharedPath
from moodmill.sources.tables import read_table
from moodmill.sources.versioned import VersionedTable

SAVE_SCHEMA = (
    "model STRING, save_id BIGINT, batches_seen BIGINT, rows_0 BIGINT, rows_1 BIGINT,"
    " intercept DOUBLE"
)
WEIGHT_SCHEMA = "model STRING, slot INT, feature INT, weight DOUBLE"


@dataclass(frozen=True)
class SaveMetadata:
    """Metadata for a saved model, excluding its weights."""

    model: str
    save_id: int | None = None
    batches_seen: int = 0
    rows_0: int = 0
    rows_1: int = 0
    intercept: float = 0.0

    def header(self) -> dict[str, Any]:
        return {field.name: getattr(self, field.name) for field in fields(SaveMetadata)}

    def advanced(
        self, row_counts: Sequence[float], new_batches: int = 1, **changes: Any
    ) -> Self:
        """Return an unsaved copy with the batch count and per-slot row counts incremented."""
        return replace(
            self,
            save_id=None,
            batches_seen=self.batches_seen + new_batches,
            rows_0=self.rows_0 + round(row_counts[0]),
            rows_1=self.rows_1 + round(row_counts[1]),
            **changes,
        )


@dataclass(frozen=True, kw_only=True)
class Model(SaveMetadata):
    """Save metadata plus a weight matrix with one column per slot."""

    weights: FeatureMatrix

    @classmethod
    def untrained(cls, name: str) -> Model:
        return cls(name, weights=FeatureMatrix.zeros(_slot_count(name)))


class ModelSource(Protocol):
    """Interface for loading models for scoring."""

    def current(self, *names: str) -> dict[str, Model]:
        """Load the latest complete save of each named model, skipping models without one.

        Results are cached, so weights are not reloaded while the saves are unchanged.
        """

    def latest(self, *names: str) -> StoredVersion:
        """Return the latest saves and a weights DataFrame for the named models (default: all)."""


class ModelTables:
    """Read-only access to the ``model_saves`` and ``model_weights`` tables from previous runs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._load_current = lru_cache(maxsize=1)(self.load)

    def complete_saves(self, *names: str) -> DataFrame:
        """Return the saves marked complete for the named models (default: all)."""
        saves_df = read_table(self._spark, self._data_dir, "model_saves").filter(
            "complete"
        )
        return saves_df.filter(F.col("model").isin(*names)) if names else saves_df

    def weights(self, save_ids: Iterable[int] | None = None) -> DataFrame:
        df = read_table(self._spark, self._data_dir, "model_weights")
        return (
            df if save_ids is None else df.filter(F.col("save_id").isin(list(save_ids)))
        )

    def current_saves(self, *names: str) -> list[SaveMetadata]:
        """Return each model's latest complete save, breaking ties by highest ``save_id``."""
        latest_save = F.expr("max_by(struct(*), struct(saved_at, save_id)) AS newest")
        return collect_saves(
            self.complete_saves(*names)
            .groupBy("model")
            .agg(latest_save)
            .select("newest.*")
        )

    def load(self, saves: Sequence[SaveMetadata]) -> list[Model]:
        """Collect the weights for a small number of saves to the driver."""
        return _load(saves, self.weights(save.save_id for save in saves), "save_id")

    def current(self, *names: str) -> dict[str, Model]:
        models = self._load_current(tuple(self.current_saves(*names)))
        return {model.model: model for model in models}

    def latest(self, *names: str) -> StoredVersion:
        saves = self.current_saves(*names)
        weights_df = (
            self.weights(save.save_id for save in saves)
            .join(saves_to_df(self._spark, saves), "save_id")
            .selectExpr("model", "slot", "feature", "weight")
        )
        return StoredVersion({save.model: save for save in saves}, weights_df, {})


class ModelStore:
    """A versioned model store that supports a single writer and concurrent readers.

    Each version is committed atomically and contains the latest save of every model. It also
    records the last trainer's progress, so a restart resumes from a point consistent with the models.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        keep: int = 100,
        folder_per_model: bool = False,
    ) -> None:
        self._spark = spark
        self.table = VersionedTable(
            SharedPath(spark, folder),
            WEIGHT_SCHEMA,
            partition_by=["model"] if folder_per_model else [],
            keep=keep,
        )
        self._load_version = lru_cache(maxsize=2)(
            lambda version, names: self._read(version, names).load(*names)
        )
        self._remembers = False
        self._own_saves: dict[int, dict[str, Model]] = {}

    def remember_saves(self) -> Self:
        """Enable write-through caching, so ``current`` reuses the weights passed to ``save``.

        Without it, a scorer running alongside a trainer reloads all weights after every batch. The
        latest version number still comes from storage, as do versions from other writers.
        """
        self._remembers = True
        return self

    def latest(self, *names: str) -> StoredVersion:
        """Return the latest version, optionally filtered by model name; empty if none exists."""
        return self._read(self.table.latest_version(), names)

    def current(self, *names: str) -> dict[str, Model]:
        version = self.table.latest_version()
        cached_models = self._own_saves.get(version, {})
        if cached_models and cached_models.keys() >= set(names):
            return {name: cached_models[name] for name in names}
        return dict(self._load_version(version, names))

    def save(
        self, models: Iterable[Model], progress: dict[str, Any] | None = None
    ) -> None:
        """Upsert models by name into a new version. Does nothing if ``models`` is empty."""
        if models := list(models):
            with self._remembering(models) if self._remembers else nullcontext():
                self.save_table(models, _weights_to_df(self._spark, models), progress)

    def save_table(
        self,
        saves: Iterable[SaveMetadata],
        weights: DataFrame,
        progress: dict[str, Any] | None = None,
    ) -> None:
        """Like ``save``, but take weights as a ``(model, slot, feature, weight)`` DataFrame.

        Other models are carried over into the new version. Stored progress is also preserved,
        unless new progress is given or one of the models it describes is replaced.
        """
        version = self.table.next_version()
        headers = [
            save.header() | ({"save_id": version} if save.save_id is None else {})
            for save in saves
        ]
        if not headers:
            return
        names = {header["model"] for header in headers}
        metadata = {"progress": progress or {}, "progress_of": sorted(names)}
        if version:
            previous = self.table.notes(version - 1)
            if progress is None and names.isdisjoint(
                previous.get("progress_of", names)
            ):
                metadata = previous
            if others := [
                header for header in previous["saves"] if header["model"] not in names
            ]:
                unchanged = self._read(
                    version - 1, [header["model"] for header in others]
                )
                headers, weights = headers + others, weights.unionByName(
                    unchanged.weights
                )
        saved_at = datetime.now(UTC).isoformat()
        self.table.publish(
            version, weights, metadata | {"saved_at": saved_at, "saves": headers}
        )

    def adopt(self, source: ModelSource, *names: str) -> None:
        """Import the latest saves of the named models (default: all) from ``source``."""
        snapshot = source.latest(*names)
        self.save_table(snapshot.saves.values(), snapshot.weights)

    @contextmanager
    def _remembering(self, models: Sequence[Model]) -> Iterator[None]:
        """Cache the next version's models before the commit, rolling back if the write fails."""
        version = self.table.next_version()
        previous_cache = self._own_saves
        saved_models = {
            model.model: (
                replace(model, save_id=version) if model.save_id is None else model
            )
            for model in models
        }
        self._own_saves = {
            version - 1: previous_cache.get(version - 1, {}),
            version: saved_models,
        }
        try:
            yield
        except BaseException:
            self._own_saves = previous_cache
            raise

    def _read(self, version: int | None, names: Sequence[str]) -> StoredVersion:
        if version is None:
            return StoredVersion.empty(self._spark)
        metadata = self.table.notes(version)
        saves = {
            header["model"]: SaveMetadata(**header) for header in metadata["saves"]
        }
        # An empty model name is read back as null when used as a partition value.
        weights_df = self.table.read([version]).fillna("", "model")
        if names:
            saves = {name: saves[name] for name in names if name in saves}
            weights_df = weights_df.filter(F.col("model").isin(*names))
        return StoredVersion(saves, weights_df, metadata["progress"])


@dataclass(frozen=True)
class StoredVersion:
    """One save per model, their ``(model, slot, feature, weight)`` rows, and training progress."""

    saves: dict[str, SaveMetadata]
    weights: DataFrame
    progress: dict[str, Any]

    @classmethod
    def empty(cls, spark: SparkSession) -> StoredVersion:
        return cls({}, create_local_df(spark, [], WEIGHT_SCHEMA), {})

    def save_of(self, name: str) -> SaveMetadata:
        """Return the named model's save metadata, defaulting to that of an untrained model."""
        return self.saves.get(name, SaveMetadata(name))

    def load(self, *names: str) -> dict[str, Model]:
        """Load the named models, skipping any that are missing from this version."""
        saves = [self.saves[name] for name in names if name in self.saves]
        weights_df = self.weights.filter(F.col("model").isin(*names))
        return {model.model: model for model in _load(saves, weights_df, "model")}

    def with_headers(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` with the save metadata on ``model``."""
        headers = [save.header() for save in self.saves.values()]
        return rows.join(
            create_lookup_df(rows.sparkSession, headers, SAVE_SCHEMA), "model"
        )

    def headers(self) -> DataFrame:
        """Return the save metadata as a DataFrame with one row per model."""
        return saves_to_df(self.weights.sparkSession, self.saves.values())


def resolve_model_source(
    spark: SparkSession, data_dir: str, models: ModelSource | None
) -> ModelSource:
    """Return ``models`` if given, otherwise the model tables in ``data_dir``."""
    return ModelTables(spark, data_dir) if models is None else models


def saves_to_df(spark: SparkSession, saves: Iterable[SaveMetadata]) -> DataFrame:
    return create_local_df(spark, [save.header() for save in saves], SAVE_SCHEMA)


def collect_saves(saves: DataFrame) -> list[SaveMetadata]:
    rows = saves.selectExpr(*(field.name for field in fields(SaveMetadata))).collect()
    return [SaveMetadata(*row) for row in sorted(rows)]


def _slot_count(name: str) -> int:
    return 1 if name in LINEAR_MODELS else 2


def _load(saves: Sequence[SaveMetadata], weights: DataFrame, key: str) -> list[Model]:
    if not saves:
        return []
    valid_df = weights.filter(
        f"slot IN (0, 1) AND feature BETWEEN 0 AND {FEATURE_COUNT - 1}"
    )
    entries = valid_df.toArrow()
    return [
        Model(
            **save.header(),
            weights=build_slot_matrix(
                entries.filter(pc.field(key) == getattr(save, key)),
                _slot_count(save.model),
            ),
        )
        for save in saves
    ]


def build_slot_matrix(entries: pa.Table, slot_count: int) -> FeatureMatrix:
    """Pivot ``(slot, feature, weight)`` rows into a matrix with one column per slot."""
    entries = entries.filter(pc.field("slot") < slot_count)
    slot_mask = entries["slot"].to_numpy()[:, None] == np.arange(slot_count)
    values = slot_mask * entries["weight"].to_numpy()[:, None]
    return FeatureMatrix.from_entries(entries["feature"].to_numpy(), values)


def _weights_to_df(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Convert model weights to rows. Linear models keep zeros to track which features were seen."""
    slot_rows = []
    for model in models:
        for slot, values in enumerate(model.weights.values.T):
            mask = (values != 0) | (model.weights.width == 1)
            vector = {"feature": model.weights.features[mask], "weight": values[mask]}
            slot_rows.append({"model": model.model, "slot": slot, **vector})
    schema = "model STRING, slot INT, feature ARRAY<INT>, weight ARRAY<DOUBLE>"
    return create_local_df(spark, slot_rows, schema, rows_per_task=1).selectExpr(
        "model", "slot", "inline(arrays_zip(feature, weight))"
    )
