"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodmill.functions.arrow import create_local_df
from moodmill.sources.storage import ManagedFolder, SharedPath, resolve_output_folder

_METADATA_FILE = "_notes.json"


class VersionedTable:
    """A table stored as atomically committed partitions ``version=0``, ``version=1``, ...

    Each version is written to a hidden staging directory and then renamed, so readers never see
    partial writes and republishing a version after a crash is a no-op. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.

    A table is either an append-only log (read all versions) or a state table (read the latest
    version). For state tables, ``keep`` limits how many versions from the current run are retained.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str | StructType,
        *,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = tuple(partition_by)
        self._keep = keep
        self._published: deque[ManagedFolder] = deque()

    def versions(self) -> list[int]:
        return self.folder.partition_numbers("version")

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        return self._part(version).exists()

    def publish(
        self, version: int, df: DataFrame, metadata: dict[str, Any] | None = None
    ) -> None:
        """Write ``df`` with optional JSON ``metadata``, unless the version already exists."""
        if self.has(version):
            return
        staging_dir = ManagedFolder(self.folder, "_staging")
        writer = df.selectExpr(*self.schema.names).write
        writer.partitionBy(*self._partition_by).parquet(str(staging_dir))
        if metadata is not None:
            (staging_dir / _METADATA_FILE).write_bytes(json.dumps(metadata).encode())
        staging_dir.rename(self._part(version))
        if self._keep is not None:
            self._published.append(staging_dir)
            if len(self._published) > self._keep:
                self._published.popleft().remove()

    def notes(self, version: int) -> dict[str, Any]:
        return json.loads((self._part(version) / _METADATA_FILE).read_bytes())

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        spark = self.folder.spark
        paths = [str(self._part(version)) for version in versions]
        if not paths:
            return create_local_df(spark, [], self.schema.toDDL())
        reader = spark.read.schema(self.schema).option("basePath", str(self.folder))
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def read_all(self) -> DataFrame:
        return self.read(self.versions())

    def read_latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none has been published."""
        return self.read(self.versions()[-1:])

    def _part(self, version: int) -> SharedPath:
        return self.folder / f"version={version}"


def publish_result(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as the next version of the table ``name`` in ``out_dir``, and read it back."""
    spark = df.sparkSession
    table = VersionedTable(
        SharedPath(spark, resolve_output_folder(spark, out_dir)) / name, df.schema
    )
    version = table.next_version()
    table.publish(version, df)
    return table.read([version])
