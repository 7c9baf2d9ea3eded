"""Helpers for running streaming jobs one file per trigger and simulating crashes."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.storage import ManagedFolder
from moodmill.sources.tables import SCHEMAS, stream_parquet, table_path
from moodmill.streaming.job import StreamJob
from tests.support.dataset import Dataset


def make_two_epoch_stream(
    spark: SparkSession, dataset: Dataset, table: str, base_dir: Path
) -> DataFrame:
    """Stream a table in two micro-batches. The rows are unordered, so many arrive late."""
    rows = pq.read_table(table_path(dataset.folder, table))
    folder = base_dir / table
    folder.mkdir()
    for index, chunk in enumerate([rows[: len(rows) // 2], rows[len(rows) // 2 :]]):
        path = folder / f"{index}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + index,) * 2)
    return stream_parquet(spark, folder, SCHEMAS[table], files_per_trigger=1)


def crash_and_resume[Job: StreamJob](
    make_job: Callable[[], Job], target_suffix: str
) -> Job:
    """Crash a job just before it publishes the named folder, then restart and run to completion."""
    original_rename = ManagedFolder.rename

    def failing_rename(folder, target):
        if str(target).endswith(target_suffix):
            raise OSError("simulated crash")
        original_rename(folder, target)

    with patch.object(ManagedFolder, "rename", failing_rename):
        with pytest.raises((StreamingQueryException, OSError), match="simulated crash"):
            make_job().run()
    return make_job().run()


def replay_last_epoch[Job: StreamJob](make_job: Callable[[], Job]) -> Job:
    """Crash a job after it processes its second epoch but before Spark commits it, then resume."""

    def crash(epoch):
        if epoch == 1:
            raise OSError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        make_job().run(after_epoch=crash)
    return make_job().run()
