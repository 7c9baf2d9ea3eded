"""Base class for streaming jobs.

Spark delivers input in numbered *epochs* (micro-batches) and replays the last epoch after a crash.
An epoch is not a *batch*: batches are defined by arrival time, so one epoch may contain many
batches, and late rows update earlier ones. Jobs publish each epoch's output with the epoch ID as
the table version, which makes replays idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodmill.domain import BATCH_SECONDS
from moodmill.functions.arrow import releasing_broadcasts
from moodmill.session import ship_package
from moodmill.sources.storage import SharedPath
from moodmill.sources.versioned import VersionedTable

POLL_SECONDS = 0.2
_STATE_VERSIONS_TO_RETAIN = 100

EpochHook = Callable[[int], None] | None


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all of its tables in one directory.

    Rerunning the job with the same directory resumes from the checkpoint.
    """

    def __init__(
        self, source: DataFrame, folder: str, batch_seconds: int = BATCH_SECONDS
    ) -> None:
        self.source = source
        self.spark = source.sparkSession
        self.folder = SharedPath(self.spark, folder)
        self.checkpoint = self.folder / "_checkpoint"
        self.batch_seconds = batch_seconds
        self.finished = False
        self._may_stop = False

    def restore(self) -> None:
        """Restore the in-memory state kept between epochs. Called before every start."""

    @abstractmethod
    def process(self, df: DataFrame, epoch: int) -> None:
        """Process one epoch; set ``finished`` to end the job. Must be idempotent."""

    def catch_up(self) -> None:
        """Complete pending work that needs no new input. Called after ``run`` drains the source."""

    def start(
        self, *, live: bool = False, after_epoch: EpochHook = None
    ) -> StreamingQuery:
        """Start without blocking: trigger every batch interval if ``live``, else drain the source.

        ``after_epoch`` is called after each epoch, once the job's tables are up to date.
        """
        self.restore()
        return self._launch(live, after_epoch)

    def run(self, *, live: bool = False, after_epoch: EpochHook = None) -> Self:
        """Start the query and block until the input is drained, the job finishes or it fails."""
        self.restore()
        if not self.finished:
            query = self._launch(live, after_epoch)
            try:
                while not query.awaitTermination(POLL_SECONDS) and not self._may_stop:
                    pass
            finally:
                query.stop()
            with releasing_broadcasts():
                self.catch_up()
        return self

    def log_table(
        self, name: str, schema: str | StructType, *partition_by: str
    ) -> VersionedTable:
        """Return an append-only table to which each epoch adds rows."""
        return VersionedTable(self.folder / name, schema, partition_by=partition_by)

    def state_table(self, name: str, schema: str | StructType) -> VersionedTable:
        """Return a state table to which each epoch writes a full snapshot."""
        return VersionedTable(
            self.folder / name, schema, keep=_STATE_VERSIONS_TO_RETAIN
        )

    def _launch(self, live: bool, after_epoch: EpochHook) -> StreamingQuery:
        def process_epoch(df: DataFrame, epoch: int) -> None:
            with releasing_broadcasts():
                self.process(df, epoch)
            if after_epoch:
                after_epoch(epoch)
            self._may_stop = self.finished

        self._may_stop = False
        ship_package(self.spark)
        writer = self.source.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        )
        if live:
            writer = writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.foreachBatch(process_epoch).start()
