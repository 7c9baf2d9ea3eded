"""Shared ingestion for jobs that read raw lines: deduplication and quarantine of invalid input."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodmill.domain import BATCH_SECONDS
from moodmill.functions.arrow import create_local_df, create_lookup_df
from moodmill.operators import envelopes
from moodmill.sources.storage import SharedPath, materialize, scratch_folder
from moodmill.sources.versioned import VersionedTable
from moodmill.streaming.background import background
from moodmill.streaming.job import StreamJob

_LEDGER_PERIOD_SECONDS = 300


class LineDeduplicator:
    """Tracks the epoch in which each line arrived, to drop duplicates however late they are.

    Streaming ``dropDuplicates`` would need unbounded state. Since duplicates share an arrival
    time, the ledger is instead stored on disk in partitions of a few minutes, and each epoch reads
    only the partitions that its lines fall in.
    """

    def __init__(
        self, folder: SharedPath, lines: DataFrame, batch_seconds: int
    ) -> None:
        self._folder = folder
        self._key = lines.drop("payload").schema
        self._batch_seconds = batch_seconds
        self.line_key = lines.drop("received_at", "payload").schema.toDDL()

    def admit(
        self, lines: DataFrame, epoch: int
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the epoch's new lines split into pieces, and a callback to mark them as seen."""
        pieces_df = envelopes.split_lines(
            self._unseen(lines, epoch), self._batch_seconds
        )
        return pieces_df, partial(self._remember, lines, epoch)

    def _unseen(self, lines: DataFrame, epoch: int) -> DataFrame:
        """Deduplicate lines within this epoch and against earlier epochs."""
        deduped_df = envelopes.deduplicate_lines(lines)
        paths = self._folders_of(lines)
        if not paths:
            return deduped_df
        schema = StructType([*self._key, StructField("epoch", LongType())])
        seen_df = (
            lines.sparkSession.read.schema(schema)
            .parquet(*paths)
            .filter(f"epoch < {epoch}")
        )
        return deduped_df.join(
            seen_df.drop("epoch").distinct(), self._key.names, "left_anti"
        )

    def _remember(self, lines: DataFrame, epoch: int) -> None:
        """Append the epoch's line keys to the ledger. Duplicate entries are harmless."""
        entries_df = lines.select(
            *self._key.names, F.expr(f"{epoch}L AS epoch"), self._period()
        )
        entries_df.write.mode("append").partitionBy("period").parquet(str(self._folder))

    def _folders_of(self, lines: DataFrame) -> list[str]:
        if not self._folder.exists():
            return []
        periods = lines.select(self._period()).distinct().collect()
        partition_paths = [self._folder / f"period={row.period}" for row in periods]
        return [str(path) for path in partition_paths if path.exists()]

    @staticmethod
    def _period() -> Column:
        return envelopes.timestamp_to_batch_id(
            "received_at", _LEDGER_PERIOD_SECONDS
        ).alias("period")


class FileLedger:
    """Assigns batch and line IDs to ``text_file_lines`` input, which has no IDs or timestamps.

    Each file is one batch. Both IDs are sequential across epochs, in file name order within an
    epoch. Identical lines cannot be distinguished from redeliveries, so none are deduplicated.
    """

    line_key = "line_id BIGINT"

    def __init__(self, folder: SharedPath) -> None:
        self.files = VersionedTable(folder, "file STRING, batch_id BIGINT")

    def admit(
        self, lines: DataFrame, epoch: int
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the epoch's lines as pieces, and a callback to commit the assigned IDs."""
        prior_epochs = [version for version in self.files.versions() if version < epoch]
        next_ids = (
            self.files.notes(prior_epochs[-1])
            if prior_epochs
            else {"files": 0, "lines": 0}
        )
        # Row IDs are consecutive within a split, so each split needs only one offset.
        lines = lines.withColumn("row", F.monotonically_increasing_id())
        splits = sorted(
            lines.groupBy("file", "split").agg(F.min("row"), F.count("*")).collect()
        )
        file_names = sorted({split.file for split in splits})
        batch_ids = {
            name: batch_id
            for batch_id, name in enumerate(file_names, next_ids["files"])
        }
        *start_ids, total = accumulate(
            (size for *_, size in splits), initial=next_ids["lines"]
        )
        offsets = [
            {
                "file": file,
                "split": split,
                "batch_id": batch_ids[file],
                "shift": start_id - min_row,
            }
            for (file, split, min_row, _), start_id in zip(splits, start_ids)
        ]
        spark = lines.sparkSession
        schema = "file STRING, split BIGINT, batch_id BIGINT, shift BIGINT"
        pieces_df = lines.join(
            create_lookup_df(spark, offsets, schema), ["file", "split"]
        ).selectExpr("row + shift AS line_id", "1 AS piece", "batch_id", "content")
        files_df = create_local_df(
            spark, {row["file"]: row for row in offsets}.values(), schema
        )
        next_ids = {"files": next_ids["files"] + len(file_names), "lines": total}
        return envelopes.filter_non_blank(pieces_df), partial(
            self.files.publish, epoch, files_df, next_ids
        )


class LineJob(StreamJob):
    """Base class for jobs that process the valid records parsed from raw lines.

    The source is either ``text_file_lines`` or has ``(line_id, received_at, payload)`` columns, in
    which case any extra columns become part of the deduplication key. Invalid input is written to
    the ``quarantine`` table with a rejection reason and its raw content.
    """

    classes_only = False

    def __init__(
        self, source: DataFrame, folder: str, batch_seconds: int = BATCH_SECONDS
    ) -> None:
        super().__init__(source, folder, batch_seconds)
        if "payload" in source.columns:
            self._ledger = LineDeduplicator(
                self.folder / "seen_lines", source, batch_seconds
            )
        else:
            self._ledger = FileLedger(self.folder / "files")
        self.record_key = (
            f"{self._ledger.line_key}, piece INT, record_key STRING, batch_id BIGINT"
        )
        quarantine_schema = f"{self.record_key}, reason STRING, raw STRING"
        self.quarantine = self.log_table("quarantine", quarantine_schema)

    @abstractmethod
    def process_records(self, records_df: DataFrame, epoch: int) -> None:
        """Process the valid records from the epoch's new lines. Must be idempotent.

        The underlying files are sorted by batch, so filters on ``batch_id`` allow data skipping.
        """

    def process(self, df: DataFrame, epoch: int) -> None:
        pieces_df, commit_ledger = self._ledger.admit(df, epoch)
        parsed_df = envelopes.parse_records(pieces_df, classes_only=self.classes_only)
        with scratch_folder(self.spark) as scratch, background(self.spark) as submit:
            submit(commit_ledger)
            records_df = materialize(
                parsed_df.sortWithinPartitions("batch_id"), scratch
            )
            submit(
                self.quarantine.publish,
                epoch,
                envelopes.filter_rejected_records(records_df),
            )
            self.process_records(envelopes.filter_valid_records(records_df), epoch)
