"""Streaming jobs that ingest raw input into landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import BATCH_SECONDS
from moodmill.operators import envelopes
from moodmill.operators.batches import repartition_by_batch
from moodmill.sources.lines import logged_lines
from moodmill.sources.storage import ManagedFolder, materialized
from moodmill.sources.tables import LINE_SCHEMA
from moodmill.streaming.intake import LineJob
from moodmill.streaming.job import StreamJob


class LineReceiver(StreamJob):
    """Assigns ids to a live source's ``(payload, received_at)`` rows and appends them to a log.

    Unlike a socket, the log can be replayed, and multiple jobs can consume it through ``lines``.
    A ``replayable`` source resumes from its checkpoint. For a socket, pass False: its offsets are
    invalid after a reconnection, so each run starts a new checkpoint and appends to the log.
    """

    def __init__(
        self,
        source: DataFrame,
        out_dir: str,
        batch_seconds: int = BATCH_SECONDS,
        *,
        replayable: bool = True,
    ) -> None:
        super().__init__(source, out_dir, batch_seconds)
        self._replayable = replayable
        self.log = self.log_table("lines", LINE_SCHEMA)
        self._first_version = 0

    def lines(self) -> DataFrame:
        """Return the log as a streaming DataFrame for downstream line jobs."""
        return logged_lines(self.spark, str(self.log.folder / "version=*"))

    def restore(self) -> None:
        if not self._replayable:
            self.checkpoint = ManagedFolder(self.folder, "_checkpoint")
            self._first_version = self.log.next_version()

    def process(self, df: DataFrame, epoch: int) -> None:
        version = self._first_version + epoch
        first_id = self._id_after(version - 1) if version else 0
        lines_df = df.selectExpr(
            "*", f"{first_id}L + monotonically_increasing_id() AS line_id"
        )
        self.log.publish(version, lines_df, {"first_id": first_id})

    def _id_after(self, version: int) -> int:
        last_id = self.log.read([version]).selectExpr("max(line_id)").first()[0]
        return self.log.notes(version)["first_id"] if last_id is None else last_id + 1


class TweetIngest(LineJob):
    """Ingests records from several named feeds into ``tweets`` exactly once."""

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        out_dir: str,
        batch_seconds: int = BATCH_SECONDS,
    ) -> None:
        feed_dfs = [
            df.select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()
        ]
        super().__init__(
            reduce(DataFrame.unionByName, feed_dfs), out_dir, batch_seconds
        )
        schema = f"{self.record_key}, sentiment INT, tweet STRING"
        self.tweets = self.log_table("tweets", schema, "feed", "batch_id")

    def process_records(self, records: DataFrame, epoch: int) -> None:
        self.tweets.publish(epoch, repartition_by_batch(records))


class TextFileIngest(StreamJob):
    """Flattens raw ``content`` lines, which have no ids or timestamps, into ``tweets``.

    Identical lines cannot be distinguished from redeliveries, so they are not deduplicated.
    Each file is ingested only once.
    """

    def __init__(
        self, source: DataFrame, out_dir: str, batch_seconds: int = BATCH_SECONDS
    ) -> None:
        super().__init__(source, out_dir, batch_seconds)
        self.tweets = self.log_table(
            "tweets", "record_key STRING, sentiment INT, tweet STRING"
        )
        quarantine_schema = "record_key STRING, reason STRING, raw STRING"
        self.quarantine = self.log_table("quarantine", quarantine_schema)

    def process(self, df: DataFrame, epoch: int) -> None:
        non_blank_df = envelopes.filter_non_blank(df.select("content"))
        with materialized(envelopes.parse_records(non_blank_df)) as records:
            self.quarantine.publish(epoch, envelopes.filter_rejected_records(records))
            self.tweets.publish(epoch, envelopes.filter_valid_records(records))
