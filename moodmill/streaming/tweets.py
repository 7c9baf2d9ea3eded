"""Jobs over a stream of ``(tweet_id, batch_id, sentiment, tweet)``. Null tweets are skipped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from moodmill.domain import CLASSIFIERS, NAIVE_BAYES
from moodmill.operators import frequent_terms, mood, tallies, vocabulary
from moodmill.operators.batches import count_rows_per_batch, repartition_by_batch
from moodmill.operators.features import filter_labelled, with_vectors
from moodmill.operators.scoring import build_classifiers, predict, predict_wide
from moodmill.sources.models import Model, ModelSource
from moodmill.sources.storage import materialize, materialized, scratch_folder
from moodmill.streaming.job import StreamJob
from moodmill.streaming.reloading import ScoreLog, score_by_batch


class TweetJob(StreamJob):
    """Base class for streaming jobs that process non-null tweets."""

    def __init__(self, source: DataFrame, out_dir: str) -> None:
        super().__init__(source.filter("tweet IS NOT NULL"), out_dir)


class TweetScoring(TweetJob):
    """Scores each tweet with the latest classifiers and writes the results to ``predictions``."""

    def __init__(self, source: DataFrame, models: ModelSource, out_dir: str) -> None:
        super().__init__(source, out_dir)
        self._models = models
        prediction_fields = ", ".join(f"{name} INT" for name in CLASSIFIERS)
        schema = f"tweet_id BIGINT, batch_id BIGINT, {prediction_fields}"
        self.predictions = self.log_table("predictions", schema, "batch_id")

    def process(self, df: DataFrame, epoch: int) -> None:
        reload = partial(self._models.current, *CLASSIFIERS)
        with scratch_folder(self.spark) as scratch:
            tweets = materialize(df.sortWithinPartitions("batch_id"), scratch)
            sizes = count_rows_per_batch(tweets)
            scored_df = score_by_batch(
                tweets, list(sizes), reload(), reload, self._score, scratch
            )
            self.predictions.publish(epoch, repartition_by_batch(scored_df, sizes))

    def _score(self, tweets: DataFrame, models: dict[str, Model]) -> DataFrame:
        predictions = predict_wide(tweets, build_classifiers(models))
        return predictions.select("tweet_id", "batch_id", *CLASSIFIERS)


class VectorIngest(TweetJob):
    """Cleans, stems and hashes each tweet once into a feature table for training and scoring."""

    def __init__(self, source: DataFrame, out_dir: str) -> None:
        super().__init__(source, out_dir)
        self.table = self.log_table(
            "vectors",
            "tweet_id BIGINT, batch_id BIGINT, sentiment INT, features ARRAY<INT>,"
            " weights ARRAY<DOUBLE>",
            "batch_id",
        )

    def vectors(self) -> DataFrame:
        """Return the table with a ``vector`` column, which operators accept instead of the text."""
        return self.table.read_all().selectExpr(
            "tweet_id", "batch_id", "sentiment", "struct(features, weights) AS vector"
        )

    def process(self, df: DataFrame, epoch: int) -> None:
        self.table.publish(
            epoch, with_vectors(repartition_by_batch(df)).select("*", "vector.*")
        )


class StemDictionary(TweetJob):
    """Maintains a mapping from token to stem and feature, so hashed models stay interpretable.

    Each epoch writes only the entries for its own tokens, as one version of ``changes``. Compaction
    is tiered: every 16th epoch also merges the previous 15, every 256th merges the previous 15
    compacted versions, and so on. Each entry is therefore rewritten a logarithmic number of times,
    and ``dictionary`` has to merge only a few versions.
    """

    merge_width = 16

    def __init__(self, source: DataFrame, out_dir: str) -> None:
        super().__init__(source, out_dir)
        self.changes = self.log_table("changes", vocabulary.DICTIONARY_SCHEMA)

    def dictionary(self) -> DataFrame:
        versions = self._covering(0, self.changes.next_version())
        entries = self.changes.read(versions)
        return vocabulary.merge_entries(entries) if len(versions) > 1 else entries

    def process(self, df: DataFrame, epoch: int) -> None:
        entries = vocabulary.build_dictionary_entries(df)
        if versions := self._covering(self._first_epoch_in(epoch), epoch):
            entries = vocabulary.merge_entries(
                entries.unionByName(self.changes.read(versions))
            )
        self.changes.publish(epoch, entries)

    def _first_epoch_in(self, version: int) -> int:
        num_epochs = 1
        while (version + 1) % (num_epochs * self.merge_width) == 0:
            num_epochs *= self.merge_width
        return version + 1 - num_epochs

    def _covering(self, start: int, end: int) -> list[int]:
        """Return the versions that together cover each epoch in ``[start, end)`` exactly once."""
        if end <= start:
            return []
        return [*self._covering(start, self._first_epoch_in(end - 1)), end - 1]


class SentimentTrend(TweetJob):
    """Maintains ``trend``: naive Bayes sentiment and accuracy over a trailing one-minute window.

    There is one window per batch. The table also stores per-batch counts, so arbitrarily late
    tweets, which a watermark would drop, still update their windows. Tweets that arrive before the
    model is first saved are buffered in ``waiting`` until it is available.
    """

    def __init__(self, source: DataFrame, models: ModelSource, out_dir: str) -> None:
        super().__init__(source, out_dir)
        self.trend = self.state_table(
            "trend",
            "batch_id BIGINT, tweets BIGINT, positive_share DOUBLE, labelled BIGINT,"
            " accuracy DOUBLE, batch_tweets BIGINT, batch_positive BIGINT, batch_labelled BIGINT,"
            " batch_correct BIGINT",
        )
        self.counted = self.log_table(
            "counted",
            "batch_id BIGINT, batch_tweets BIGINT, batch_positive BIGINT, batch_labelled BIGINT,"
            " batch_correct BIGINT",
        )
        buffer_table = self.log_table(
            "waiting", "batch_id BIGINT, sentiment INT, tweet STRING"
        )
        self._log = ScoreLog(
            self.counted, buffer_table, models, [NAIVE_BAYES], self._count
        )

    def process(self, df: DataFrame, epoch: int) -> None:
        with materialized(df.sortWithinPartitions("batch_id")) as tweets:
            self._log.add(tweets, epoch)
        self._update_trend()

    def catch_up(self) -> None:
        self._log.catch_up()
        self._update_trend()

    def _count(self, tweets: DataFrame, models: dict[str, Model]) -> DataFrame:
        return mood.batch_counts(predict(tweets, build_classifiers(models)))

    def _update_trend(self) -> None:
        for version in self._log.versions_after(self.trend):
            new_counts_df = self.counted.read([version])
            counts_df = tallies.merge_counts(
                self.trend.read_latest(), new_counts_df, "batch_id"
            )
            self.trend.publish(version, mood.with_trend(counts_df))


class FrequentTerms(TweetJob):
    """Tracks each class's most frequent terms in a fixed-size summary."""

    def __init__(self, source: DataFrame, out_dir: str) -> None:
        super().__init__(filter_labelled(source), out_dir)
        self.summary = self.state_table("summary", frequent_terms.SUMMARY_SCHEMA)

    def terms(self) -> DataFrame:
        return frequent_terms.report(self.summary.read_latest())

    def process(self, df: DataFrame, epoch: int) -> None:
        with materialized(frequent_terms.summarize_partitions(df)) as counts:
            self.summary.publish(
                epoch, frequent_terms.update(self.summary.read_latest(), counts)
            )
