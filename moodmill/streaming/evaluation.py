"""Streaming jobs that evaluate saved models on a raw feed.

Each batch is scored with the latest saves available at processing time. Records that arrive before
a model's first save are buffered in the ``waiting`` table until it is available.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import BATCH_SECONDS, CLASSIFIERS, KMEANS
from moodmill.functions.arrow import create_lookup_df
from moodmill.operators import cluster_reports, kmeans, metrics, tallies
from moodmill.operators.features import with_vectors
from moodmill.operators.projection import project_each_batch
from moodmill.operators.scoring import build_classifiers, predict
from moodmill.sources.models import Model, ModelSource
from moodmill.sources.storage import SharedPath
from moodmill.streaming.intake import LineJob
from moodmill.streaming.reloading import ScoreLog


def _columns_ddl(names: Iterable[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


class ClassifierEvaluation(LineJob):
    """Scores a feed with the latest classifiers and maintains three tables.

    - ``scored``: a log of confusion counts by model, batch and the save that was used.
    - ``batches``: per-batch counts and metrics with running totals, updated for late data.
    - ``report``: totals over the first ``report_at`` batches, once that many are available.
    """

    classes_only = True

    def __init__(
        self,
        source: DataFrame,
        models: ModelSource,
        out_dir: str,
        report_at: int = metrics.REPORT_AT_BATCH,
        batch_seconds: int = BATCH_SECONDS,
        *,
        names: Sequence[str] = CLASSIFIERS,
    ) -> None:
        super().__init__(source, out_dir, batch_seconds)
        self._report_at = report_at
        counts_ddl = _columns_ddl(metrics.CONFUSION_CELLS, "BIGINT")
        running_ddl = _columns_ddl(
            (f"running_{col}" for col in metrics.CONFUSION_CELLS), "BIGINT"
        )
        self.scored = self.log_table(
            "scored",
            f"model STRING, batch_id BIGINT, save_id BIGINT, batches_seen BIGINT, {counts_ddl}",
        )
        self.batches = self.state_table(
            "batches",
            f"model STRING, batch_id BIGINT, batch_number BIGINT, {counts_ddl},"
            f" {_columns_ddl(metrics.BATCH_METRICS, 'DOUBLE')}, {running_ddl}",
        )
        self.report = self.state_table(
            "report",
            f"model STRING, last_batch_id BIGINT, {counts_ddl},"
            " precision_0 DOUBLE, recall_0 DOUBLE, f1_0 DOUBLE, accuracy DOUBLE",
        )
        pending = self.log_table(
            "waiting", "batch_id BIGINT, sentiment INT, tweet STRING"
        )
        self._log = ScoreLog(self.scored, pending, models, names, self._score)

    def process_records(self, records_df: DataFrame, epoch: int) -> None:
        self._log.add(records_df, epoch)
        self._update_totals()

    def catch_up(self) -> None:
        self._log.catch_up()
        self._update_totals()

    def _score(self, records_df: DataFrame, models: dict[str, Model]) -> DataFrame:
        predictions_df = predict(records_df, build_classifiers(models))
        counts_df = metrics.confusion_counts(predictions_df, "model", "batch_id")
        names = F.lit(list(models))
        for field in ("save_id", "batches_seen"):
            values = F.lit([getattr(model, field) for model in models.values()]).cast(
                "array<long>"
            )
            counts_df = counts_df.withColumn(
                field, F.map_from_arrays(names, values)[F.col("model")]
            )
        return counts_df

    def _update_totals(self) -> None:
        """Update totals from published versions so they match the log even after a crash."""
        for version in self._log.versions_after(self.batches):
            new_df = self.scored.read([version]).drop("save_id", "batches_seen")
            totals_df = tallies.merge_counts(
                self.batches.read_latest(), new_df, "model", "batch_id"
            )
            running_df = metrics.with_running_confusion_counts(totals_df)
            self.batches.publish(version, metrics.with_macro_metrics(running_df))
        for version in self._log.versions_after(self.report):
            report_df = metrics.build_final_report(
                self.batches.read([version]), self._report_at
            )
            self.report.publish(version, report_df)


class ClusterAnalysis(LineJob):
    """Assigns records to the latest centroids and projects them onto per-batch principal components.

    Late records change a batch's components, so its points are rewritten. ``points`` returns the
    latest version of each batch. ``counts`` holds running counts by class and cluster, with
    ``mapped_in`` recording the version in which each batch was last projected.
    """

    def __init__(
        self,
        source: DataFrame,
        models: ModelSource,
        out_dir: str,
        batch_seconds: int = BATCH_SECONDS,
    ) -> None:
        super().__init__(source, out_dir, batch_seconds)
        self._points = self.log_table(
            "points",
            f"{self.record_key}, sentiment INT, tweet STRING, cluster INT, pc1 DOUBLE, pc2 DOUBLE,"
            " mapped_in BIGINT",
            "batch_id",
        )
        self.counts = self.state_table(
            "counts",
            "batch_id BIGINT, sentiment INT, cluster INT, n BIGINT, running_n BIGINT,"
            " mapped_in BIGINT",
        )
        pending = self.log_table(
            "waiting", f"{self.record_key}, sentiment INT, tweet STRING"
        )
        self._log = ScoreLog(
            self._points, pending, models, [KMEANS], self._assign, self._map
        )

    def points(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Return the latest projection of each record, optionally filtered by batch."""
        predicate = (
            F.lit(True) if batch_ids is None else F.col("batch_id").isin(*batch_ids)
        )
        batches_df = (
            self.counts.read_latest()
            .filter(predicate)
            .filter("sentiment = 0 AND cluster = 0")
        )
        batch_versions = (
            batches_df.select("batch_id", "mapped_in").toArrow().to_pylist()
        )
        points_df = self._points.read(
            {row["mapped_in"] for row in batch_versions}
        ).filter(predicate)
        latest_df = create_lookup_df(
            self.spark, batch_versions, "batch_id BIGINT, mapped_in BIGINT"
        )
        cols = [name for name in points_df.columns if name != "mapped_in"]
        return points_df.join(
            latest_df, ["batch_id", "mapped_in"], "left_semi"
        ).selectExpr(*cols)

    def restore(self) -> None:
        self._update_counts()

    def process_records(self, records_df: DataFrame, epoch: int) -> None:
        self._log.add(records_df, epoch)
        self._update_counts()

    def catch_up(self) -> None:
        self._log.catch_up()
        self._update_counts()

    def _assign(self, records_df: DataFrame, models: dict[str, Model]) -> DataFrame:
        return kmeans.assign_clusters(records_df, models[KMEANS].weights).drop("dist2")

    def _map(
        self,
        clustered_df: DataFrame,
        batch_ids: set[int],
        version: int,
        scratch: SharedPath,
    ) -> DataFrame:
        if version:
            existing_df = self.points(batch_ids).drop("pc1", "pc2")
            if existing_df.inputFiles():
                clustered_df = clustered_df.unionByName(with_vectors(existing_df))
        keep_cols = [
            name for name in clustered_df.columns if name not in ("batch_id", "vector")
        ]
        points_df = project_each_batch(clustered_df, *keep_cols, scratch=scratch)
        return points_df.selectExpr("*", f"{version}L AS mapped_in")

    def _update_counts(self) -> None:
        for version in self._log.versions_after(self.counts):
            new_df = cluster_reports.build_contingency_table(
                self._points.read([version])
            )
            latest_df = (
                self.counts.read_latest()
                .unionByName(new_df.selectExpr("*", f"{version}L AS mapped_in"))
                .groupBy("batch_id", "sentiment", "cluster")
                .agg(
                    F.expr("max_by(n, mapped_in) AS n"),
                    F.expr("max(mapped_in) AS mapped_in"),
                )
            )
            running_df = tallies.with_running_totals(
                latest_df, ["n"], "sentiment", "cluster"
            )
            self.counts.publish(version, running_df)
