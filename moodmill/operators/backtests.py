"""Backtesting of previously saved classifier versions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby

from pyspark.sql import DataFrame, Row

from moodmill.domain import BATCH_SECONDS, CLASSIFIERS
from moodmill.functions.arrow import create_local_df, releasing_broadcasts
from moodmill.operators import envelopes, metrics
from moodmill.operators.features import filter_labelled, with_vectors
from moodmill.operators.scoring import Classifier, in_scans, predict
from moodmill.sources.models import (
    Model,
    ModelTables,
    SaveMetadata,
    collect_saves,
    saves_to_df,
)
from moodmill.sources.storage import materialize, materialized

_SAVES_PER_FETCH = 16
_ERAS_PER_JOB = 8


def backtest(tables: ModelTables, tweets: DataFrame) -> DataFrame:
    """Compute the accuracy of every complete classifier save on the same labelled tweets."""
    saves = collect_saves(tables.complete_saves(*CLASSIFIERS))
    accuracy_df = in_scans(
        zip((save.save_id for save in saves), _load_classifiers(tables, saves)),
        lambda group: metrics.accuracy(
            predict(tweets, group, "save_id", "bigint"), "save_id"
        ),
    )
    return (
        saves_to_df(tweets.sparkSession, saves)
        .join(accuracy_df, "save_id", "left")
        .selectExpr(
            "save_id",
            "model",
            "coalesce(tested, 0) AS tweets",
            "coalesce(correct, 0) AS correct",
            "accuracy",
        )
    )


def replay_reloads(tables: ModelTables, lines: DataFrame) -> DataFrame:
    """Score each batch of a feed with the saves that were current when the batch closed.

    Every save is valid for a range of batches, and each model starts with a range that has no
    save. Each (model, batch) pair therefore falls in exactly one validity range, which avoids a
    per-record as-of join. The feed is parsed once, and each record is scored only by the four
    saves valid for its batch.
    """
    spark = lines.sparkSession
    batch_ids = lines.select(envelopes.timestamp_to_batch_id("received_at").alias("id"))
    first, last = batch_ids.selectExpr(
        "coalesce(min(id), 0)", "coalesce(max(id), 0)"
    ).first()
    ranges = sorted(
        _get_save_validity_ranges(tables, first, last).collect(),
        key=lambda row: row.first_batch,
    )
    records = with_vectors(
        filter_labelled(envelopes.filter_valid_records(envelopes.parse_feed(lines)))
    )
    sorted_df = records.select("batch_id", "sentiment", "vector").sortWithinPartitions(
        "batch_id"
    )
    accuracy_dfs = []
    with materialized(sorted_df) as vectors:
        for intervals in batched(_iter_model_intervals(tables, ranges), _ERAS_PER_JOB):
            with releasing_broadcasts():
                scored_dfs = [
                    predict(vectors.filter(predicate), classifiers, "reign", "int")
                    for predicate, classifiers in intervals
                ]
                predictions = reduce(DataFrame.union, scored_dfs)
                accuracy_dfs.append(
                    materialize(metrics.accuracy(predictions, "reign", "batch_id"))
                )
    saves = [
        {"reign": range_id, **row.save.asDict()} for range_id, row in enumerate(ranges)
    ]
    return (
        reduce(DataFrame.union, accuracy_dfs)
        .join(
            create_local_df(spark, saves, "reign INT, model STRING, save_id BIGINT"),
            "reign",
        )
        .selectExpr(
            "model",
            "batch_id",
            "save_id",
            "tested AS n_records",
            "IF(save_id IS NULL, NULL, correct) AS correct",
        )
    )


def _iter_model_intervals(
    tables: ModelTables, ranges: list[Row]
) -> Iterator[tuple[str, dict[int, Classifier]]]:
    """Yield a SQL predicate and the active classifiers for each interval with unchanged saves."""
    classifiers = _load_classifiers(
        tables, [SaveMetadata(**row.save.asDict()) for row in ranges]
    )
    active = {}
    for first, new_ranges in groupby(
        enumerate(ranges), lambda item: item[1].first_batch
    ):
        active |= {
            row.save.model: (range_id, next(classifiers))
            for range_id, row in new_ranges
        }
        last = min(ranges[range_id].last_batch for range_id, _ in active.values())
        yield f"batch_id BETWEEN {first} AND {last}", dict(active.values())


def _get_save_validity_ranges(tables: ModelTables, first: int, last: int) -> DataFrame:
    """Return each ``save`` with the batch range it is valid for, clipped to ``[first, last]``."""
    saves = tables.complete_saves(*CLASSIFIERS)
    placeholders = saves_to_df(saves.sparkSession, map(SaveMetadata, CLASSIFIERS))
    valid_from_sql = f"ceil(unix_micros(saved_at) / {BATCH_SECONDS * 1_000_000}BD) - 1"
    next_start_sql = (
        "lead(first_batch) OVER (PARTITION BY model ORDER BY saved_at, save_id)"
    )
    return (
        placeholders.unionByName(saves, allowMissingColumns=True)
        .selectExpr("*", f"bigint(greatest({valid_from_sql}, {first})) AS first_batch")
        .selectExpr(
            f"struct({', '.join(placeholders.columns)}) AS save",
            "first_batch",
            f"least({next_start_sql} - 1, {last}) AS last_batch",
        )
        .filter("first_batch <= last_batch")
    )


def _load_classifiers(
    tables: ModelTables, saves: Sequence[SaveMetadata]
) -> Iterator[Classifier]:
    """Yield a classifier per save, loading in chunks. Entries with no ``save_id`` are untrained."""
    for chunk in batched(saves, _SAVES_PER_FETCH):
        loaded = tables.load([save for save in chunk if save.save_id is not None])
        models_by_id = {model.save_id: model for model in loaded}
        for save in chunk:
            yield Classifier.of(
                models_by_id.get(save.save_id) or Model.untrained(save.model)
            )
