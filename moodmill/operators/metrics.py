"""Classifier metrics for rows with a ``sentiment`` label and a ``prediction`` or ``score``.

Most reports start from ``confusion_counts``, whose columns ``n00``, ``n04``, ``n40`` and ``n44``
count by true class (first digit) and predicted class (second). Counts are partially aggregated
before the shuffle, so this scales to any batch size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import CLASSES, NEGATIVE, POSITIVE, SCORE_DECIMALS
from moodmill.operators.ordering import with_running_total, top_per_group
from moodmill.operators.tallies import sketch_merge_salt, with_running_totals
from moodmill.sources.storage import materialize

CONFUSION_CELLS = {
    f"n{actual}{predicted}": (actual, predicted)
    for actual, predicted in product(CLASSES, CLASSES)
}
BATCH_METRICS = ("macro_precision", "macro_recall", "macro_f1", "accuracy")
REPORT_AT_BATCH = 80
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
_GRID_POINTS = 250

TOTAL = "(n00 + n04 + n40 + n44)"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


_PRECISION = (
    _safe_divide_sql("n00", "n00 + n40"),
    _safe_divide_sql("n44", "n44 + n04"),
)
_RECALL = (_safe_divide_sql("n00", "n00 + n04"), _safe_divide_sql("n44", "n44 + n40"))
_F1 = (
    _safe_divide_sql("2 * n00", "2 * n00 + n04 + n40"),
    _safe_divide_sql("2 * n44", "2 * n44 + n04 + n40"),
)
_ACCURACY = _safe_divide_sql("n00 + n44", TOTAL)


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return each group's confusion matrix as a single row."""
    return predictions.groupBy(*keys).agg(
        *(
            F.expr(
                f"count_if(sentiment = {actual} AND prediction = {predicted}) AS {cell}"
            )
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )
    )


def accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``tested`` and ``correct`` row counts and its ``accuracy``."""
    return (
        predictions.groupBy(*keys)
        .agg(
            F.expr("count(*) AS tested"),
            F.expr("count_if(prediction = sentiment) AS correct"),
        )
        .selectExpr("*", "correct / tested AS accuracy")
    )


def with_macro_metrics(counts: DataFrame) -> DataFrame:
    """Add ``BATCH_METRICS``, macro-averaging over the classes present in labels or predictions."""
    num_classes = "(sign(n00 + n04 + n40) + sign(n44 + n04 + n40))"
    macro_averages = [
        f"({' + '.join(per_class)}) / {num_classes}"
        for per_class in (_PRECISION, _RECALL, _F1)
    ]
    metrics = zip([*macro_averages, _ACCURACY], BATCH_METRICS)
    return counts.selectExpr("*", *(f"{expr} AS {name}" for expr, name in metrics))


def with_running_confusion_counts(counts: DataFrame) -> DataFrame:
    """Add ``batch_number`` and cumulative ``running_*`` counts, given one row per model and batch."""
    return with_running_totals(counts, list(CONFUSION_CELLS), "model")


def build_final_report(
    running_counts: DataFrame, at_batch: int = REPORT_AT_BATCH
) -> DataFrame:
    """Return each model's totals and negative-class metrics over its first ``at_batch`` batches.

    ``running_counts`` comes from ``with_running_confusion_counts``. Models with fewer batches are
    omitted.
    """
    return (
        running_counts.filter(f"batch_number = {at_batch}")
        .selectExpr(
            "model",
            "batch_id AS last_batch_id",
            *(f"running_{cell} AS {cell}" for cell in CONFUSION_CELLS),
        )
        .selectExpr(
            "*",
            f"{_PRECISION[0]} AS precision_0",
            f"{_RECALL[0]} AS recall_0",
            f"{_F1[0]} AS f1_0",
            f"{_ACCURACY} AS accuracy",
        )
    )


def pairwise_agreement(predictions: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """For each pair of prediction columns, count how often both, one or neither is correct.

    Tweets are pre-aggregated by which models were correct, so only a few rows explode into pairs.
    """
    pairs = ", ".join(
        f"struct('{a}' AS model_a, '{b}' AS model_b, {a} AS a, {b} AS b)"
        for a, b in combinations(sorted(model_names), 2)
    )
    outcomes = {
        "both_right": "a AND b",
        "only_a": "a AND NOT b",
        "only_b": "b AND NOT a",
        "both_wrong": "NOT (a OR b)",
    }
    return (
        predictions.selectExpr(
            *(f"{name} = sentiment AS {name}" for name in model_names)
        )
        .groupBy(*model_names)
        .count()
        .selectExpr(f"inline(array({pairs}))", "count")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("model_a", "model_b")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in outcomes.items()
            )
        )
    )


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each model.

    This is the fraction of correctly ranked (positive, negative) pairs, with ties counted as half.
    Pairs are never enumerated: each distinct score needs only the number of negatives below it.
    """
    score_counts = materialize(
        predictions.filter("score IS NOT NULL")
        .groupBy("model", F.expr(f"round(score, {SCORE_DECIMALS}) AS level"))
        .agg(
            F.expr(f"count_if(sentiment = {POSITIVE}) AS positives"),
            F.expr(f"count_if(sentiment = {NEGATIVE}) AS negatives"),
        )
    )
    return (
        with_running_total(
            score_counts, "model", "level", "negatives", "negatives_so_far"
        )
        .groupBy("model")
        .agg(
            F.expr(
                "sum(positives * (negatives_so_far - negatives / 2)) AS ordered_pairs"
            ),
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
        )
        .selectExpr(
            "model",
            "positives",
            "negatives",
            "try_divide(ordered_pairs, double(positives) * negatives) AS auc",
        )
    )


def confident_errors(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return each model's ``top_n`` misclassifications with the largest absolute score."""
    errors = predictions.filter("prediction != sentiment AND score IS NOT NULL")
    order_by = f"round(abs(score), {SCORE_DECIMALS}) DESC, tweet_id"
    return top_per_group(errors, "model", order_by, top_n)


def score_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate score percentiles per model and true class, with a rank error within 0.3%.

    Each salt bucket summarizes its scores as evenly spaced quantiles, which are then merged,
    weighted by the bucket's row count.
    """
    grid_ranks = ", ".join(
        f"{(point + 0.5) / _GRID_POINTS}D" for point in range(_GRID_POINTS)
    )
    probabilities = ", ".join(f"{pct / 100}D" for pct in percentiles)
    return (
        predictions.filter("score IS NOT NULL")
        .withColumn("lane", sketch_merge_salt())
        .groupBy("model", "sentiment", "lane")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"percentile_approx(score, array({grid_ranks}), 1000) AS grid"),
        )
        .selectExpr("model", "sentiment", "n", "explode(grid) AS point")
        .groupBy("model", "sentiment")
        .agg(
            F.expr(f"sum(n) DIV {_GRID_POINTS} AS tweets"),
            F.expr(f"percentile(point, array({probabilities}), n) AS scores"),
        )
        .withColumn("pcts", F.lit(list(percentiles)))
        .selectExpr("*", "inline(arrays_zip(pcts, scores)) AS (pct, score)")
        .selectExpr("model", "sentiment", "pct", "tweets", "score")
    )
