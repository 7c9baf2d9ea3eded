"""Holdout experiments for choosing features and tuning hyperparameters.

All inputs are labelled tweets. Each experiment cleans the text of each input once, regardless of
how many settings it compares.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import FEATURE_COUNT, NAIVE_BAYES
from moodmill.functions.arrow import create_local_df, create_lookup_df
from moodmill.functions.sparse import SparseRows
from moodmill.functions.terms import TermConfig, hashed_vector
from moodmill.functions.tokens import token_text
from moodmill.operators import linear, metrics, naive_bayes
from moodmill.operators.features import with_vectors
from moodmill.operators.scoring import (
    Classifier,
    prediction_sql,
    in_scans,
    margins,
    predict,
)
from moodmill.operators.stop_list import StopList
from moodmill.sources.models import Model, ModelStore, build_slot_matrix
from moodmill.sources.storage import materialize

ALPHAS = (0.001, 0.01, 0.1, 0.5, 1.0)
HASH_WIDTHS = (10, 12, 14, 16, 18, 20)
PENALTIES = (0.00001, 0.0001, 0.001, 0.01)
AGGRESSIVENESS = (0.0003, 0.003, 0.03, 0.3)

_SHARE_TWEETS = 200_000


def holdout_report(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return the naive Bayes confusion matrix and metrics, or no rows if either input is empty."""
    model = naive_bayes.fit(train_df)
    train_count = model.rows_0 + model.rows_1
    classifiers = {NAIVE_BAYES: Classifier.of(model)} if train_count else {}
    counts = metrics.confusion_counts(predict(holdout_df, classifiers), "model")
    return metrics.with_macro_metrics(counts).selectExpr(
        f"{train_count}L AS trained",
        f"{metrics.TOTAL} AS tested",
        *metrics.CONFUSION_CELLS,
        *metrics.BATCH_METRICS,
    )


def smoothing_search(
    train_df: DataFrame, holdout_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Compute accuracy per smoothing constant and flag the ``best``; ties go to the smallest."""
    model = naive_bayes.fit(train_df)
    candidate_alphas = alphas if model.rows_0 + model.rows_1 else ()
    accuracy_df = in_scans(
        ((alpha, Classifier.naive_bayes(model, alpha)) for alpha in candidate_alphas),
        lambda group: metrics.accuracy(
            predict(holdout_df, group, "alpha", "double"), "alpha"
        ),
    )
    return accuracy_df.selectExpr(
        "*", "row_number() OVER (ORDER BY correct DESC, alpha) = 1 AS best"
    )


def learning_curve(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compute the holdout accuracy of naive Bayes after each training batch."""
    vectors = materialize(with_vectors(holdout_df).select("sentiment", "vector"))
    cumulative = naive_bayes.CumulativeModels(train_df)
    accuracy_df = in_scans(
        cumulative.classifiers(),
        lambda group: metrics.accuracy(
            predict(vectors, group, "batch_id", "bigint"), "batch_id"
        ),
    )
    sizes = [
        {"batch_id": step.batch_id, "trained": step.trained}
        for step in cumulative.steps
    ]
    sizes_df = create_local_df(
        train_df.sparkSession, sizes, "batch_id BIGINT, trained BIGINT"
    )
    return sizes_df.join(accuracy_df, "batch_id")


def prequential_accuracy(tweets: DataFrame) -> DataFrame:
    """Compute naive Bayes accuracy on each batch after the first, trained on all earlier batches.

    Each batch is split into shards of bounded size, and each shard is joined with the weights its
    batch's features had before that batch. Each tweet is scored once, and no model is broadcast.
    """
    indexed_df = with_vectors(tweets).withColumn("row", F.monotonically_increasing_id())
    vectors = materialize(indexed_df.select("row", "batch_id", "sentiment", "vector"))
    cumulative = naive_bayes.CumulativeModels(vectors)
    models = create_lookup_df(
        tweets.sparkSession,
        [
            {
                "batch_id": step.batch_id,
                "shares": step.tweets // _SHARE_TWEETS + 1,
                "trained": previous.trained,
                "intercept": previous.classifier.intercept,
                "common_weight": previous.classifier.common_weight,
            }
            for previous, step in pairwise(cumulative.steps)
        ],
        "batch_id BIGINT, shares BIGINT, trained BIGINT, intercept DOUBLE, common_weight DOUBLE",
    )
    shards = vectors.join(models, "batch_id").selectExpr(
        "*", "pmod(hash(row), shares) AS share"
    )
    weights = cumulative.weights.join(models, "batch_id").selectExpr(
        "batch_id",
        "explode(sequence(0L, shares - 1)) share",
        "0 slot",
        "feature",
        "before weight",
    )
    predictions = (
        shards.groupBy("batch_id", "share")
        .cogroup(weights.groupBy("batch_id", "share"))
        .applyInArrow(
            _score_shard,
            "batch_id BIGINT, trained BIGINT, sentiment INT, margin DOUBLE",
        )
        .selectExpr("*", f"{prediction_sql('margin')} AS prediction")
    )
    return metrics.accuracy(predictions, "batch_id", "trained")


def hash_width_search(
    train_df: DataFrame, holdout_df: DataFrame, widths: Sequence[int] = HASH_WIDTHS
) -> DataFrame:
    """Compare naive Bayes model size and accuracy with ``2 ** bits`` hash buckets per width."""

    def vectorize(tweets: DataFrame) -> DataFrame:
        return tweets.select("sentiment", token_text("tweet").alias("tokens")).select(
            "sentiment",
            *(
                hashed_vector("tokens", TermConfig(bits=bits)).alias(f"vector_{index}")
                for index, bits in enumerate(widths)
            ),
        )

    param_grid = [{"bits": bits} for bits in widths]
    feature_counts = [1 << bits for bits in widths]
    return _compare_vectorizers(
        train_df, holdout_df, vectorize, param_grid, "bits INT", feature_counts
    )


def preprocessing_comparison(
    train_df: DataFrame, holdout_df: DataFrame, stop_list: StopList
) -> DataFrame:
    """Compare naive Bayes size and accuracy with and without stemming and the custom stop list."""
    combinations = list(product((False, True), repeat=2))

    def vectorize(tweets: DataFrame) -> DataFrame:
        df = tweets.select("tweet_id", "sentiment", token_text("tweet").alias("tokens"))
        for index, (stemming, use_stop_list) in enumerate(combinations):
            output_col = f"vector_{index}"
            if use_stop_list:
                df = stop_list.with_vector(
                    df, "tokens", "tweet_id", output_col, stemming=stemming
                )
            else:
                df = df.withColumn(
                    output_col, hashed_vector("tokens", TermConfig(stemming))
                )
        return df

    param_grid = [
        {"stemming": stemming, "own_stop_list": use_stop_list}
        for stemming, use_stop_list in combinations
    ]
    schema = "stemming BOOLEAN, own_stop_list BOOLEAN"
    feature_counts = [FEATURE_COUNT] * len(combinations)
    return _compare_vectorizers(
        train_df, holdout_df, vectorize, param_grid, schema, feature_counts
    )


def linear_parameter_search(
    train_df: DataFrame,
    holdout_df: DataFrame,
    store: ModelStore,
    penalties: Sequence[float] = PENALTIES,
    aggressiveness: Sequence[float] = AGGRESSIVENESS,
) -> DataFrame:
    """Compute accuracy for each ``sgd`` penalty and ``pa`` C, and save the best model of each type.

    All candidates are trained in a single pass. Ties go to the smallest parameter value.
    """
    candidates = [
        ("sgd", "penalty", linear.ModifiedHuber(value)) for value in penalties
    ]
    candidates += [
        ("pa", "C", linear.PassiveAggressive(value)) for value in aggressiveness
    ]
    names, _, update_rules = zip(*candidates)
    models = linear.learn_batches(
        train_df, [Model.untrained(name) for name in names], update_rules
    )
    params_df = create_local_df(
        train_df.sparkSession,
        [
            {
                "variant": index,
                "model": name,
                "parameter": parameter,
                "value": astuple(rule)[0],
            }
            for index, (name, parameter, rule) in enumerate(candidates)
        ],
        "variant INT, model STRING, parameter STRING, value DOUBLE",
    )
    accuracy_df = in_scans(
        (
            (index, Classifier.of(model))
            for index, model in enumerate(models)
            if model.batches_seen
        ),
        lambda group: metrics.accuracy(
            predict(holdout_df, group, "variant", "int"), "variant"
        ),
    )
    is_best_sql = "row_number() OVER (PARTITION BY model ORDER BY correct DESC, value) = 1 AS best"
    report = materialize(
        params_df.join(accuracy_df, "variant").selectExpr("*", is_best_sql)
    )
    store.save(models[row.variant] for row in report.filter("best").collect())
    return report.drop("variant")


def _score_shard(tweets: pa.Table, weights: pa.Table) -> pa.Table:
    [model_params] = (
        tweets.select(["intercept", "common_weight"]).slice(0, 1).to_pylist()
    )
    vectors = SparseRows.from_arrow(tweets["vector"].combine_chunks())
    margin = pa.array(
        Classifier(build_slot_matrix(weights, 1), **model_params).margins(vectors)
    )
    return tweets.select(["batch_id", "trained", "sentiment"]).append_column(
        "margin", margin
    )


def _compare_vectorizers(
    train_df: DataFrame,
    holdout_df: DataFrame,
    vectorize: Callable[[DataFrame], DataFrame],
    param_grid: Sequence[dict],
    param_schema: str,
    feature_counts: Sequence[int],
) -> DataFrame:
    """Fit and evaluate naive Bayes on each ``vector_<i>`` column produced by ``vectorize``."""
    vector_cols = [f"vector_{index}" for index in range(len(param_grid))]
    unpivot_sql = f"posexplode(array({', '.join(vector_cols)})) AS (variant, vector)"
    variants = vectorize(train_df).selectExpr("sentiment", unpivot_sql)
    totals = naive_bayes.class_totals(variants, "variant").toArrow()
    variant_rows, margin_exprs = [], {}
    for index, column in enumerate(vector_cols):
        variant_totals = totals.filter(pc.field("variant") == index)
        model = naive_bayes.add_class_totals(
            Model.untrained(NAIVE_BAYES), variant_totals
        )
        classifier = Classifier.naive_bayes(model, feature_count=feature_counts[index])
        margin_exprs[column] = margins([classifier], column)
        if variant_totals.num_rows:
            features_used = len(model.weights.features)
            variant_rows.append(
                {"variant": index, **param_grid[index], "features_used": features_used}
            )
    labels_sql = ", ".join(prediction_sql(f"{column}[0]") for column in vector_cols)
    predictions = (
        vectorize(holdout_df)
        .withColumns(margin_exprs)
        .selectExpr(
            "sentiment", f"posexplode(array({labels_sql})) AS (variant, prediction)"
        )
    )
    schema = f"variant INT, {param_schema}, features_used BIGINT"
    return (
        create_local_df(train_df.sparkSession, variant_rows, schema)
        .join(metrics.accuracy(predictions, "variant"), "variant")
        .drop("variant")
    )
