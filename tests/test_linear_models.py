"""Test linear models against worked examples, reference implementations and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pytest

from moodmill.domain import LINEAR_MODELS
from moodmill.operators import batches, huber_fit, linear
from moodmill.operators.features import filter_labelled, with_vectors
from moodmill.operators.scoring import Classifier, predict
from moodmill.operators.staging import staged
from moodmill.plans import experiments, training
from moodmill.sources.models import Model, ModelStore
from moodmill.sources.tables import read_tweets
from tests.support import brute_force
from tests.support.dataset import (
    assert_same_rows,
    collect_rows,
    make_vectorized_tweets_df,
)

POSITIVE_ROW = {"sentiment": 4, "vector": {0: 1.0}}
NEGATIVE_ROW = {"sentiment": 0, "vector": {1: 1.0}}


def untrained():
    return [Model.untrained(name) for name in LINEAR_MODELS]


def make_distinct_words_df(spark, count):
    """Build one batch of positive tweets, each containing a single unique word."""
    return make_vectorized_tweets_df(
        spark, [{"sentiment": 4, "vector": {word: 1.0}} for word in range(count)]
    )


def learn(spark, step, *rows_by_batch):
    models = untrained()
    for rows in rows_by_batch:
        with staged(make_vectorized_tweets_df(spark, rows), "sentiment") as batch:
            models = step(batch, models)
    return [[*model.weights.values[:, 0], model.intercept] for model in models]


@pytest.mark.parametrize("step", [linear.learn_online, linear.learn_averaged])
def test_single_row_batches_follow_standard_update_rules(spark, step):
    sgd, perceptron, pa = learn(spark, step, [POSITIVE_ROW], [NEGATIVE_ROW])
    assert sgd == pytest.approx([19.980020, -23.976024, -0.039760], abs=1e-6)
    assert perceptron == pytest.approx([1, -1, 0])
    assert pa == pytest.approx([0.005964215, -0.005964570, -3.557e-9], abs=1e-9)


def test_each_row_in_batch_contributes_full_weight_update(spark):
    sgd, perceptron, pa = linear.learn_batches(
        make_distinct_words_df(spark, 8), untrained()
    )
    assert perceptron.weights.values.ravel().tolist() == [1] * 8
    assert perceptron.intercept == pytest.approx(0.08)
    assert sgd.weights.values.ravel() == pytest.approx([2 * 10000 / 1007] * 8)
    assert pa.weights.values.ravel() == pytest.approx([1 / (1 + 1 / 0.006)] * 8)


@pytest.mark.parametrize("count", [500, 9000])
def test_rare_feature_update_is_independent_of_batch_size(spark, count):
    biased_model = replace(Model.untrained("perceptron"), intercept=-100.0)
    [model] = linear.learn_batches(make_distinct_words_df(spark, count), [biased_model])
    assert model.weights.values.ravel().tolist() == [1] * count


def test_step_count_resumes_from_trained_row_count(spark):
    resumed = replace(Model.untrained("sgd"), rows_0=4000, rows_1=5000)
    [model] = linear.learn_batches(make_distinct_words_df(spark, 1), [resumed])
    assert model.weights.values.item() == pytest.approx(2 * 10000 / (999 + 9001))


def test_weights_are_independent_of_task_count_and_arrow_batch_size(
    spark, sample, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    results = []
    for num_tasks, arrow_batch_size in [(1, 10_000), (5, 77)]:
        session = spark.newSession()
        session.conf.set(config_key, arrow_batch_size)
        monkeypatch.setattr(
            batches, "tasks_for_rows", lambda *_, count=num_tasks: count
        )
        tweets = filter_labelled(
            read_tweets(session, sample.folder, "train_tweets", spread=False)
        )
        tweets = tweets.withColumn("batch_id", tweets.batch_id % 2)
        models = linear.learn_batches(tweets, untrained(), group_rows=500)
        results.append(
            np.concatenate([[*m.weights.values.ravel(), m.intercept] for m in models])
        )
    assert np.allclose(*results, rtol=1e-7, atol=1e-7)


def test_multi_group_batch_accuracy_is_close_to_naive_bayes(spark, sample):
    tweets = with_vectors(
        filter_labelled(read_tweets(spark, sample.folder, "train_tweets"))
    )
    explode_expr = "explode(sequence(1, 30)) AS copy"
    large_batch = tweets.selectExpr(
        "tweet_id", "sentiment", "vector", "0L AS batch_id", explode_expr
    )
    train_rows, test_rows = (
        brute_force.labelled(sample.tweets(name)) for name in ("train", "test")
    )
    min_accuracy = brute_force.naive_bayes_accuracy(train_rows, test_rows) - 0.1
    for model in linear.learn_batches(large_batch, untrained()):
        weights = dict(zip(model.weights.features, model.weights.values[:, 0]))
        assert model.rows_0 + model.rows_1 == 30 * len(train_rows) > 250_000
        assert (
            brute_force.accuracy(test_rows, weights | {-1: model.intercept})
            > min_accuracy
        )


def test_averaged_training_matches_reference(spark, awkward):
    tweets = brute_force.labelled(awkward.tweets("train"))
    models = {
        name: brute_force.train_minibatch_model(tweets, name) for name in LINEAR_MODELS
    }
    expected = [
        {"feature": feature} | {name: model[feature] for name, model in models.items()}
        for feature in models["sgd"]
    ]
    assert_same_rows(
        collect_rows(training.linear_minibatch_train(spark, awkward.folder)), expected
    )


@pytest.mark.parametrize(
    "job", [training.sgd_train, training.perceptron_train, training.pa_train]
)
def test_single_pass_accuracy_is_close_to_naive_bayes(spark, sample, tmp_path, job):
    predictions = {
        row["tweet_id"]: row
        for row in collect_rows(job(spark, sample.folder, tmp_path))
    }
    assert predictions.keys() == {row["tweet_id"] for row in sample.tweets("test")}
    train_rows, test_rows = (
        brute_force.labelled(sample.tweets(name)) for name in ("train", "test")
    )
    is_correct = [
        predictions[row["tweet_id"]]["prediction"] == row["sentiment"]
        for row in test_rows
    ]
    assert (
        np.mean(is_correct)
        > brute_force.naive_bayes_accuracy(train_rows, test_rows) - 0.1
    )

    [model] = ModelStore(spark, tmp_path).current(*LINEAR_MODELS).values()
    assert [model.rows_0, model.rows_1] == brute_force.count_by_class(train_rows)
    weights = dict(zip(model.weights.features, model.weights.values[:, 0]))
    scores = [
        brute_force.dot(row["vector"], weights) + model.intercept for row in test_rows
    ]
    assert [
        predictions[row["tweet_id"]]["score"] for row in test_rows
    ] == pytest.approx(scores)


def test_training_and_scoring_preserve_input_columns(spark):
    tweets = spark.sql("""VALUES (1L, 4, 'good', 7, 'a'), (1L, 0, 'bad', 8, 'b')
           AS tweets(batch_id, sentiment, tweet, margin, `user name`)""")
    [model] = linear.learn_batches(tweets, [Model.untrained("perceptron")])
    scored = predict(tweets, {"mine": Classifier.of(model)})
    assert scored.columns == [*tweets.columns, "model", "score", "prediction"]
    actual = [row[3:] for row in scored.collect()]
    assert actual == [(7, "a", "mine", 1, 4), (8, "b", "mine", -1, 0)]


def test_full_fit_objective_is_within_one_percent_of_gradient_descent(spark, awkward):
    tweets = brute_force.labelled(awkward.tweets("train"))
    features, matrix = brute_force.to_dense_matrix(tweets)
    signs = np.array([[row["sentiment"] / 2 - 1] for row in tweets])
    signed = signs * np.column_stack([matrix, np.ones(len(tweets))])
    penalties = np.append(np.full(len(features), 0.0001), 0)

    def objective(weights):
        z = signed @ weights
        losses = np.where(z < -1, -4 * z, np.maximum(1 - z, 0) ** 2)
        return losses.mean() + penalties @ weights**2 / 2

    reference, velocity = np.zeros(len(penalties)), 0
    for _ in range(20_000):
        gradient = penalties * reference - np.clip(
            2 - 2 * signed @ reference, 0, 4
        ) @ signed / len(tweets)
        velocity = 0.98 * velocity - 0.2 * gradient
        reference = reference + velocity

    fitted = dict(training.sgd_train_to_convergence(spark, awkward.folder).collect())
    assert sorted(fitted) == [-1, *features]
    assert objective(
        np.array([fitted[f] for f in [*features, -1]])
    ) <= 1.01 * objective(reference)


def test_full_fit_on_single_class_returns_constant_model(spark):
    with staged(
        make_vectorized_tweets_df(spark, [NEGATIVE_ROW] * 3), "sentiment"
    ) as vectors:
        model = huber_fit.fit_to_convergence(vectors)
    assert (model.intercept, model.weights.values.tolist()) == (-1, [[0]])


def test_parameter_search_saves_most_accurate_model_per_type(spark, awkward, tmp_path):
    report = collect_rows(
        experiments.linear_parameter_search(spark, awkward.folder, tmp_path)
    )
    test_rows = brute_force.labelled(awkward.tweets("test"))
    stored = ModelStore(spark, tmp_path).current("sgd", "pa")
    assert len(report) == 8 and len(stored) == 2
    for name, model in stored.items():
        trials = [row for row in report if row["model"] == name]
        [best] = [row for row in trials if row["best"]]
        assert best["accuracy"] == max(row["accuracy"] for row in trials)
        weights = dict(zip(model.weights.features, model.weights.values[:, 0]))
        assert (
            brute_force.accuracy(test_rows, weights | {-1: model.intercept})
            == best["accuracy"]
        )
