"""Test that jobs handle empty input tables and missing saved models."""

import pytest

from moodmill.cli import get_table_jobs
from moodmill.plans import clustering, end_to_end, evaluation, training
from tests.support.awkward_tables import build_edge_case_tables
from tests.support.dataset import Dataset
from tests.support.statements import STATEMENTS

# These jobs emit rows for intercepts or rules even when the input is empty.
ROWS_WITHOUT_INPUT = {
    "cleaning_rule_impact": 12,
    "linear_minibatch_train": 1,
    "train_classifiers_stream": 1,
    "train_classifiers_stream_15s": 1,
    "resume_linear_stream": 3,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def half_written_models(tmp_path_factory):
    tables = build_edge_case_tables()
    tables["model_saves"] = [
        (*save[:3], False, *save[4:]) for save in tables["model_saves"]
    ]
    return Dataset.write(tmp_path_factory.mktemp("unsaved"), tables)


@pytest.fixture(scope="module")
def models_only(tmp_path_factory):
    tables = {
        name: rows
        for name, rows in build_edge_case_tables().items()
        if name.startswith("model")
    }
    return Dataset.write(tmp_path_factory.mktemp("models"), tables)


@pytest.mark.parametrize("job", get_table_jobs().values())
def test_handles_empty_tables(spark, empty, job):
    assert len(job(spark, empty.folder).collect()) == ROWS_WITHOUT_INPUT.get(
        job.__name__, 0
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.compare_models,
        evaluation.model_agreement,
        evaluation.replay_model_reloads,
        evaluation.score_tweets_stream,
        training.resume_nb_stream,
        clustering.cluster_quality,
        clustering.kmeans_update,
        clustering.svd_shared_axes,
        clustering.analyse_clusters_stream,
        end_to_end.cluster_then_analyse,
    ],
)
def test_handles_incomplete_model_saves(spark, half_written_models, job):
    result = job(spark, half_written_models.folder)
    if job in STATEMENTS:
        half_written_models.assert_gives(result, STATEMENTS[job])
    else:
        assert result.collect() == []


@pytest.mark.parametrize(
    "job", [evaluation.backtest_model_saves, training.resume_nb_stream]
)
def test_handles_models_without_tweets(spark, models_only, job):
    models_only.assert_gives(job(spark, models_only.folder), STATEMENTS[job])


def test_kmeans_refit_without_tweets_preserves_centroids(spark, models_only):
    rows = clustering.kmeans_refit(spark, models_only.folder).collect()
    centroid = {row.feature: row.centre_1 for row in rows if row.centre_1}
    assert centroid == models_only.current_save("kmeans")["slots"][1]
    assert {(row.rows_0, row.rows_1, row.passes) for row in rows} == {(0, 0, 1)}
