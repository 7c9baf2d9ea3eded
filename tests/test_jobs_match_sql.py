"""Tests that each job expressible in SQL matches its independent DuckDB reference query."""

import pytest

from moodmill.plans import evaluation, experiments, ingest, text, training
from tests.support.statements import STATEMENTS

# These jobs need more batches, words or distinct scores than the small edge-case tables provide.
JOBS_REQUIRING_LARGE_INPUT = [
    ingest.parse_envelopes,
    text.stem_corpus,
    text.hashed_features,
    training.top_sentiment_terms,
    evaluation.final_report,
    evaluation.model_auc,
    evaluation.confident_errors,
    experiments.nb_holdout_report,
    experiments.hash_width_search,
]


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, awkward, job):
    awkward.assert_gives(job(spark, awkward.folder), STATEMENTS[job])


@pytest.mark.parametrize("job", JOBS_REQUIRING_LARGE_INPUT)
def test_job_matches_sql_on_sample_data(spark, sample, job):
    sample.assert_gives(job(spark, sample.folder), STATEMENTS[job])
