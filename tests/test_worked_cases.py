"""Test metrics against hand-calculated values, and envelope parsing beyond JSON parser limits."""

import pytest

from moodmill.functions.arrow import create_local_df
from moodmill.operators import envelopes, metrics

# Confusion matrix counts (n00, n04, n40, n44), keyed by batch ID.
CONFUSION_MATRICES = {1: (3, 1, 2, 4), 2: (0, 0, 0, 5), 3: (0, 0, 1, 3)}


@pytest.fixture
def counts(spark):
    rows = [
        {
            "model": "m",
            "batch_id": batch_id,
            "sentiment": actual,
            "prediction": predicted,
        }
        for batch_id, matrix in CONFUSION_MATRICES.items()
        for (actual, predicted), count in zip(metrics.CONFUSION_CELLS.values(), matrix)
        for _ in range(count)
    ]
    schema = "model STRING, batch_id BIGINT, sentiment INT, prediction INT"
    return metrics.confusion_counts(
        create_local_df(spark, rows, schema), "model", "batch_id"
    )


def test_macro_metrics_average_over_observed_classes(counts):
    metrics_df = (
        metrics.with_macro_metrics(counts)
        .orderBy("batch_id")
        .select(*metrics.BATCH_METRICS)
    )
    mixed, one_class, one_true_class = map(list, metrics_df.collect())
    assert mixed == pytest.approx(
        [(3 / 5 + 4 / 5) / 2, (3 / 4 + 4 / 6) / 2, 23 / 33, 7 / 10]
    )
    assert one_class == [1, 1, 1, 1]
    assert one_true_class == pytest.approx([1 / 2, 3 / 8, 3 / 7, 3 / 4])


def test_final_report_aggregates_up_to_requested_batch(counts):
    running_counts_df = metrics.with_running_confusion_counts(counts)
    [(_, *report_values)] = metrics.build_final_report(
        running_counts_df, at_batch=2
    ).collect()
    assert report_values == pytest.approx([2, 3, 1, 2, 9, 3 / 5, 3 / 4, 2 / 3, 12 / 15])
    assert metrics.build_final_report(running_counts_df, at_batch=4).isEmpty()


def test_auc_gives_half_credit_for_tied_scores(spark):
    scores_df = spark.sql(
        """SELECT 'm' AS model, * FROM VALUES (0, 1D), (0, 2D), (4, 2D), (4, 3D), (4, 0D)
           AS scores(sentiment, score)"""
    )
    assert metrics.area_under_curve(scores_df).first().auc == pytest.approx(
        (1.5 + 2 + 0) / 6
    )


@pytest.mark.parametrize(
    "extreme", ["9" * 1200, "[" * 1200 + "]" * 1200], ids=["long", "deep"]
)
def test_quarantines_entire_envelope_when_json_limits_are_exceeded(spark, extreme):
    # The envelope is synthetic test data.
    content = f'{{"0": {{"label": 4, "text": "fine"}}, "1": {{"label": {extreme}, "text": "x"}}}}'
    envelopes_df = create_local_df(spark, [{"content": content}], "content STRING")
    [record] = envelopes.parse_records(envelopes_df).collect()
    assert (record.reason, record.raw) == ("bad_envelope", content)
