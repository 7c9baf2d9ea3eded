import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm import jobs, toxicity
from moodmill.llm.logistic import DesignMatrix, fit_balanced, sigmoid
from moodmill.llm.toxicity import count_ngrams, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    collect_documents,
    generate_text,
)

SCHEMA = "text STRING, toxic INT"
# The toxic word is a synthetic test value.
TOXIC_WORD = "zorgwürst"
TRAINING_EXAMPLES = [
    *(
        (f"{generate_text(seed, 20)} {TOXIC_WORD} {generate_text(-seed, 20)}", 1)
        for seed in range(1, 31)
    ),
    *((generate_text(seed, 40), 0) for seed in range(100, 220)),
]
IGNORED_EXAMPLES = [(TOXIC_WORD, None), (TOXIC_WORD, 7), *TRAINING_EXAMPLES[:1] * 200]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_df(spark, [*TRAINING_EXAMPLES, (None, 0), *IGNORED_EXAMPLES], SCHEMA)
    )


def test_detects_toxic_word_at_any_position(spark, model):
    toxic_rows = [
        (1, f"{TOXIC_WORD.upper()}!"),
        (None, f"{generate_text('short', 50)},{TOXIC_WORD}"),
    ]
    clean_rows = [*EDGE_CASE_DOCUMENTS, (2, generate_text("long", 60_000))]
    assert collect_documents(
        drop_toxic(make_documents_df(spark, toxic_rows + clean_rows), model, 0.7)
    ) == Counter(clean_rows)


def test_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text("long", 60_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} {TOXIC_WORD}"),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, rows).selectExpr("*", "'x' AS Score"), model
    )
    assert collect_documents(scored_df) == Counter(rows)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[900]
        == scores[901]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert scores[1] == scores[2] < scores[3]


def test_fit_is_unaffected_by_invalid_labels_duplicates_and_partitioning(spark, model):
    baseline_model = fit_toxicity(
        make_df(spark, [("", 0), *TRAINING_EXAMPLES[::-1]], SCHEMA, tasks=1)
    )
    assert np.array_equal(baseline_model.weights, model.weights)


def test_log_count_ratios_use_document_frequency(spark):
    rows = [(f"{'xy ' * n_repeats}", 1) for n_repeats in range(1, 21)]
    rows += [(generate_text(seed, 5), 0) for seed in range(20)]
    ratios = dict(
        zip(*toxicity.log_count_ratios(make_df(spark, rows, "text STRING, label INT")))
    )
    doc_indices, *_ = count_ngrams(pa.array([text for text, _ in rows]))
    toxic_total = (doc_indices < 20).sum()
    clean_total = (doc_indices >= 20).sum()
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    [bucket] = count_ngrams(pa.array(["xy"]))[1]
    expected = math.log((20 + 2 * toxic_fraction) / toxic_total) - math.log(
        2 * (1 - toxic_fraction) / clean_total
    )
    assert ratios[bucket] == pytest.approx(expected)


def test_character_ngrams_do_not_cross_document_boundaries():
    doc_indices, *_ = count_ngrams(pa.array(["éè", "", "a", "abcdef"]))
    assert np.bincount(doc_indices).tolist() == [1, 0, 0, 5 + 3 + 1]


def test_per_class_sample_respects_size_limit(spark):
    rows = [(index % 2, hash((index, 1)), list(range(9))) for index in range(2000)]
    vectors_df = make_df(spark, rows, "label INT, digest BIGINT, features ARRAY<INT>")
    class_counts = np.bincount(toxicity._sample_per_class(vectors_df, 1000)["label"])
    assert len(class_counts) == 2 and all(80 <= count <= 100 for count in class_counts)


def test_logistic_fit_converges_to_zero_gradient():
    matrix = np.random.default_rng(0).normal(size=(60, 3))
    labels = (np.arange(60) % 2).astype(int)
    matrix[:, 0] += labels
    rows, columns = np.nonzero(matrix)
    *weights, intercept = fit_balanced(
        DesignMatrix(rows, columns, matrix.ravel(), 60, 3), labels, 2.0
    )
    residuals = sigmoid(matrix @ weights + intercept) - labels
    gradient = [*(residuals @ matrix + 2 * np.array(weights)), residuals.sum()]
    assert gradient == pytest.approx([0] * 4, abs=0.3)


@pytest.mark.parametrize("examples", [[], TRAINING_EXAMPLES[-5:]])
def test_score_is_neutral_when_training_data_lacks_a_class(spark, examples):
    fallback_model = fit_toxicity(make_df(spark, examples, SCHEMA))
    assert (
        score_toxicity(make_documents_df(spark, [(1, TOXIC_WORD)]), fallback_model)
        .first()
        .score
        == 0.5
    )


def test_empty_table(spark, model):
    assert not collect_documents(score_toxicity(make_documents_df(spark, []), model))


def test_job_classifies_held_out_documents(spark, sample, sample_rows):
    rows = jobs.toxicity_scores(spark, sample.folder).collect()
    assert len(rows) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = {label["doc_id"]: label["toxic"] for label in sample_rows("labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
