"""DuckDB reference queries for the ``evaluation`` jobs."""

from moodmill.plans.shared_sql import (
    CONFUSION_COUNTS,
    CLASSIFIERS,
    CURRENT_SAVES,
    LABELLED,
    MACRO_METRICS,
    build_query,
    records,
    scored,
    tweets,
    vectorize_sql,
)

_SCORED_ALL = (
    f"{vectorize_sql(tweets('test'), 'test')}, {CURRENT_SAVES}, {scored('test')}"
)
_SCORED_LABELLED = f"{vectorize_sql(tweets('test', LABELLED), 'test')}, {CURRENT_SAVES}, {scored('test')}"
_VECTORIZED_FEED = vectorize_sql(records("test", LABELLED), "test")
_COMPLETE_SAVES = "complete_saves AS (FROM model_saves WHERE complete)"
_BATCH_COUNTS = f"""batches AS (
    SELECT model, batch_id, count(*) AS tweets, {CONFUSION_COUNTS} FROM scored GROUP BY ALL)"""

CURRENT_WEIGHTS = build_query(
    CURRENT_SAVES,
    """SELECT model, slot, feature, weight, save_id, batches_seen, rows_0, rows_1, intercept
       FROM current_saves JOIN model_weights USING (save_id)""",
)

BAYES_PREDICTIONS = build_query(
    _SCORED_ALL, "SELECT tweet_id, score, prediction FROM scored WHERE model = 'nb'"
)

LINEAR_PREDICTIONS = build_query(
    _SCORED_ALL,
    "SELECT model, tweet_id, score, prediction FROM scored WHERE model != 'nb'",
)

CONFUSION_CELLS = build_query(
    _SCORED_LABELLED,
    _BATCH_COUNTS,
    """SELECT *, (sum(n) OVER (PARTITION BY model, sentiment, prediction ORDER BY batch_id))::BIGINT
                 AS running_n
       FROM (SELECT model, batch_id, unnest([0, 0, 4, 4]) AS sentiment,
                    unnest([0, 4, 0, 4]) AS prediction, unnest([n00, n04, n40, n44]) AS n
             FROM batches)""",
)

BATCH_METRICS = build_query(
    _SCORED_LABELLED,
    _BATCH_COUNTS,
    f"SELECT model, batch_id, tweets, {MACRO_METRICS} FROM batches",
)

FINAL_REPORT = build_query(
    _SCORED_LABELLED,
    "covered AS (SELECT DISTINCT batch_id FROM test ORDER BY batch_id LIMIT 80)",
    f"""SELECT model, max(batch_id) AS last_batch_id, {CONFUSION_COUNTS},
               n00 / greatest(n00 + n40, 1) AS precision_0,
               n00 / greatest(n00 + n04, 1) AS recall_0,
               2 * n00 / greatest(2 * n00 + n04 + n40, 1) AS f1_0,
               (n00 + n44) / count(*) AS accuracy
        FROM scored JOIN covered USING (batch_id)
        GROUP BY model HAVING count(DISTINCT batch_id) = 80""",
)

SAVE_ACCURACIES = build_query(
    vectorize_sql(tweets("test", LABELLED), "test"),
    _COMPLETE_SAVES,
    scored("test", "complete_saves"),
    f"""SELECT save_id, model, count(id) AS tweets,
               count(*) FILTER (prediction = sentiment) AS correct,
               correct / nullif(tweets, 0) AS accuracy
        FROM complete_saves LEFT JOIN scored USING (save_id, model)
        WHERE model IN {CLASSIFIERS} GROUP BY save_id, model""",
)

REPLAYED_BATCHES = build_query(
    _VECTORIZED_FEED,
    _COMPLETE_SAVES,
    scored("test", "complete_saves"),
    f"""chosen AS (
        SELECT b.*, s.save_id
        FROM (SELECT unnest(list_value{CLASSIFIERS}) AS model, batch_id, count(*) AS n_records
              FROM test GROUP BY batch_id) b
        LEFT JOIN complete_saves s
            ON s.model = b.model AND epoch_us(saved_at) <= (batch_id + 1) * 5000000
        QUALIFY row_number() OVER (PARTITION BY b.model, batch_id
                                   ORDER BY saved_at DESC, save_id DESC) = 1)""",
    """hits AS (SELECT save_id, batch_id, count(*) FILTER (prediction = sentiment) AS correct
                FROM scored GROUP BY ALL)""",
    """SELECT model, batch_id, save_id, n_records, correct
       FROM chosen LEFT JOIN hits USING (save_id, batch_id)""",
)

PAIR_AGREEMENT = build_query(
    _SCORED_LABELLED,
    "hits AS (SELECT id, model, prediction = sentiment AS hit FROM scored)",
    """SELECT a.model AS model_a, b.model AS model_b,
              count(*) FILTER (a.hit AND b.hit) AS both_right,
              count(*) FILTER (a.hit > b.hit) AS only_a, count(*) FILTER (a.hit < b.hit) AS only_b,
              count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
       FROM hits a JOIN hits b USING (id) WHERE a.model < b.model GROUP BY ALL""",
)

RANK_SUM_AUC = build_query(
    _SCORED_LABELLED,
    """ranked AS (
        SELECT model, sentiment,
               rank() OVER (PARTITION BY model ORDER BY round(score, 9))
                   + (count(*) OVER (PARTITION BY model, round(score, 9)) - 1) / 2 AS mid_rank
        FROM scored WHERE score IS NOT NULL)""",
    """SELECT model, count(*) FILTER (sentiment = 4) AS positives,
              count(*) FILTER (sentiment = 0) AS negatives,
              (sum(mid_rank) FILTER (sentiment = 4) - positives * (positives + 1) / 2)
                  / nullif(positives * negatives, 0) AS auc
       FROM ranked GROUP BY model""",
)

CONFIDENT_ERRORS = build_query(
    _SCORED_LABELLED,
    """SELECT model,
              (row_number() OVER (PARTITION BY model ORDER BY round(abs(score), 9) DESC, id))::INT
                  AS place,
              tweet_id, sentiment, score, tweet
       FROM scored WHERE prediction != sentiment AND score IS NOT NULL QUALIFY place <= 50""",
)

HASHTAG_SENTIMENT = build_query(
    _SCORED_ALL,
    r"""tagged AS (
        SELECT DISTINCT id, prediction,
               lower(unnest(regexp_extract_all(tweet, '#(\w+)', 1))) AS hashtag
        FROM scored WHERE model = 'nb')""",
    """SELECT hashtag, count(*) AS tweets, count(*) FILTER (prediction = 4) AS positive,
              positive / tweets AS positive_share
       FROM tagged GROUP BY hashtag""",
)

FEED_METRICS = build_query(
    _VECTORIZED_FEED,
    CURRENT_SAVES,
    scored("test"),
    _BATCH_COUNTS,
    f"""SELECT model, batch_id, dense_rank() OVER (ORDER BY batch_id) AS batch_number,
               n00, n04, n40, n44, {MACRO_METRICS}
        FROM batches""",
)

PREDICTION_TABLE = build_query(
    _SCORED_ALL,
    """SELECT tweet_id, batch_id, max(prediction) FILTER (model = 'nb') AS nb,
              max(prediction) FILTER (model = 'sgd') AS sgd,
              max(prediction) FILTER (model = 'perceptron') AS perceptron,
              max(prediction) FILTER (model = 'pa') AS pa
       FROM test LEFT JOIN scored USING (tweet_id, batch_id) GROUP BY ALL""",
)

ROLLING_SENTIMENT = build_query(
    _SCORED_ALL,
    """covering AS (SELECT unnest(range(batch_id, batch_id + 12)) AS batch_id, sentiment, prediction
                    FROM scored WHERE model = 'nb')""",
    f"""SELECT batch_id, count(*) AS tweets, avg(prediction / 4) AS positive_share,
               count(*) FILTER ({LABELLED}) AS labelled,
               count(*) FILTER (prediction = sentiment) / nullif(labelled, 0) AS accuracy
        FROM covering SEMI JOIN test USING (batch_id) GROUP BY batch_id""",
)
