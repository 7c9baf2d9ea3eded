"""DuckDB SQL reference implementations of the naive Bayes jobs in ``training``."""

from moodmill.plans.shared_sql import (
    CURRENT_SAVES,
    LABELLED,
    build_query,
    records,
    tweets,
    vectorize_sql,
)

_TOTALS = f"""{vectorize_sql(tweets("train", LABELLED), "train")},
    totals AS (SELECT sentiment, feature, sum(weight) AS total
               FROM train JOIN train_vectors USING (id) GROUP BY ALL)"""

LOG_PROBABILITIES = build_query(
    _TOTALS,
    "sizes AS (SELECT sentiment, count(*) AS class_tweets FROM train GROUP BY ALL)",
    """SELECT sentiment, feature, total, class_tweets,
              ln(class_tweets / (SELECT count(*) FROM train)) AS log_prior,
              ln((total + 0.1) / (sum(total) OVER (PARTITION BY sentiment) + 104857.6)) AS log_prob
       FROM totals JOIN sizes USING (sentiment)""",
)

MOST_INFORMATIVE_TERMS = build_query(
    _TOTALS,
    """logs AS (
        SELECT sentiment, feature,
               ln((coalesce(total, 0) + 0.1)
                  / (sum(coalesce(total, 0)) OVER (PARTITION BY sentiment) + 104857.6)) AS log_prob
        FROM (SELECT DISTINCT feature, unnest([0, 4]) AS sentiment FROM totals)
        LEFT JOIN totals USING (sentiment, feature))""",
    """ratios AS (
        SELECT own.sentiment, term, feature, own.log_prob - other.log_prob AS log_ratio
        FROM logs own JOIN logs other USING (feature)
        JOIN (SELECT DISTINCT term, feature FROM train_terms) USING (feature)
        WHERE own.sentiment != other.sentiment)""",
    """SELECT sentiment,
              row_number() OVER (PARTITION BY sentiment ORDER BY -round(log_ratio, 9), term)::INT
                  AS place,
              term, feature, log_ratio
       FROM ratios QUALIFY place <= 25""",
)

INCREMENTAL_TOTALS = build_query(
    vectorize_sql(records("train", LABELLED), "train"),
    CURRENT_SAVES,
    "earlier AS (FROM current_saves WHERE model = 'nb')",
    """parts AS (SELECT sentiment, feature, weight FROM train JOIN train_vectors USING (id)
                 UNION ALL
                 SELECT 4 * slot, feature, weight
                 FROM model_weights JOIN earlier USING (save_id))""",
    """sizes AS (SELECT sentiment, sum(n)::BIGINT AS class_tweets
                 FROM (SELECT sentiment, 1 AS n FROM train
                       UNION ALL SELECT unnest([0, 4]), unnest([rows_0, rows_1]) FROM earlier)
                 GROUP BY ALL)""",
    """SELECT sentiment, feature, sum(weight) AS total, class_tweets,
              coalesce((SELECT batches_seen FROM earlier), 0)
                  + (SELECT count(DISTINCT batch_id) FROM train) AS batches_seen
       FROM parts JOIN sizes USING (sentiment) GROUP BY sentiment, feature, class_tweets""",
)
